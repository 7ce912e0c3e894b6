SELECT revenue_total, montant_moy, montant_max, montant_min, quantite_moy, quantite_total
FROM {report_summary}
