WITH rounded AS (
    SELECT *, [
        CASE WHEN figure IS NOT NULL THEN format('{:.2f}', figure::VARCHAR::DECIMAL(38, 2)) END
        FOR figure IN [montant_moy, montant_max, montant_min, quantite_moy]] AS plain
    FROM {report_summary}
), printed AS (
    SELECT [
        format('{:,} transactions analysées', total_transactions),
        total_users || ' utilisateurs uniques',
        total_cities || ' villes',
        total_categories || ' catégories'
    ] || [
        rpad(part[1], 25, ' ') || ': ' || coalesce(part[2], 'None') || part[3]
        FOR part IN [
            ['Chiffre d''affaires total', format('{:,.2f}', revenue_total), '€'],
            ['Montant moyen', plain[1], '€'],
            ['Montant maximum', plain[2], '€'],
            ['Montant minimum', plain[3], '€'],
            ['Quantité moyenne', plain[4], ' articles'],
            ['Quantité totale', format('{:,}', quantite_total), ' articles']
        ]
    ] AS lines
    FROM rounded
)
SELECT generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line FROM printed
