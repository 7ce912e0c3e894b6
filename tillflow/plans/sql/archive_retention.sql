SELECT CASE WHEN day < DATE '2024-10-15' THEN 'summary' ELSE 'archive' END AS tier,
       month, city, category, payment_method,
       count(*) AS transactions,
       sum(money)::DOUBLE AS revenue,
       avg(money)::DOUBLE AS montant_moy,
       sum(quantity)::BIGINT AS articles_vendus
FROM sales
GROUP BY ALL
