SELECT CASE 0 WHEN grouping(category) THEN 'category'
              WHEN grouping(city) THEN 'city'
              WHEN grouping(payment_method) THEN 'payment_method'
              ELSE 'total' END AS section,
       coalesce(category, city, payment_method) AS label,
       count(*) AS transactions,
       sum(money)::DOUBLE AS revenue,
       ((sum(money) * 200)::HUGEINT + sign(sum(money)) * count(money))
           // nullif(2 * count(money), 0) / 100 AS montant_moy,
       sum(quantity)::BIGINT AS articles_vendus
FROM topic_sales
GROUP BY GROUPING SETS ((), (category), (city), (payment_method))
