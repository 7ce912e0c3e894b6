SELECT row_number() OVER (ORDER BY sum(money) DESC, city)::INTEGER AS rank,
       city,
       sum(money)::DOUBLE AS revenue,
       count(*) AS transactions,
       ((sum(money) * 200)::HUGEINT + sign(sum(money)) * count(money))
           // nullif(2 * count(money), 0) / 100 AS montant_moy
FROM sales
GROUP BY city
