SELECT month, city,
       row_number() OVER (PARTITION BY month, city ORDER BY sum(money) DESC, user_id)::INTEGER
           AS rank,
       user_id, count(*) AS transactions, sum(money)::DOUBLE AS total_depense
FROM sales
WHERE user_id IS NOT NULL AND city IS NOT NULL AND month IS NOT NULL
GROUP BY month, city, user_id
QUALIFY rank <= 10
