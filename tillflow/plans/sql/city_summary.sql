SELECT city,
       sum(money)::DOUBLE AS total_revenue,
       count(*) AS transaction_count,
       ((sum(money) * 200)::HUGEINT + sign(sum(money)) * count(money))
           // nullif(2 * count(money), 0) / 100 AS avg_basket,
       first(category ORDER BY category_revenue DESC, category) AS top_category
FROM (SELECT *, sum(money) OVER (PARTITION BY city, category) AS category_revenue FROM sales)
GROUP BY city
