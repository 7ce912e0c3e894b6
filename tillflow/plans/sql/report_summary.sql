WITH best_category AS (
    SELECT category, sum(money) AS revenue FROM sales GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
), best_city AS (
    SELECT city, sum(money) AS revenue FROM sales GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
)
SELECT count(*) AS total_transactions,
       count(DISTINCT [user_id]) AS total_users,
       count(DISTINCT [city]) AS total_cities,
       count(DISTINCT [category]) AS total_categories,
       sum(money)::DOUBLE AS revenue_total,
       avg(money)::DOUBLE AS montant_moy,
       max(money)::DOUBLE AS montant_max,
       min(money)::DOUBLE AS montant_min,
       avg(quantity) AS quantite_moy,
       sum(quantity)::BIGINT AS quantite_total,
       (SELECT category FROM best_category) AS top_category,
       (SELECT revenue::DOUBLE FROM best_category) AS top_category_revenue,
       (SELECT city FROM best_city) AS top_city,
       (SELECT revenue::DOUBLE FROM best_city) AS top_city_revenue
FROM sales
