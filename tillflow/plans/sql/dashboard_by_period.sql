SELECT grain,
       date_trunc(grain, day)::DATE AS period_start,
       count(*) AS total_transactions,
       count(DISTINCT user_id) AS total_users,
       count(DISTINCT city) AS total_cities,
       count(DISTINCT category) AS total_categories,
       coalesce(sum(money), 0)::DOUBLE AS revenue_total,
       ((sum(money) * 200)::HUGEINT + sign(sum(money)) * count(money))
           // nullif(2 * count(money), 0) / 100 AS montant_moy,
       coalesce(sum(quantity), 0)::BIGINT AS quantite_total
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM sales WHERE day IS NOT NULL)
GROUP BY 1, 2
