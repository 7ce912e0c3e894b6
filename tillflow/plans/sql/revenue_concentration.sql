SELECT row_number() OVER best AS rank, user_id, total::DOUBLE AS total_depense,
       100 * (sum(total) OVER best)::DOUBLE / sum(total) OVER () AS cumulative_pct
FROM (SELECT user_id, sum(money) AS total FROM sales WHERE user_id IS NOT NULL GROUP BY 1)
WHERE total > 0
WINDOW best AS (ORDER BY total DESC, user_id)
