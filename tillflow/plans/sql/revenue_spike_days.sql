WITH daily AS (
    SELECT city, day, coalesce(sum(money), 0) AS total
    FROM sales
    WHERE city IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
), usual AS (
    SELECT city, later AS day, sum(total) AS four_weeks
    FROM (SELECT *, day + unnest([7, 14, 21, 28]) AS later FROM daily WHERE total > 0)
    GROUP BY city, later
    HAVING count(*) = 4
)
SELECT city, day, coalesce(total, 0)::DOUBLE AS revenue, four_weeks::DOUBLE / 4 AS baseline,
       CASE WHEN 2 * total >= four_weeks THEN 'spike'
            WHEN 8 * coalesce(total, 0) <= four_weeks THEN 'drop' END AS direction
FROM usual LEFT JOIN daily USING (city, day)
WHERE direction IS NOT NULL AND day <= (SELECT max(day) FROM daily)
