WITH used AS (
    SELECT *, unnest(['day', 'week', 'month']) AS grain
    FROM sales
    WHERE category IS NOT NULL AND day IS NOT NULL
), own AS (
    SELECT grain, date_trunc(grain, day)::DATE AS period_start, category, sum(money) AS total
    FROM used
    GROUP BY ALL
), earlier AS (
    SELECT * REPLACE ((period_start + ('1 ' || grain)::INTERVAL)::DATE AS period_start) FROM own
)
SELECT grain, period_start, category,
       coalesce(own.total, 0)::DOUBLE AS revenue,
       coalesce(earlier.total, 0)::DOUBLE AS previous_revenue,
       100 * (coalesce(own.total, 0) - earlier.total)::DOUBLE
           / nullif(abs(earlier.total), 0) AS change_pct
FROM own FULL JOIN earlier USING (grain, period_start, category)
WHERE period_start <= (SELECT max(day) FROM used)
