WITH used AS (
    SELECT * FROM sales WHERE user_id IS NOT NULL AND utc IS NOT NULL
), cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month, first_category) AS cohort_size
    FROM (
        SELECT DISTINCT ON (user_id) user_id, month AS cohort_month, category AS first_category
        FROM used
        ORDER BY user_id, utc, category
    )
), monthly AS (
    SELECT cohort_month, first_category,
           date_diff('month', cohort_month, month)::INTEGER AS months_since,
           cohort_size, coalesce(sum(money), 0) AS total
    FROM used JOIN cohorts USING (user_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (total), total::DOUBLE AS revenue,
       sum(total) OVER (PARTITION BY cohort_month, first_category ORDER BY months_since)::DOUBLE
           / cohort_size AS lifetime_value
FROM monthly
