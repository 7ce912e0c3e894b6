WITH active AS (
    SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS cohort_month
    FROM sales
    WHERE user_id IS NOT NULL AND month IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM active GROUP BY 1
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
       count(DISTINCT user_id) AS active_users, cohort_size,
       active_users / cohort_size AS retention
FROM active JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
