WITH buyers AS (
    SELECT user_id, (max(max(day)) OVER () - max(day))::INTEGER AS recency_days,
           count(*) AS frequency, coalesce(sum(money), 0) AS total, count(*) OVER () AS n
    FROM sales
    WHERE user_id IS NOT NULL AND day IS NOT NULL
    GROUP BY user_id
)
SELECT user_id, recency_days, frequency, total::DOUBLE AS monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY total) - 1) // n)::INTEGER AS m_score
FROM buyers
