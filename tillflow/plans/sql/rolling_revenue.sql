WITH daily AS (
    SELECT city, day, month, coalesce(sum(money), 0) AS total
    FROM sales
    WHERE city IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
)
SELECT city, today.day, today.total::DOUBLE AS revenue,
       sum(past.total) FILTER (past.day > today.day - 7)::DOUBLE AS revenue_7d,
       sum(past.total) FILTER (past.month = today.month)::DOUBLE AS month_to_date
FROM daily AS today JOIN daily AS past USING (city)
WHERE past.day BETWEEN today.day - 31 AND today.day
GROUP BY ALL
