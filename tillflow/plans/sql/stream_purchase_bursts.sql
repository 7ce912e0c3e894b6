WITH paused AS (
    SELECT *, epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER in_order AS pause
    FROM topic_sales
    WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY "timestamp")
), numbered AS (
    SELECT *,
           count(*) FILTER (pause > 300e6) OVER (PARTITION BY user_id ORDER BY "timestamp") AS run
    FROM paused
)
SELECT user_id, min("timestamp") AS first_time, max("timestamp") AS last_time,
       count(*) AS transactions, sum(money)::DOUBLE AS revenue
FROM numbered
GROUP BY user_id, run
HAVING count(*) >= 3
