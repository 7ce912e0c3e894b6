WITH compared AS (
    SELECT *, count(*) OVER history AS n, sum(cents) OVER history AS total,
           sum(cents * cents) OVER history AS squares
    FROM (SELECT *, (money::DECIMAL(38, 2) * 100)::HUGEINT AS cents FROM sales)
    WHERE user_id IS NOT NULL AND utc IS NOT NULL AND money IS NOT NULL
    WINDOW history AS (
        PARTITION BY user_id ORDER BY utc
        RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )
)
SELECT transaction_id, user_id, "timestamp", money::DOUBLE AS amount, n AS history_count,
       total / n / 100 AS history_mean,
       (cents - total / n) / sqrt((n * squares - total * total) / (n * (n - 1))) AS z_score
FROM compared
WHERE n >= 10 AND n * squares > total * total AND z_score > 3
