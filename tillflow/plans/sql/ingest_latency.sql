SELECT hour_start, messages, len(latencies) AS timed, slow,
       latencies[(timed * 50 + 99) // 100] AS median_seconds,
       latencies[(timed * 95 + 99) // 100] AS p95_seconds,
       latencies[timed] AS max_seconds
FROM (
    SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start, count(*) AS messages,
           count(*) FILTER (latency > 15) AS slow,
           coalesce(list(latency ORDER BY latency) FILTER (latency IS NOT NULL), []) AS latencies
    FROM (SELECT *, (epoch_us(received_at) - epoch_us("timestamp")) / 1e6 AS latency FROM decoded)
    GROUP BY 1
)
