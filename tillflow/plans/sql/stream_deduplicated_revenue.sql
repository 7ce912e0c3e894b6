SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour_start, payment_method,
       count(*) AS transactions, sum(money)::DOUBLE AS revenue
FROM (SELECT DISTINCT * EXCLUDE (topic_partition, topic_offset, received_at) FROM topic_sales)
WHERE transaction_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY ALL
