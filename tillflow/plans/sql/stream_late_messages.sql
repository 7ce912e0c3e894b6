SELECT topic_partition, topic_offset, transaction_id, "timestamp",
       max("timestamp") OVER (
           PARTITION BY topic_partition ORDER BY topic_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS newest_seen,
       (epoch_us(newest_seen) - epoch_us("timestamp")) / 1e6 AS seconds_late
FROM decoded
QUALIFY seconds_late > 60
