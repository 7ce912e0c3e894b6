SELECT topic_partition,
       lag(topic_offset) OVER in_order + 1 AS first_missing,
       topic_offset - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing_count,
       lag(received_at) OVER in_order AS last_seen_at,
       received_at AS resumed_at
FROM tx_messages
WINDOW in_order AS (PARTITION BY topic_partition ORDER BY topic_offset)
QUALIFY missing_count > 0
