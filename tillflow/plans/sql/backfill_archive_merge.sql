SELECT 'archive' AS origin, * FROM tx_archive
UNION ALL
SELECT 'topic', * EXCLUDE (topic_partition, topic_offset, received_at)
FROM decoded ANTI JOIN tx_archive USING (transaction_id)
WHERE transaction_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY received_at, topic_partition, topic_offset
) = 1
