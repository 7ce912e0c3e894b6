SELECT topic_partition, topic_offset, transaction_id, reason
FROM (
    SELECT *, CASE
        WHEN coalesce(transaction_id, user_id, city, category, payment_method) IS NULL
             AND amount IS NULL AND quantity IS NULL AND "timestamp" IS NULL THEN 'unreadable'
        WHEN coalesce(transaction_id, '') = '' THEN 'missing_id'
        WHEN coalesce(user_id, '') = '' THEN 'missing_user'
        WHEN amount IS NULL OR isnan(amount) OR amount < 10 OR amount >= 1e16 THEN 'bad_amount'
        WHEN quantity IS NULL OR quantity NOT BETWEEN 1 AND 5 THEN 'bad_quantity'
        WHEN "timestamp" IS NULL THEN 'bad_timestamp'
        WHEN 3 > (
            SELECT count(DISTINCT field_name)
            FROM known_labels
            WHERE known_label = CASE field_name
                WHEN 'city' THEN city
                WHEN 'category' THEN category
                WHEN 'payment_method' THEN payment_method
            END
        ) THEN 'unknown_label'
    END AS reason
    FROM decoded
)
WHERE reason IS NOT NULL
