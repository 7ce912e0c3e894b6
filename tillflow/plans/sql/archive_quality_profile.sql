WITH cells(column_name, content, is_valid) AS (
    SELECT 'transaction_id', transaction_id,
           regexp_full_match(transaction_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
    FROM tx_archive
    UNION ALL
    SELECT 'user_id', user_id, regexp_full_match(user_id, 'USER_[0-9]+') FROM tx_archive
    UNION ALL
    SELECT 'amount', if(isnan(amount), 'NaN', if(amount = 0, 0, amount)::VARCHAR),
           amount BETWEEN 10 AND 500
    FROM tx_archive
    UNION ALL
    SELECT 'quantity', quantity::VARCHAR, quantity BETWEEN 1 AND 5 FROM tx_archive
    UNION ALL
    SELECT 'timestamp', epoch_us("timestamp")::VARCHAR, true FROM tx_archive
    UNION ALL
    SELECT field, label,
           EXISTS (FROM known_labels WHERE field_name = field AND known_label = label)
    FROM (UNPIVOT tx_archive ON city, category, payment_method INTO NAME field VALUE label)
)
SELECT column_name,
       (SELECT count(*) FROM tx_archive) AS row_count,
       (SELECT count(*) FROM tx_archive) - count(content) AS null_count,
       count(DISTINCT content) AS distinct_count,
       count(content) FILTER (NOT is_valid) AS out_of_domain
FROM (SELECT column_name FROM (DESCRIBE tx_archive)) LEFT JOIN cells USING (column_name)
GROUP BY column_name
