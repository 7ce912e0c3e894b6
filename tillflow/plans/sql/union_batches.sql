SELECT 'archive' AS origin, * FROM tx_archive
UNION ALL
SELECT 'export', transaction_id, NULL, city, product_category,
       CASE WHEN regexp_full_match(amount, ' *[+-]?\d+(\.\d+)? *') THEN amount::DOUBLE END,
       CASE WHEN regexp_full_match(quantity, ' *[+-]?\d+ *') THEN try_cast(quantity AS INTEGER) END,
       payment_method,
       CASE WHEN regexp_full_match("timestamp", ' *\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)? *')
            THEN try_cast(trim("timestamp") || 'Z' AS TIMESTAMPTZ) END
FROM tx_exports
