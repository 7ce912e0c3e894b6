SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies
FROM tx_archive
WHERE transaction_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY "timestamp", user_id, city, category, amount, quantity, payment_method
) = 1
UNION ALL
SELECT *, 1 FROM tx_archive WHERE coalesce(transaction_id, '') = ''
