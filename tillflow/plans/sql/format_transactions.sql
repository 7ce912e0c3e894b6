SELECT left(transaction_id, 8) || '...' AS transaction_id,
       user_id, city, category,
       format('{:,.2f}€', money::DOUBLE) AS amount,
       format('{:,}', quantity) AS quantity,
       payment_method,
       replace(strftime(utc, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS "timestamp"
FROM sales
