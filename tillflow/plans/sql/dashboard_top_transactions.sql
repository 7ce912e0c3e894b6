SELECT row_number() OVER (
           ORDER BY money DESC, transaction_id, user_id, city, category, quantity,
                    payment_method, utc
       )::INTEGER AS rank,
       left(transaction_id, 8) || '...' AS transaction_id,
       user_id, city, category, money::DOUBLE AS amount, quantity, payment_method,
       replace(strftime(utc, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS "timestamp"
FROM sales
WHERE money IS NOT NULL
QUALIFY rank <= 10
