SELECT row_number() OVER (
           ORDER BY utc DESC, transaction_id, user_id, city, category, money, payment_method
       )::INTEGER AS rank,
       user_id, city, category, money::DOUBLE AS amount, payment_method,
       replace(strftime(utc, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS "timestamp"
FROM sales
WHERE utc IS NOT NULL
QUALIFY rank <= 20
