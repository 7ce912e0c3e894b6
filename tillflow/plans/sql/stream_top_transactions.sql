SELECT row_number() OVER (
           ORDER BY money DESC, transaction_id, topic_partition, topic_offset
       )::INTEGER AS rank,
       transaction_id, user_id, city, category, money::DOUBLE AS amount, quantity,
       payment_method, "timestamp"
FROM topic_sales
WHERE money IS NOT NULL
QUALIFY rank <= 10
