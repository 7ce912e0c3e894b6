SELECT row_number() OVER (
           ORDER BY money DESC, transaction_id, user_id, city, category, amount, quantity,
                    payment_method
       )::INTEGER AS rank,
       transaction_id, user_id, city, category, amount, quantity, payment_method
FROM sales
QUALIFY rank <= 10
