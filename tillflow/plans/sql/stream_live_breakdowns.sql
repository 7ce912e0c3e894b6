SELECT dimension, label, coalesce(sum(money), 0)::DOUBLE AS revenue,
       count(transaction_id) AS transactions
FROM (UNPIVOT sales ON category, city, payment_method INTO NAME dimension VALUE label)
GROUP BY ALL
