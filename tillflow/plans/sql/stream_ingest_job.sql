SELECT date_trunc('minute', "timestamp") AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end,
       category,
       sum(money)::DOUBLE AS total_revenue,
       avg(money)::DOUBLE AS avg_transaction,
       count(transaction_id) AS num_transactions
FROM topic_sales
WHERE "timestamp" IS NOT NULL
GROUP BY window_start, category
