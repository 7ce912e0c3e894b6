SELECT row_number() OVER (ORDER BY transactions DESC, payment_method)::INTEGER AS rank,
       *,
       100 * transactions::DOUBLE / nullif(sum(transactions) OVER (), 0) AS share_pct
FROM (
    SELECT payment_method, count(transaction_id) AS transactions,
           coalesce(sum(money), 0)::DOUBLE AS revenue
    FROM sales
    WHERE payment_method IS NOT NULL
    GROUP BY 1
)
