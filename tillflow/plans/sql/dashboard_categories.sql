SELECT row_number() OVER (ORDER BY coalesce(sum(money), 0) DESC, category)::INTEGER AS rank,
       category, coalesce(sum(money), 0)::DOUBLE AS revenue, count(transaction_id) AS transactions
FROM sales
WHERE category IS NOT NULL
GROUP BY category
