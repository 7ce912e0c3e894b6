SELECT row_number() OVER (ORDER BY count(*) DESC, payment_method)::INTEGER AS rank,
       payment_method, count(*) AS transactions, sum(money)::DOUBLE AS revenue
FROM sales
GROUP BY payment_method
