SELECT grouping(month, city, category, payment_method)::INTEGER AS rolled_up,
       month, city, category, payment_method,
       count(*) AS transactions, count(DISTINCT user_id) AS users, sum(money)::DOUBLE AS revenue
FROM sales
GROUP BY CUBE (month, city, category, payment_method)
HAVING count(*) > 0
