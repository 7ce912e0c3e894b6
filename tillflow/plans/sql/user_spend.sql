SELECT user_id, count(*) AS transactions, sum(money)::DOUBLE AS total_depense
FROM sales
GROUP BY user_id
