SELECT day, count(*) AS row_count, min("timestamp") AS first_time, max("timestamp") AS last_time,
       sum(money)::DOUBLE AS revenue
FROM sales
GROUP BY day
