SELECT user_id, count(*) AS transactions, sum(money)::DOUBLE AS total_depense,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       last(city ORDER BY "timestamp", topic_partition, topic_offset)
           FILTER ("timestamp" IS NOT NULL) AS last_city
FROM topic_sales
WHERE user_id IS NOT NULL
GROUP BY user_id
