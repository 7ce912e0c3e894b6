SELECT timezone('UTC', "timestamp")::DATE AS day, city, category, count(*) AS transactions,
       sum(money)::DOUBLE AS revenue, sum(quantity)::BIGINT AS articles_vendus
FROM topic_sales
GROUP BY ALL
