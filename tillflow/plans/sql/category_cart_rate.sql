SELECT date_trunc('month', timezone('UTC', event_time))::DATE AS month, category,
       count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'cart') AS carts,
       count(DISTINCT product_id) AS products,
       carts / nullif(views, 0) AS cart_rate
FROM (SELECT DISTINCT * FROM site_events) LEFT JOIN product_catalog USING (product_id)
WHERE event_type IN ('view', 'cart') AND event_time IS NOT NULL AND product_id IS NOT NULL
GROUP BY 1, 2
