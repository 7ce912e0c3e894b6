WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding
    FROM (
        SELECT DISTINCT product_id,
               dense_rank() OVER (ORDER BY device_id, user_id, timezone('UTC', event_time)::DATE)
                   AS basket
        FROM site_events
        WHERE event_type = 'view'
          AND device_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
    )
)
SELECT one.product_id,
       row_number() OVER (
           PARTITION BY one.product_id ORDER BY count(*) DESC, other.product_id
       )::INTEGER AS rank,
       other.product_id AS other_product_id,
       count(*) AS baskets,
       count(*) / one.holding AS confidence
FROM items AS one JOIN items AS other USING (basket)
WHERE one.product_id <> other.product_id
GROUP BY one.product_id, one.holding, other.product_id
QUALIFY rank <= 5
