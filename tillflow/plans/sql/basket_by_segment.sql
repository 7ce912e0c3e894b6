WITH entries AS (
    SELECT user_id, valid_from, min(segment) AS segment,
           lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to
    FROM shopper_segments
    GROUP BY user_id, valid_from
)
SELECT segment, count(*) AS transactions, count(DISTINCT sales.user_id) AS users,
       sum(money)::DOUBLE AS revenue,
       ((sum(money) * 200)::HUGEINT + sign(sum(money)) * count(money))
           // nullif(2 * count(money), 0) / 100 AS avg_basket
FROM sales
LEFT JOIN entries
    ON sales.user_id = entries.user_id
    AND "timestamp" >= valid_from AND "timestamp" < coalesce(valid_to, 'infinity')
GROUP BY segment
