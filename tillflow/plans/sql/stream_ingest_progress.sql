WITH newest AS (
    SELECT *
    FROM decoded
    WHERE "timestamp" IS NOT NULL
    ORDER BY "timestamp" DESC, topic_partition DESC, topic_offset DESC
    LIMIT 1
)
SELECT count(*) AS transactions,
       (SELECT category FROM newest) AS last_category,
       (SELECT amount FROM newest) AS last_amount
FROM tx_messages
