WITH sent AS (
    SELECT transaction_id, count(*) AS copies FROM decoded GROUP BY 1
), kept AS (
    SELECT transaction_id, count(*) AS copies, max("timestamp") AS latest FROM tx_archive GROUP BY 1
)
SELECT transaction_id,
       coalesce(sent.copies, 0) AS topic_copies,
       coalesce(kept.copies, 0) AS archive_copies,
       CASE WHEN archive_copies = 0 THEN 'not_archived'
            WHEN topic_copies = 0 THEN 'not_in_topic'
            WHEN archive_copies < topic_copies THEN 'too_few'
            ELSE 'too_many' END AS status
FROM sent FULL JOIN kept USING (transaction_id)
WHERE transaction_id <> '' AND topic_copies <> archive_copies
  AND (topic_copies > 0 OR latest >= (SELECT min(received_at) FROM tx_messages))
