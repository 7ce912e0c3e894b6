-- The archive, with each usable amount rounded to cents as "money".
SELECT *,
       try_cast(amount::VARCHAR AS DECIMAL(18, 2)) AS money,
       timezone('UTC', "timestamp") AS utc,
       utc::DATE AS day,
       date_trunc('month', utc)::DATE AS month
FROM tx_archive
