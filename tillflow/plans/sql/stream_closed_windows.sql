SELECT *
FROM {window_revenue_backfill}
WHERE window_end <= (SELECT max("timestamp") - INTERVAL 1 MINUTE FROM tx_archive)
