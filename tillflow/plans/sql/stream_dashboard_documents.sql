-- A stream without rows publishes nothing.
SELECT * FROM {dashboard_snapshot} WHERE EXISTS (FROM tx_archive)
