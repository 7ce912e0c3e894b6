SELECT count(*) AS total_transactions FROM tx_archive
