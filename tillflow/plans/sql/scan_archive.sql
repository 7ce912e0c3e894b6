SELECT * FROM tx_archive
