SELECT * EXCLUDE ("timestamp") FROM tx_archive
