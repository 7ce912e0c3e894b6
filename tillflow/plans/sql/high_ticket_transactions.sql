SELECT * FROM tx_archive WHERE amount > 1000 AND NOT isnan(amount)
