SELECT * EXCLUDE (received_at) FROM decoded WHERE amount > 1000 AND NOT isnan(amount)
