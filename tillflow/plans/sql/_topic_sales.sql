-- The messages, with each usable amount rounded to cents as "money".
SELECT *, try_cast(amount::VARCHAR AS DECIMAL(18, 2)) AS money
FROM decoded
