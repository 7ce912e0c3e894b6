SELECT rule_id, transaction_id, user_id, amount, "timestamp"
FROM tx_archive AS sale JOIN alert_rules AS rule ON amount > threshold
WHERE NOT isnan(amount)
  AND (rule.city IS NULL OR rule.city = sale.city)
  AND (rule.category IS NULL OR rule.category = sale.category)
  AND (rule.payment_method IS NULL OR rule.payment_method = sale.payment_method)
  AND (active_from IS NULL OR "timestamp" >= active_from)
  AND (active_to IS NULL OR "timestamp" < active_to)
