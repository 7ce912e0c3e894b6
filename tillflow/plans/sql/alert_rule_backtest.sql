WITH verdicts AS (
    SELECT transaction_id, bool_or(is_fraud) AS is_fraud
    FROM fraud_reviews SEMI JOIN tx_archive USING (transaction_id)
    GROUP BY ALL
), flags AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_id) AS rules
    FROM (SELECT DISTINCT rule_id, transaction_id FROM {custom_alerts})
)
SELECT rule_id,
       count(transaction_id) AS flagged,
       count(*) FILTER (is_fraud) AS frauds,
       count(*) FILTER (NOT is_fraud) AS genuine,
       count(*) FILTER (is_fraud AND rules = 1) AS sole_frauds,
       frauds / nullif(frauds + genuine, 0) AS "precision",
       frauds / nullif((SELECT count(*) FROM verdicts WHERE is_fraud), 0) AS recall
FROM (SELECT DISTINCT rule_id FROM alert_rules)
LEFT JOIN flags USING (rule_id)
LEFT JOIN verdicts USING (transaction_id)
GROUP BY rule_id
