WITH winners AS (
    SELECT user_id, valid_from, min(segment) AS segment FROM shopper_segments GROUP BY ALL
), changes AS (
    FROM winners
    WINDOW entries AS (PARTITION BY user_id ORDER BY valid_from)
    QUALIFY [segment] IS DISTINCT FROM lag([segment]) OVER entries
)
SELECT user_id,
       row_number() OVER periods::INTEGER AS version,
       segment,
       valid_from,
       lead(valid_from) OVER periods AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW periods AS (PARTITION BY user_id ORDER BY valid_from)
