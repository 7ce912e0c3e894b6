-- Every message with its eight decoded fields.
SELECT topic_partition, topic_offset, received_at,
       body ->> '$.transaction_id' AS transaction_id,
       body ->> '$.user_id' AS user_id,
       body ->> '$.city' AS city,
       body ->> '$.category' AS category,
       CASE WHEN json_type(body, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              OR (body ->> '$.amount') IN ('NaN', 'Infinity', '+Infinity', '-Infinity')
            THEN try_cast(body ->> '$.amount' AS DOUBLE) END AS amount,
       CASE WHEN json_type(body, '$.quantity') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> '$.quantity' AS INTEGER) END AS quantity,
       body ->> '$.payment_method' AS payment_method,
       CASE WHEN regexp_full_match(sent, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?')
            THEN try_cast(sent || 'Z' AS TIMESTAMPTZ)
            WHEN regexp_full_match(sent, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-]\d\d:\d\d)')
            THEN try_cast(sent AS TIMESTAMPTZ) END AS "timestamp"
FROM (
    SELECT *,
           try(decode(value)) AS content,
           CASE WHEN json_valid(content) THEN content END AS body,
           body ->> '$.timestamp' AS sent
    FROM tx_messages
)
