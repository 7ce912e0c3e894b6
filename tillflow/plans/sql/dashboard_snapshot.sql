WITH records(document, item, record) AS (
    SELECT 'stats', 1, to_json(panel) FROM {dashboard_stats} AS panel
    UNION ALL
    SELECT 'categories', rank,
           json_object('labels', category, 'revenue', revenue, 'transactions', transactions)
    FROM {dashboard_categories}
    UNION ALL
    SELECT 'cities', rank, json_object('labels', city, 'revenue', revenue) FROM {dashboard_cities}
    UNION ALL
    SELECT 'payments', rank,
           json_object('labels', payment_method, 'revenue', revenue, 'transactions', transactions)
    FROM {dashboard_payments}
    UNION ALL
    SELECT 'top-transactions', rank, to_json(panel) FROM {dashboard_top_transactions} AS panel
    UNION ALL
    SELECT 'recent-transactions', rank, to_json(panel) FROM {recent_transactions} AS panel
)
SELECT document, field, item,
       CASE WHEN json_type(record, field) = 'VARCHAR' THEN record ->> field END AS text_value,
       CASE WHEN text_value IS NULL THEN try_cast(record ->> field AS DOUBLE) END AS number_value
FROM (SELECT *, unnest(json_keys(record)) AS field FROM records)
WHERE field <> 'rank'
