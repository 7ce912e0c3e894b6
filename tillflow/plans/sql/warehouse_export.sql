WITH spellings AS (
    SELECT field_name, spelling, min(known_label) AS label
    FROM (
        UNPIVOT (SELECT DISTINCT city, category, payment_method FROM tx_archive)
        ON city, category, payment_method INTO NAME field_name VALUE spelling
    ) JOIN known_labels USING (field_name)
    WHERE lower(strip_accents(trim(spelling, ' '))) = lower(strip_accents(trim(known_label, ' ')))
    GROUP BY ALL
)
SELECT month,
       coalesce(cities.label, 'Unknown') AS city,
       coalesce(categories.label, 'Unknown') AS category,
       coalesce(methods.label, 'Unknown') AS payment_method,
       count(*) AS transactions, sum(money)::DOUBLE AS revenue
FROM sales
LEFT JOIN spellings AS cities ON cities.field_name = 'city' AND cities.spelling = city
LEFT JOIN spellings AS categories
    ON categories.field_name = 'category' AND categories.spelling = category
LEFT JOIN spellings AS methods
    ON methods.field_name = 'payment_method' AND methods.spelling = payment_method
GROUP BY 1, 2, 3, 4
