SELECT window_start, window_start + INTERVAL 15 MINUTES AS window_end,
       row_number() OVER (
           PARTITION BY window_start ORDER BY coalesce(sum(money), 0) DESC, category
       )::INTEGER AS rank,
       category, coalesce(sum(money), 0)::DOUBLE AS revenue, count(*) AS transactions
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, "timestamp") - to_minutes(unnest([0, 5, 10]))
                  AS window_start
    FROM topic_sales
    WHERE category IS NOT NULL AND "timestamp" IS NOT NULL
)
GROUP BY window_start, category
QUALIFY rank <= 3
