SELECT row_number() OVER (ORDER BY total DESC, city)::INTEGER AS rank,
       city,
       total::DOUBLE AS revenue,
       100 * total::DOUBLE / nullif(sum(total) OVER (), 0) AS share_pct
FROM (SELECT city, coalesce(sum(money), 0) AS total FROM sales WHERE city IS NOT NULL GROUP BY 1)
