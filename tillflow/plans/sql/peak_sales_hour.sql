SELECT hour, sum(money)::DOUBLE AS revenue, count(*) AS transactions,
       row_number() OVER (ORDER BY sum(money) DESC, hour) = 1 AS is_peak
FROM (SELECT *, hour(utc)::INTEGER AS hour FROM sales WHERE utc IS NOT NULL)
GROUP BY hour
