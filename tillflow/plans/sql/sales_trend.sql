WITH daily AS (
    SELECT city, category, 365 - (max(day) OVER () - day) AS number,
           coalesce(sum(money), 0)::DOUBLE AS revenue
    FROM sales
    WHERE city IS NOT NULL AND category IS NOT NULL AND day IS NOT NULL
    GROUP BY city, category, day
), calendar AS (
    SELECT *, unnest(range(366)) AS number
    FROM (SELECT DISTINCT city, category FROM daily WHERE number >= 0)
)
SELECT city, category, count(revenue)::INTEGER AS active_days,
       regr_slope(coalesce(revenue, 0), number) AS slope,
       regr_intercept(coalesce(revenue, 0), number) AS intercept,
       intercept + 366 * slope AS next_day
FROM calendar LEFT JOIN daily USING (city, category, number)
GROUP BY city, category
