WITH paused AS (
    SELECT *, row_number() OVER in_order AS place,
           epoch_us(event_time) - lag(epoch_us(event_time)) OVER in_order AS pause
    FROM (SELECT DISTINCT * FROM site_events WHERE device_id IS NOT NULL AND event_time IS NOT NULL)
    WINDOW in_order AS (PARTITION BY device_id ORDER BY event_time, event_id)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY device_id ORDER BY place) AS visit
    FROM paused
), viewing AS (
    SELECT *, min(place) FILTER (event_type = 'view')
                  OVER (PARTITION BY device_id, visit) AS first_view
    FROM numbered
), carting AS (
    SELECT *, min(place) FILTER (event_type = 'cart' AND place > first_view)
                  OVER (PARTITION BY device_id, visit) AS first_cart
    FROM viewing
), paid AS (
    SELECT DISTINCT event_id, true AS is_paid
    FROM carting JOIN tx_archive USING (user_id)
    WHERE event_type = 'checkout' AND place > first_cart
      AND epoch_us("timestamp") - epoch_us(event_time) BETWEEN 0 AND 1800e6
), outcomes AS (
    SELECT first(channel ORDER BY place) AS channel, min(first_view) AS first_view,
           min(first_cart) AS first_cart, bool_or(is_paid) AS is_paid,
           bool_or(event_type = 'checkout' AND place > first_cart) AS is_complete
    FROM carting LEFT JOIN paid USING (event_id)
    GROUP BY device_id, visit
)
SELECT channel, count(*) AS visits, count(first_view) AS viewed, count(first_cart) AS carted,
       count(*) FILTER (is_complete) AS checked_out, count(is_paid) AS purchased,
       purchased / visits AS conversion_rate
FROM outcomes
GROUP BY channel
