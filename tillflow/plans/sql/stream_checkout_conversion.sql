SELECT event_id, checkout.user_id, event_time, min("timestamp") AS paid_at,
       if(paid_at IS NULL, 'abandoned', 'paid') AS status
FROM site_events AS checkout
LEFT JOIN tx_archive AS purchase
    ON purchase.user_id = checkout.user_id
    AND epoch_us("timestamp") BETWEEN epoch_us(event_time) AND epoch_us(event_time) + 1800000000
WHERE event_type = 'checkout' AND checkout.user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY event_id, checkout.user_id, event_time
