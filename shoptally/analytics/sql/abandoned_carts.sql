-- uses: stored_events
WITH used AS (FROM stored_events WHERE session_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL),
sales AS (FROM used WHERE event_type = 'purchase'),
carts AS (
    FROM used
    WHERE event_type = 'add_to_cart'
    QUALIFY row_number() OVER (PARTITION BY session_id, product_id ORDER BY event_time DESC, ingest_id DESC) = 1
)
SELECT
    session_id, product_id, user_id,
    event_time AS added_at,
    (price::DECIMAL(28, 2) * quantity)::DECIMAL(18, 2) AS cart_value,
    (
        SELECT min(s.event_time) FROM sales s
        WHERE s.user_id = c.user_id AND s.product_id = c.product_id AND s.session_id <> c.session_id
            AND s.event_time > c.event_time AND s.event_time <= c.event_time + INTERVAL 168 HOUR
    ) AS recovered_at
FROM carts c
WHERE NOT EXISTS (
    FROM sales s WHERE s.session_id = c.session_id AND s.product_id = c.product_id AND s.event_time >= c.event_time
)
