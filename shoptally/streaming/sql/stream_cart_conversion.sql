-- uses: stored_events
SELECT
    cart.ingest_id AS cart_ingest_id,
    sale.ingest_id AS purchase_ingest_id,
    session_id,
    product_id,
    (epoch_us(sale.event_time) - epoch_us(cart.event_time)) / 1e6 AS seconds_to_purchase
FROM (FROM stored_events WHERE event_type = 'add_to_cart') cart
JOIN (FROM stored_events WHERE event_type = 'purchase') sale USING (session_id, product_id)
WHERE sale.event_time BETWEEN cart.event_time AND cart.event_time + INTERVAL 30 MINUTE
