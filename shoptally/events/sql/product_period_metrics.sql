-- uses: stored_events
SELECT
    product_id,
    first(category ORDER BY event_time, ingest_id) FILTER (category IS NOT NULL) AS category,
    count(*) FILTER (event_type = 'page_view') AS views,
    count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    sum(earned)::DECIMAL(18, 2) AS revenue,
    if(views > 0, purchases / views, 0) AS conversion_rate
FROM stored_events
WHERE product_id IS NOT NULL AND event_time >= TIMESTAMP '2024-06-01' AND event_time < TIMESTAMP '2024-07-01'
GROUP BY product_id
