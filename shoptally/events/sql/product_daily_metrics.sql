-- uses: stored_events
SELECT
    product_id,
    event_time::DATE AS event_date,
    first(category ORDER BY event_time, ingest_id) FILTER (category IS NOT NULL) AS category,
    count(*) FILTER (event_type = 'page_view') AS views,
    count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    sum(earned)::DECIMAL(18, 2) AS revenue,
    ifnull(purchases / nullif(views, 0), 0) AS conversion_rate
FROM stored_events
WHERE product_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
