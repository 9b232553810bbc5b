SELECT
    product_id,
    first(category ORDER BY ingest_id) FILTER (category IS NOT NULL) AS category,
    count(*) FILTER (event_type = 'page_view') AS views,
    count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT user_id) AS unique_users
FROM raw_events
WHERE product_id IS NOT NULL
GROUP BY product_id
