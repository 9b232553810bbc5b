-- uses: stored_events, stg_products
SELECT
    event_time::DATE AS event_date,
    ifnull((SELECT min(p.category) FROM stg_products p WHERE 'prod_' || p.product_id = e.product_id), 'unknown')
        AS category,
    count(*) FILTER (event_type = 'page_view') AS views,
    count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    sum(earned)::DECIMAL(18, 2) AS revenue
FROM stored_events e
WHERE product_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
