-- uses: dim_customers, stored_events
SELECT
    customer_id, value_segment, customer_status, lifetime_value,
    count(ingest_id) AS event_count,
    count(DISTINCT session_id) AS sessions,
    count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    max(created_at) AS last_seen_at,
    customer_status = 'at_risk' AND event_count > 0 AS is_win_back
FROM (SELECT *, row_number() OVER () AS customer_row FROM dim_customers)
LEFT JOIN stored_events ON user_id = 'user_' || customer_id
GROUP BY customer_row, customer_id, value_segment, customer_status, lifetime_value
