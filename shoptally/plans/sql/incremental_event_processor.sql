-- uses: stored_events
SELECT
    date_trunc('hour', event_time) AS hour,
    count(*) AS total_events,
    count(DISTINCT user_id) AS unique_users,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    sum(earned)::DECIMAL(18, 2) AS total_revenue
FROM stored_events
WHERE event_time IS NOT NULL
GROUP BY 1
