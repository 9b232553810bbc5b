-- uses: stored_events
SELECT
    hour,
    count(ingest_id) AS total_events,
    count(DISTINCT user_id) AS unique_users,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    ifnull(sum(earned), 0)::DECIMAL(18, 2) AS total_revenue,
    if(hour < TIMESTAMP '2024-06-18', 1, 2) AS written_by_run
FROM range(TIMESTAMP '2024-06-01', TIMESTAMP '2024-07-01', INTERVAL 1 HOUR) hours (hour)
LEFT JOIN (FROM stored_events WHERE event_time >= TIMESTAMP '2024-06-18' OR created_at < TIMESTAMP '2024-06-20')
    ON date_trunc('hour', event_time) = hour
GROUP BY hour
