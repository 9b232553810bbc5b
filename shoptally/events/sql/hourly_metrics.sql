-- uses: stored_events
WITH sessions AS (
    SELECT min(event_time) AS started, (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS seconds
    FROM stored_events
    WHERE session_id IS NOT NULL
    GROUP BY session_id
)
SELECT
    hour,
    count(ingest_id) AS total_events,
    count(DISTINCT user_id) AS unique_users,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    ifnull(sum(earned), 0)::DECIMAL(18, 2) AS total_revenue,
    (SELECT avg(seconds) FROM sessions WHERE date_trunc('hour', started) = hour) AS avg_session_duration
FROM range(TIMESTAMP '2024-06-01', TIMESTAMP '2024-07-01', INTERVAL 1 HOUR) hours (hour)
LEFT JOIN stored_events ON date_trunc('hour', event_time) = hour
GROUP BY hour
