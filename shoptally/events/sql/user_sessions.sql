-- uses: stored_events
SELECT
    session_id,
    first(user_id ORDER BY event_time NULLS LAST, ingest_id) FILTER (user_id IS NOT NULL) AS user_id,
    first(device_type ORDER BY event_time NULLS LAST, ingest_id) FILTER (device_type IS NOT NULL) AS device_type,
    first(country ORDER BY event_time NULLS LAST, ingest_id) FILTER (country IS NOT NULL) AS country,
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS duration_seconds,
    count(*) AS event_count,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    sum(earned)::DECIMAL(18, 2) AS total_revenue
FROM stored_events
WHERE session_id IS NOT NULL
GROUP BY session_id
