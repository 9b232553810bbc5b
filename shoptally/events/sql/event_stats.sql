-- uses: stored_events
SELECT
    if(grouping(event_type) = 1, 'all', 'type') AS scope,
    event_type,
    count(*) AS total_events,
    count(DISTINCT event_id) AS distinct_events,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT session_id) AS unique_sessions,
    min(event_time) AS first_event_time,
    max(event_time) AS last_event_time
FROM stored_events
GROUP BY ROLLUP (event_type)
