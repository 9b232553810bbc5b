-- uses: stored_events
WITH pauses AS (
    SELECT *,
        event_time > lag(event_time) OVER (PARTITION BY session_id ORDER BY event_time) + INTERVAL 30 MINUTE AS paused
    FROM stored_events
    WHERE session_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT
    session_id,
    min(event_time) AS visit_start,
    max(event_time) AS visit_end,
    count(*) AS event_count,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    sum(earned)::DECIMAL(18, 2) AS total_revenue
FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY session_id ORDER BY event_time) AS visit FROM pauses)
GROUP BY session_id, visit
