-- uses: stored_events
WITH sessions AS (
    SELECT
        min(event_time)::DATE AS session_date,
        string_agg(
            CASE event_type WHEN 'page_view' THEN 'v' WHEN 'add_to_cart' THEN 'c' WHEN 'purchase' THEN 'p' ELSE '' END,
            '' ORDER BY event_time, ingest_id
        ) AS path
    FROM stored_events
    WHERE session_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY session_id
)
SELECT
    session_date,
    count(*) AS sessions,
    count(*) FILTER (path LIKE '%v%') AS viewed,
    count(*) FILTER (path LIKE '%v%c%') AS carted,
    count(*) FILTER (path LIKE '%v%c%p%') AS purchased,
    ifnull(purchased / nullif(viewed, 0), 0) AS conversion_rate
FROM sessions
GROUP BY session_date
