-- uses: stored_events
SELECT
    (row_number() OVER (ORDER BY event_time DESC, ingest_id DESC))::INT AS recency_rank,
    ingest_id, event_id, event_type, event_time, user_id, session_id, page_url
FROM stored_events
WHERE event_time IS NOT NULL
QUALIFY recency_rank <= 10
