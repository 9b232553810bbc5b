-- uses: stored_events
SELECT
    event_id,
    count(*) AS copies,
    any_value(variants) AS variants,
    min(ingest_id) AS first_ingest_id,
    min(created_at) AS first_stored_at,
    max(created_at) AS last_stored_at
FROM stored_events
JOIN (
    SELECT event_id, count(*) AS variants
    FROM (SELECT DISTINCT * EXCLUDE (ingest_id, created_at) FROM raw_events)
    GROUP BY event_id
) USING (event_id)
GROUP BY event_id
HAVING count(*) > 1
