-- uses: stored_events
-- Holds where every day fits in one file of the target size.
SELECT
    event_time::DATE AS event_date,
    count(*) AS row_count,
    count(DISTINCT event_id) AS event_ids,
    count(DISTINCT (created_at >= TIMESTAMP '2024-06-11')::INT + (created_at >= TIMESTAMP '2024-06-21')::INT)::INT
        AS loads,
    min(ingest_id) AS first_ingest_id,
    max(ingest_id) AS last_ingest_id,
    1 AS data_files
FROM stored_events
GROUP BY 1
