-- uses: stored_events
-- One row for each event and check on single events that it breaks.
SELECT *
FROM (
    SELECT
        ingest_id, event_id, created_at,
        unnest([
            CASE WHEN event_id IS NULL THEN 'null_event_id' END,
            CASE WHEN event_time IS NULL THEN 'null_event_time' END,
            CASE WHEN event_time > TIMESTAMP '2024-07-01 03:00:00' THEN 'future_time' END,
            CASE WHEN price < 0 THEN 'negative_price' END,
            CASE WHEN quantity < 1 THEN 'low_quantity' END,
            CASE WHEN length(country) <> 2 THEN 'country_length' END,
            CASE WHEN event_type = 'purchase' AND (product_id IS NULL OR price IS NULL) THEN 'incomplete_purchase' END
        ]) AS check_name
    FROM stored_events
)
WHERE check_name IS NOT NULL
