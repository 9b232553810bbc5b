-- The stored events with plain UTC times, and what each one earned.
SELECT
    * REPLACE (event_time AT TIME ZONE 'UTC' AS event_time, created_at AT TIME ZONE 'UTC' AS created_at),
    ifnull(if(event_type = 'purchase', price::DECIMAL(28, 2) * quantity, 0), 0) AS earned
FROM raw_events
