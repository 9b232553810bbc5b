WITH arrivals (source_table, arrived) AS (
    SELECT 'raw_orders', loaded_at FROM raw_orders
    UNION ALL SELECT 'raw_events', created_at FROM raw_events
    UNION ALL SELECT 'event_payloads', received_at FROM event_payloads
    UNION ALL SELECT 'customer_extracts', updated_at FROM customer_extracts
    UNION ALL SELECT 'model_runs', run_started_at FROM model_runs
    UNION ALL SELECT unnest(['raw_orders', 'raw_events', 'event_payloads', 'customer_extracts', 'model_runs']), NULL
)
SELECT
    source_table,
    max(arrived) AT TIME ZONE 'UTC' AS newest_at,
    (epoch_us(TIMESTAMP '2024-07-01 02:00:00') - epoch_us(newest_at)) / 3.6e9 AS lag_hours,
    count(*) FILTER (arrived >= TIMESTAMPTZ '2024-06-30 02:00:00+00') AS recent_rows,
    ifnull(lag_hours <= 24, false) AS is_fresh
FROM arrivals
GROUP BY source_table
