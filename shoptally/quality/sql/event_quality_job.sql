-- uses: stored_events, event_offences, unknown_event_types, duplicate_event_ids, session_user_conflicts
WITH counts (check_name, failing) AS (
    SELECT name, count(check_name)
    FROM unnest([
        'null_event_id', 'null_event_time', 'future_time', 'negative_price', 'low_quantity', 'country_length',
        'incomplete_purchase'
    ]) names (name)
    LEFT JOIN event_offences ON check_name = name
    GROUP BY name
    UNION ALL SELECT 'old_time', count(*) FROM stored_events
        WHERE event_time < TIMESTAMP '2024-07-01 02:00:00' - INTERVAL 365 DAY
    UNION ALL SELECT 'unknown_types', count(*) FROM unknown_event_types
    UNION ALL SELECT 'duplicate_ids', count(*) FROM duplicate_event_ids
    UNION ALL SELECT 'mixed_sessions', count(*) FROM session_user_conflicts
    UNION ALL SELECT 'stale', (count(*) = 0)::BIGINT
        FROM stored_events WHERE created_at >= TIMESTAMP '2024-06-30 02:00:00'
)
SELECT
    *,
    CASE
        WHEN failing = 0 OR (check_name = 'mixed_sessions' AND failing < 5) THEN 'pass'
        WHEN check_name = 'incomplete_purchase'
            AND 100 * failing < (SELECT count(*) FROM stored_events WHERE event_type = 'purchase') THEN 'pass'
        WHEN check_name IN ('old_time', 'stale') THEN 'warn'
        ELSE 'fail'
    END AS status
FROM counts
