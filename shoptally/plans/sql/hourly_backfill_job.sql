-- uses: hourly_metrics
WITH timed AS (
    SELECT *, created_at >= TIMESTAMP '2024-06-20' AS is_new FROM stored_events WHERE event_time IS NOT NULL
),
outdating (instant) AS (
    SELECT event_time FROM timed WHERE is_new
    UNION ALL
    SELECT unnest([min(event_time), min(event_time) FILTER (NOT is_new)])
    FROM timed
    WHERE session_id IS NOT NULL
    GROUP BY session_id
    HAVING bool_or(is_new)
),
busy AS (SELECT min(hour) AS first_busy, max(hour) AS last_busy FROM hourly_metrics WHERE total_events > 0)
SELECT
    hourly_metrics.*,
    if(hour >= TIMESTAMP '2024-06-20' OR hour IN (SELECT date_trunc('hour', instant) FROM outdating), 2, 1)
        AS written_by_run,
    concat_ws(
        ',',
        if(total_events = 0 AND hour BETWEEN first_busy AND last_busy, 'completeness', NULL),
        if(purchases > total_events, 'purchases_within_events', NULL),
        if(total_revenue > 1000000, 'revenue_not_high', NULL),
        if(total_revenue < 0, 'revenue_not_negative', NULL),
        if(avg_session_duration > 86400, 'session_duration_range', NULL),
        if(total_events > 1000000, 'total_events_range', NULL),
        if(total_revenue NOT BETWEEN 0 AND 10000000, 'total_revenue_range', NULL),
        if(unique_users > 100000, 'unique_users_range', NULL),
        if(unique_users > total_events, 'users_within_events', NULL)
    ) AS offended_checks
FROM hourly_metrics, busy
