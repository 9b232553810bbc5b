-- uses: hourly_metrics
WITH busy_span AS (
    FROM hourly_metrics
    WHERE hour >= (SELECT min(hour) FROM hourly_metrics WHERE total_events > 0)
        AND hour <= (SELECT max(hour) FROM hourly_metrics WHERE total_events > 0)
),
counts AS (
    SELECT
        count(*) - count(hour) AS hour_not_null,
        count(*) FILTER (total_events NOT BETWEEN 0 AND 1000000) AS total_events_range,
        count(*) FILTER (unique_users NOT BETWEEN 0 AND 100000) AS unique_users_range,
        count(*) FILTER (total_revenue NOT BETWEEN 0 AND 10000000) AS total_revenue_range,
        count(*) FILTER (avg_session_duration NOT BETWEEN 0 AND 86400) AS session_duration_range,
        count(*) FILTER (purchases > total_events) AS purchases_within_events,
        count(*) FILTER (unique_users > total_events) AS users_within_events,
        count(*) FILTER (total_revenue < 0) AS revenue_not_negative,
        count(*) FILTER (total_revenue > 1000000) AS revenue_not_high,
        (count(*) NOT BETWEEN 1 AND 100000000)::BIGINT AS row_count,
        (SELECT count(*) FROM busy_span WHERE total_events = 0) AS completeness
    FROM hourly_metrics
)
SELECT
    *,
    CASE
        WHEN failing = 0 OR (check_name = 'completeness' AND 10 * failing < (SELECT count(*) FROM busy_span))
            THEN 'pass'
        WHEN check_name = 'revenue_not_high' THEN 'warn'
        ELSE 'fail'
    END AS status
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE failing)
