-- uses: stored_events
SELECT
    date_trunc('hour', event_time) AS hour,
    count(*) FILTER (on_time) AS on_time_events,
    count(*) FILTER (NOT on_time) AS late_events,
    sum(if(on_time, earned, 0))::DECIMAL(18, 2) AS on_time_revenue,
    sum(earned)::DECIMAL(18, 2) AS corrected_revenue
FROM (SELECT *, created_at < date_trunc('hour', event_time) + INTERVAL 3 HOUR AS on_time FROM stored_events)
WHERE event_time IS NOT NULL
GROUP BY 1
