-- uses: judged_payloads
SELECT
    received_at::DATE AS received_date,
    count(*) AS total_events,
    count(*) FILTER (is_valid) AS valid_events,
    valid_events / total_events AS pass_rate,
    1000 * valid_events >= 995 * total_events AS meets_quality,
    count(*) FILTER (is_valid AND received_at < event_time + INTERVAL 5 MINUTE) AS fresh_events,
    fresh_events / nullif(valid_events, 0) AS fresh_rate,
    valid_events > 0 AND 100 * fresh_events >= 95 * valid_events AS meets_freshness
FROM judged_payloads
GROUP BY 1
