-- uses: hourly_metrics
WITH silent AS (SELECT hour FROM hourly_metrics WHERE total_events = 0)
SELECT
    opening.hour AS gap_start,
    min(closing.hour) + INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', opening.hour, min(closing.hour)) + 1 AS missing_hours
FROM (FROM silent WHERE hour - INTERVAL 1 HOUR NOT IN (FROM silent)) opening
JOIN (FROM silent WHERE hour + INTERVAL 1 HOUR NOT IN (FROM silent)) closing ON closing.hour >= opening.hour
GROUP BY opening.hour
