-- uses: judged_payloads
SELECT
    date_trunc('hour', received_at) AS hour,
    count(*) AS total_events,
    count(*) FILTER (NOT is_valid) AS invalid_events,
    avg(is_valid::INT) AS pass_rate,
    array_to_string(list_sort(list_distinct(flatten(list(codes)))), ',') AS error_codes
FROM judged_payloads
GROUP BY 1
HAVING 1000 * invalid_events > 5 * total_events
