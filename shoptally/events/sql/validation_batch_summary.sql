-- uses: judged_payloads
SELECT
    batch_id,
    count(*) AS total_events,
    count(*) FILTER (is_valid) AS valid_events,
    count(*) FILTER (NOT is_valid) AS invalid_events,
    count(*) FILTER (warnings <> '') AS warned_events,
    any_value(code) AS top_error
FROM judged_payloads
LEFT JOIN (
    SELECT batch_id, code
    FROM (SELECT batch_id, unnest(codes) AS code FROM judged_payloads)
    GROUP BY batch_id, code
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY count(*) DESC, code) = 1
) USING (batch_id)
GROUP BY batch_id
