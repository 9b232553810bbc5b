-- uses: judged_payloads
SELECT
    if(is_valid, 'store', 'quarantine') AS sink,
    received_at::DATE AS received_date,
    errors,
    count(*) AS payloads,
    count(*) FILTER (warnings <> '') AS warned
FROM judged_payloads
GROUP BY 1, 2, 3
