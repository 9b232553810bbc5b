-- uses: judged_payloads
WITH decided AS (
    SELECT
        *,
        CASE
            WHEN NOT is_valid THEN 'quarantined'
            WHEN event_id IN (SELECT event_id FROM raw_events) THEN 'duplicate'
            WHEN receipt_id > min(receipt_id) OVER (PARTITION BY event_id, is_valid) THEN 'duplicate'
            ELSE 'inserted'
        END AS outcome
    FROM judged_payloads
)
SELECT receipt_id, outcome, event_id, if(outcome = 'inserted', event_time::DATE, NULL) AS event_date, errors
    FROM decided
