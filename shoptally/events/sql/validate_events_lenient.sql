-- uses: judged_payloads
WITH sorted AS (
    SELECT
        receipt_id,
        is_valid AS strictly_valid,
        [code FOR code IN codes IF code NOT IN ('bad_country', 'bad_ip_address')] AS hard,
        [code FOR code IN codes || [warnings] IF code IN ('bad_country', 'bad_ip_address', 'anonymous_user')] AS soft
    FROM judged_payloads
)
SELECT
    receipt_id,
    len(hard) = 0 AS is_valid,
    len(hard) = 0 AND NOT strictly_valid AS is_rescued,
    array_to_string(hard, ',') AS errors,
    array_to_string(soft, ',') AS warnings
FROM sorted
