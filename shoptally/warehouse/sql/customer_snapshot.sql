WITH best AS (
    SELECT * REPLACE (updated_at AT TIME ZONE 'UTC' AS updated_at)
    FROM customer_extracts
    WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, extract_date ORDER BY updated_at DESC, record_id DESC) = 1
)
SELECT
    customer_id,
    updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
    record_id, email, country, customer_segment
FROM best
WHERE NOT EXISTS (
    SELECT 1 FROM best earlier
    WHERE earlier.customer_id = best.customer_id
        AND earlier.extract_date < best.extract_date
        AND earlier.updated_at >= best.updated_at
)
