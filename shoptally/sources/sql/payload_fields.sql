-- Every payload with its fields. DuckDB takes the first of a repeated field, where the job takes the last.
WITH documents AS (
    SELECT
        receipt_id, batch_id, received_at AT TIME ZONE 'UTC' AS received_at,
        CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM event_payloads
),
texts AS (
    SELECT *, doc ->> 'timestamp' AS time_text, doc ->> 'price' AS price_text, doc ->> 'quantity' AS quantity_text
    FROM documents
)
SELECT
    receipt_id,
    doc IS NULL AS is_malformed,
    doc ->> 'event_id' AS event_id,
    doc ->> 'event_type' AS event_type,
    CASE WHEN regexp_full_match(time_text,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?') THEN
        TRY_CAST(if(regexp_matches(time_text, '(Z|[+-]\d\d:\d\d)$'), time_text, time_text || 'Z') AS TIMESTAMPTZ)
        AT TIME ZONE 'UTC'
    END AS event_time,
    doc ->> 'user_id' AS user_id,
    doc ->> 'session_id' AS session_id,
    doc ->> 'page_url' AS page_url,
    doc ->> 'device_type' AS device_type,
    doc ->> 'country' AS country,
    doc ->> 'ip_address' AS ip_address,
    doc ->> 'product_id' AS product_id,
    doc ->> 'category' AS category,
    CASE WHEN json_type(doc, 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR regexp_full_match(price_text, '-?\d+(\.\d+)?')
        THEN TRY_CAST(price_text AS DECIMAL(10, 2))
    END AS price,
    CASE WHEN regexp_full_match(quantity_text, '-?\d+') THEN TRY_CAST(quantity_text AS INT) END AS quantity,
    batch_id, received_at, time_text, price_text
FROM texts
