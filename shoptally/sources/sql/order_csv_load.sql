WITH split AS (
    SELECT line_id, file_name, line_text, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM order_csv_lines
    WHERE line_no <> 1 AND line_text <> ''
),
unquoted AS (
    SELECT *, [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '') FOR field IN raw] AS f FROM split
),
judged AS (
    SELECT
        line_id,
        file_name,
        CASE WHEN len(raw) = 7 AND array_to_string(raw, ',') = line_text
            AND len([id FOR id IN f[1:2] IF NOT regexp_full_match(id, '-?\d+')
                OR (id IS NOT NULL AND TRY_CAST(id AS BIGINT) IS NULL)]) = 0
            AND (f[3] IS NULL OR (regexp_full_match(f[3], '\d{4}-\d\d-\d\d') AND TRY_CAST(f[3] AS DATE) IS NOT NULL))
            AND len([amount FOR amount IN f[6:7] IF NOT regexp_full_match(amount, '-?\d{1,8}(\.\d\d?)?')]) = 0
        THEN f END AS f
    FROM unquoted
)
SELECT
    line_id, file_name, f IS NULL AS is_malformed, f[1]::BIGINT AS order_id, f[2]::BIGINT AS customer_id,
    f[3]::DATE AS order_date, f[4] AS order_status, f[5] AS payment_method, f[6]::DECIMAL(10, 2) AS order_total,
    f[7]::DECIMAL(10, 2) AS shipping_cost
FROM judged
