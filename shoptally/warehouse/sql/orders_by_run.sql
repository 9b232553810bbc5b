-- uses: loaded_orders, stg_customers
-- The fact rows that each of the three incremental runs sees, and the run that saw them first.
SELECT *, unnest(generate_series(first_run, 3))::INT AS run
FROM (
    SELECT
        o.*, customer_segment, country_code,
        1 + (loaded_at >= TIMESTAMP '2024-01-01 02:00:00')::INT + (loaded_at >= TIMESTAMP '2024-06-01 02:00:00')::INT
            AS first_run
    FROM loaded_orders o
    LEFT JOIN stg_customers USING (customer_id)
)
