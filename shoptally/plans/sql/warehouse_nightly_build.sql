-- uses: staging_tests, mart_tests
WITH models (model, layer, row_count, amount) AS (
    SELECT 'stg_customers', 'staging', count(*), NULL FROM stg_customers
    UNION ALL SELECT 'stg_orders', 'staging', count(*), ifnull(sum(order_total), 0) FROM stg_orders
    UNION ALL SELECT 'stg_products', 'staging', count(*), NULL FROM stg_products
    UNION ALL SELECT 'dim_customers', 'marts', count(*), ifnull(sum(lifetime_value), 0) FROM dim_customers
    UNION ALL SELECT 'fct_orders', 'marts', count(*), ifnull(sum(order_total), 0) FROM fct_orders
    UNION ALL SELECT 'daily_revenue', 'metrics', count(*), ifnull(sum(total_revenue), 0) FROM daily_revenue
    UNION ALL SELECT 'customer_lifetime_value', 'metrics', count(*), ifnull(sum(total_revenue), 0)
        FROM customer_lifetime_value
)
SELECT
    model, layer, row_count,
    count(*) FILTER (NOT passed) AS failed_tests,
    sum(failures)::BIGINT AS failures,
    amount::DECIMAL(18, 2) AS amount
FROM models
JOIN (FROM staging_tests UNION ALL FROM mart_tests) USING (model)
WHERE EXISTS (FROM raw_orders WHERE loaded_at >= TIMESTAMPTZ '2024-06-30 02:00:00+00')
GROUP BY ALL
