-- uses: stg_orders, stg_products
WITH earnings AS (
    SELECT
        category,
        product_id,
        sum(quantity)::BIGINT AS units,
        sum(quantity * unit_price::DECIMAL(28, 2))::DECIMAL(18, 2) AS revenue,
        sum(quantity * (unit_price - cost_per_unit)::DECIMAL(28, 2))::DECIMAL(18, 2) AS profit
    FROM raw_order_items
    JOIN stg_products USING (product_id)
    WHERE order_id IN (SELECT order_id FROM stg_orders WHERE is_completed)
        AND quantity IS NOT NULL AND cost_per_unit IS NOT NULL
    GROUP BY category, product_id
)
SELECT
    category,
    (row_number() OVER (PARTITION BY category ORDER BY profit DESC, product_id))::INT AS profit_rank,
    product_id, units, revenue, profit
FROM earnings
QUALIFY profit_rank <= 5
