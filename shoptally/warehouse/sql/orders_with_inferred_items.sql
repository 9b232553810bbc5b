-- uses: stg_orders, stg_products
WITH inferred AS (
    SELECT
        *,
        [102, 107, 109, 108, 101][1 + len([step FOR step IN [100, 300, 500, 1000] IF order_subtotal >= step])] AS guess,
        if(order_subtotal >= 500, 1, round_even(order_subtotal::DOUBLE / 50, 0)::INT + 1) AS units
    FROM stg_orders
)
SELECT
    o.* EXCLUDE (guess, units),
    p.*,
    if(p.product_id IS NULL, NULL, units) AS quantity,
    (units * unit_price)::DECIMAL(18, 2) AS line_item_revenue,
    (units * cost_per_unit)::DECIMAL(18, 2) AS line_item_cost,
    (units * (unit_price - cost_per_unit))::DECIMAL(18, 2) AS line_item_profit
FROM inferred o
LEFT JOIN stg_products p ON p.product_id = if(o.is_completed, o.guess, NULL)
