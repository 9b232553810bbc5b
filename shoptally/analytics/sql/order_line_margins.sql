-- uses: stg_orders, stg_products
WITH lines AS (
    SELECT
        order_id,
        count(*) AS pairs,
        count(DISTINCT product_id) AS products,
        sum(quantity * unit_price::DECIMAL(28, 2)) AS revenue,
        sum(quantity * cost_per_unit::DECIMAL(28, 2)) AS cost,
        sum(quantity * (unit_price - cost_per_unit)::DECIMAL(28, 2)) AS profit
    FROM raw_order_items
    JOIN stg_products USING (product_id)
    GROUP BY order_id
)
SELECT
    order_id, order_status, order_subtotal,
    ifnull(pairs, 0) AS line_count,
    ifnull(products, 0) AS distinct_products_count,
    ifnull(revenue, 0)::DECIMAL(18, 2) AS line_item_revenue,
    ifnull(cost, 0)::DECIMAL(18, 2) AS line_item_cost,
    ifnull(profit, 0)::DECIMAL(18, 2) AS line_item_profit,
    (order_subtotal - ifnull(revenue, 0))::DECIMAL(18, 2) AS subtotal_gap
FROM stg_orders
LEFT JOIN lines USING (order_id)
