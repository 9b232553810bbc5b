-- uses: stg_orders, dim_customers, int_order_items
WITH items AS (
    SELECT order_id, sum(COLUMNS('line_item_.*')), count(DISTINCT product_id) AS products
    FROM int_order_items
    GROUP BY order_id
)
SELECT
    md5(order_id::VARCHAR) AS order_key, order_id, customer_key, customer_id, order_date,
    year(order_date)::INT AS order_year,
    month(order_date)::INT AS order_month,
    day(order_date)::INT AS order_day,
    dayofweek(order_date)::INT AS order_day_of_week,
    order_status, payment_method, customer_segment, country_code, order_total, order_subtotal, shipping_cost,
    ifnull(line_item_revenue, 0)::DECIMAL(18, 2) AS line_item_revenue,
    ifnull(line_item_cost, 0)::DECIMAL(18, 2) AS line_item_cost,
    ifnull(line_item_profit, 0)::DECIMAL(18, 2) AS line_item_profit,
    if(order_subtotal > 0, shipping_cost / order_subtotal, 0) AS shipping_to_subtotal_ratio,
    ifnull(products, 0) AS distinct_products_count,
    is_completed, is_cancelled, is_returned
FROM stg_orders
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN items USING (order_id)
