-- uses: stg_customers, stg_orders
-- Each customer row with its order summary: as the lake job sees it on two dates, and with every order.
WITH summaries AS (
    SELECT
        customer_row, as_of, c.customer_id, full_name, email, signup_date, country_code, customer_segment,
        count(DISTINCT order_id) AS total_orders,
        count(DISTINCT order_id) FILTER (is_completed) AS completed_orders,
        count(DISTINCT order_id) FILTER (is_cancelled) AS cancelled_orders,
        count(DISTINCT order_id) FILTER (is_returned) AS returned_orders,
        ifnull(sum(order_total) FILTER (is_completed), 0)::DECIMAL(18, 2) AS lifetime_value,
        ifnull(sum(order_subtotal) FILTER (is_completed), 0)::DECIMAL(18, 2) AS lifetime_subtotal,
        ifnull(sum(shipping_cost) FILTER (is_completed), 0)::DECIMAL(18, 2) AS lifetime_shipping,
        ifnull(avg(order_total) FILTER (is_completed), 0) AS avg_order_value,
        min(order_date) AS first_order_date,
        max(order_date) AS last_order_date,
        string_agg(DISTINCT payment_method, ', ' ORDER BY payment_method) AS payment_methods_used
    FROM (SELECT *, row_number() OVER () AS customer_row FROM stg_customers) c
    JOIN (
        VALUES (DATE '2024-06-29', DATE '2024-06-29'), ('2024-06-30', '2024-06-30'), ('2024-07-01', 'infinity')
    ) dates (as_of, orders_through) ON true
    LEFT JOIN stg_orders o ON o.customer_id = c.customer_id AND order_date <= orders_through
    GROUP BY ALL
)
SELECT
    * EXCLUDE (customer_row),
    ifnull(last_order_date - first_order_date, 0)::INT AS customer_lifetime_days,
    ['low_value', 'medium_value', 'high_value'][1 + (lifetime_value >= 1000)::INT + (lifetime_value >= 10000)::INT]
        AS value_segment,
    ifnull(
        ['active', 'declining', 'at_risk']
            [1 + (as_of - last_order_date > 30)::INT + (as_of - last_order_date > 90)::INT],
        'never_ordered'
    ) AS customer_status,
    ifnull(returned_orders / nullif(completed_orders, 0), 0) AS return_rate
FROM summaries
