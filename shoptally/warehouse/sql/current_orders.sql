-- uses: loaded_orders
SELECT
    order_id,
    loaded_at,
    * EXCLUDE (order_id, loaded_at),
    first_value(order_status) OVER (PARTITION BY order_id ORDER BY loaded_at, order_status NULLS FIRST) AS first_status,
    count(*) OVER (PARTITION BY order_id) AS deliveries
FROM loaded_orders
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY
        loaded_at DESC, customer_id DESC, order_date DESC, order_status DESC NULLS LAST, payment_method DESC,
        order_total DESC, shipping_cost DESC NULLS LAST
)
