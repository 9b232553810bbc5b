-- uses: int_customer_orders
SELECT
    md5(ifnull(customer_id::VARCHAR, '')) AS customer_key,
    * EXCLUDE (lifetime_subtotal, lifetime_shipping, payment_methods_used, return_rate),
    payment_methods_used,
    return_rate,
    value_segment = 'high_value' AS is_high_value,
    customer_status = 'active' AS is_active,
    completed_orders > 0 AND 5 * returned_orders > completed_orders AS is_high_return_customer
FROM int_customer_orders
