-- uses: customers_as_of
SELECT
    as_of AS run_date, customer_id, country_code, customer_segment, total_orders, completed_orders, lifetime_value,
    avg_order_value, last_order_date, value_segment, customer_status
FROM customers_as_of
WHERE as_of < DATE '2024-07-01'
