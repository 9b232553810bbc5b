-- uses: dim_customers, loaded_orders
SELECT customer_id, lifetime_value, first_order_date
FROM dim_customers
ANTI JOIN (FROM loaded_orders WHERE loaded_at < TIMESTAMP '2023-01-01') USING (customer_id)
WHERE is_high_value
