-- uses: stg_customers, stg_orders
SELECT
    order_id, customer_id, order_date, order_total,
    if(customer_id IN (SELECT customer_id FROM raw_customers), 'filtered', 'unknown') AS reason
FROM stg_orders
ANTI JOIN stg_customers USING (customer_id)
