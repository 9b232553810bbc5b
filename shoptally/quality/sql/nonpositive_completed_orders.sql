-- uses: fct_orders
SELECT order_id, order_total, order_status FROM fct_orders WHERE is_completed AND NOT order_total > 0
