-- uses: orders_with_inferred_items
SELECT
    DATE '2024-06-30' AS run_date, order_id, customer_id, order_date, order_status, payment_method, order_total,
    order_subtotal, product_id, quantity, product_name, category, price_category, line_item_revenue, line_item_cost,
    line_item_profit
FROM orders_with_inferred_items
WHERE order_date <= DATE '2024-06-30'
