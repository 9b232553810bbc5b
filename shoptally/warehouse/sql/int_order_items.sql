-- uses: orders_with_inferred_items
SELECT
    order_id, customer_id, order_date, product_id, product_name, category, price_category, quantity, unit_price,
    cost_per_unit, line_item_revenue, line_item_cost, line_item_profit, order_total, payment_method
FROM orders_with_inferred_items
WHERE product_id IS NOT NULL
