-- uses: int_customer_orders, int_order_items
SELECT *, failures = 0 AS passed
FROM (VALUES
    ('int_customer_orders', 'customer_id', 'unique',
        (SELECT count(customer_id) FROM (SELECT customer_id FROM int_customer_orders GROUP BY 1 HAVING count(*) > 1))),
    ('int_customer_orders', 'customer_id', 'not_null', (SELECT count(*) - count(customer_id) FROM int_customer_orders)),
    ('int_customer_orders', 'lifetime_value', 'between',
        (SELECT count(*) FROM int_customer_orders WHERE lifetime_value < 0)),
    ('int_customer_orders', 'return_rate', 'between',
        (SELECT count(*) FROM int_customer_orders WHERE return_rate NOT BETWEEN 0 AND 1)),
    ('int_order_items', 'order_id', 'not_null', (SELECT count(*) - count(order_id) FROM int_order_items)),
    ('int_order_items', 'product_id', 'not_null', (SELECT count(*) - count(product_id) FROM int_order_items))
) tests (model, column_name, test_name, failures)
