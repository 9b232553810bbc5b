-- uses: stg_customers, stg_orders, stg_products
SELECT *, failures = 0 AS passed
FROM (VALUES
    ('stg_customers', 'customer_id', 'unique',
        (SELECT count(customer_id) FROM (SELECT customer_id FROM stg_customers GROUP BY 1 HAVING count(*) > 1))),
    ('stg_customers', 'customer_id', 'not_null', (SELECT count(*) - count(customer_id) FROM stg_customers)),
    ('stg_customers', 'email', 'not_null', (SELECT count(*) - count(email) FROM stg_customers)),
    ('stg_customers', 'email', 'regex', (
        SELECT count(*) FROM stg_customers
        WHERE NOT regexp_full_match(email, '[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.-]+'))),
    ('stg_customers', 'signup_date', 'not_null', (SELECT count(*) - count(signup_date) FROM stg_customers)),
    ('stg_customers', 'signup_date', 'between',
        (SELECT count(*) FROM stg_customers WHERE signup_date NOT BETWEEN '2020-01-01' AND '2024-07-01')),
    ('stg_customers', 'customer_segment', 'accepted_values',
        (SELECT count(*) FROM stg_customers WHERE customer_segment NOT IN ('standard', 'premium', 'enterprise'))),
    ('stg_orders', 'order_id', 'unique',
        (SELECT count(order_id) FROM (SELECT order_id FROM stg_orders GROUP BY 1 HAVING count(*) > 1))),
    ('stg_orders', 'order_id', 'not_null', (SELECT count(*) - count(order_id) FROM stg_orders)),
    ('stg_orders', 'customer_id', 'not_null', (SELECT count(*) - count(customer_id) FROM stg_orders)),
    ('stg_orders', 'customer_id', 'relationships',
        (SELECT count(customer_id) FROM stg_orders ANTI JOIN stg_customers USING (customer_id))),
    ('stg_orders', 'order_total', 'not_null', (SELECT count(*) - count(order_total) FROM stg_orders)),
    ('stg_orders', 'order_total', 'between',
        (SELECT count(*) FROM stg_orders WHERE order_total NOT BETWEEN 0 AND 1000000)),
    ('stg_orders', 'order_status', 'accepted_values', (
        SELECT count(*) FROM stg_orders
        WHERE order_status NOT IN ('completed', 'cancelled', 'shipped', 'returned', 'pending'))),
    ('stg_products', 'product_id', 'unique',
        (SELECT count(product_id) FROM (SELECT product_id FROM stg_products GROUP BY 1 HAVING count(*) > 1))),
    ('stg_products', 'product_id', 'not_null', (SELECT count(*) - count(product_id) FROM stg_products)),
    ('stg_products', 'unit_price', 'not_null', (SELECT count(*) - count(unit_price) FROM stg_products)),
    ('stg_products', 'unit_price', 'between', (SELECT count(*) FROM stg_products WHERE unit_price < 0)),
    ('stg_products', 'profit_margin_percentage', 'between',
        (SELECT count(*) FROM stg_products WHERE profit_margin_percentage NOT BETWEEN 0 AND 100))
) tests (model, column_name, test_name, failures)
