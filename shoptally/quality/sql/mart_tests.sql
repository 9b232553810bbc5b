-- uses: dim_customers, fct_orders, customer_lifetime_value, daily_revenue
SELECT *, failures = 0 AS passed
FROM (VALUES
    ('dim_customers', 'customer_key', 'unique',
        (SELECT count(customer_key) FROM (SELECT customer_key FROM dim_customers GROUP BY 1 HAVING count(*) > 1))),
    ('dim_customers', 'customer_key', 'not_null', (SELECT count(*) - count(customer_key) FROM dim_customers)),
    ('dim_customers', 'customer_id', 'unique',
        (SELECT count(customer_id) FROM (SELECT customer_id FROM dim_customers GROUP BY 1 HAVING count(*) > 1))),
    ('dim_customers', 'customer_id', 'not_null', (SELECT count(*) - count(customer_id) FROM dim_customers)),
    ('dim_customers', 'customer_id', 'unique_combination',
        (SELECT count(*) FROM (SELECT customer_id FROM dim_customers GROUP BY 1 HAVING count(*) > 1))),
    ('dim_customers', 'customer_id', 'high_value_has_orders',
        (SELECT count(customer_id) FROM dim_customers ANTI JOIN fct_orders USING (customer_id) WHERE is_high_value)),
    ('dim_customers', 'lifetime_value', 'not_null', (SELECT count(*) - count(lifetime_value) FROM dim_customers)),
    ('dim_customers', 'lifetime_value', 'between', (SELECT count(*) FROM dim_customers WHERE lifetime_value < 0)),
    ('fct_orders', 'order_key', 'unique',
        (SELECT count(order_key) FROM (SELECT order_key FROM fct_orders GROUP BY 1 HAVING count(*) > 1))),
    ('fct_orders', 'order_key', 'not_null', (SELECT count(*) - count(order_key) FROM fct_orders)),
    ('fct_orders', 'order_id', 'unique',
        (SELECT count(order_id) FROM (SELECT order_id FROM fct_orders GROUP BY 1 HAVING count(*) > 1))),
    ('fct_orders', 'order_id', 'not_null', (SELECT count(*) - count(order_id) FROM fct_orders)),
    ('fct_orders', 'customer_key', 'not_null', (SELECT count(*) - count(customer_key) FROM fct_orders)),
    ('fct_orders', 'customer_key', 'relationships',
        (SELECT count(customer_key) FROM fct_orders ANTI JOIN dim_customers USING (customer_key))),
    ('fct_orders', 'order_total', 'not_null', (SELECT count(*) - count(order_total) FROM fct_orders)),
    ('fct_orders', 'order_total', 'between', (SELECT count(*) FROM fct_orders WHERE order_total < 0)),
    ('fct_orders', 'order_total', 'positive_when_completed',
        (SELECT count(*) FROM fct_orders WHERE is_completed AND order_total <= 0)),
    ('customer_lifetime_value', 'customer_id', 'unique',
        (SELECT count(customer_id)
            FROM (SELECT customer_id FROM customer_lifetime_value GROUP BY 1 HAVING count(*) > 1))),
    ('customer_lifetime_value', 'customer_id', 'not_null',
        (SELECT count(*) - count(customer_id) FROM customer_lifetime_value)),
    ('customer_lifetime_value', 'total_revenue', 'not_null',
        (SELECT count(*) - count(total_revenue) FROM customer_lifetime_value)),
    ('daily_revenue', 'date_day', 'unique',
        (SELECT count(date_day) FROM (SELECT date_day FROM daily_revenue GROUP BY 1 HAVING count(*) > 1))),
    ('daily_revenue', 'date_day', 'not_null', (SELECT count(*) - count(date_day) FROM daily_revenue)),
    ('daily_revenue', 'total_revenue', 'not_null', (SELECT count(*) - count(total_revenue) FROM daily_revenue))
) tests (model, column_name, test_name, failures)
