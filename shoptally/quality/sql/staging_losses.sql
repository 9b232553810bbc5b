SELECT source_table, unusable_columns, count(*) AS row_count
FROM (
    SELECT
        'raw_customers' AS source_table,
        concat_ws(
            ',', if(signup_date IS NULL, 'signup_date', NULL), if(contains(email, '@'), NULL, 'email')
        ) AS unusable_columns
    FROM raw_customers
    UNION ALL
    SELECT
        'raw_orders',
        concat_ws(
            ',', if(order_id IS NULL, 'order_id', NULL), if(customer_id IS NULL, 'customer_id', NULL),
            if(order_date IS NULL, 'order_date', NULL), if(order_total >= 0, NULL, 'order_total')
        )
    FROM raw_orders
    UNION ALL
    SELECT
        'raw_products',
        concat_ws(
            ',', if(product_id IS NULL, 'product_id', NULL), if(product_name IS NULL, 'product_name', NULL),
            if(unit_price > 0, NULL, 'unit_price')
        )
    FROM raw_products
)
GROUP BY ALL
