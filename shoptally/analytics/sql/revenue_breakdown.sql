-- uses: fct_orders
SELECT
    concat_ws(
        ',',
        CASE WHEN grouping(order_year) = 0 THEN 'order_year' END,
        CASE WHEN grouping(customer_segment) = 0 THEN 'customer_segment' END,
        CASE WHEN grouping(country_code) = 0 THEN 'country_code' END,
        CASE WHEN grouping(payment_method) = 0 THEN 'payment_method' END
    ) AS grouped_by,
    order_year, customer_segment, country_code, payment_method,
    count(*) AS order_rows,
    count(DISTINCT customer_id) AS customers,
    sum(order_total)::DECIMAL(18, 2) AS revenue
FROM fct_orders
WHERE is_completed
GROUP BY CUBE (order_year, customer_segment, country_code, payment_method)
HAVING count(*) > 0
