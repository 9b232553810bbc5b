-- uses: stg_orders
SELECT
    order_date AS date_day,
    count(*) AS total_orders,
    count(*) FILTER (is_completed) AS completed_orders,
    sum(earned)::DECIMAL(18, 2) AS total_revenue,
    sum(if(payment_method = 'credit_card', earned, 0))::DECIMAL(18, 2) AS revenue_credit_card,
    sum(if(payment_method = 'paypal', earned, 0))::DECIMAL(18, 2) AS revenue_paypal,
    sum(if(payment_method = 'debit_card', earned, 0))::DECIMAL(18, 2) AS revenue_debit_card,
    avg(order_total) FILTER (is_completed) AS avg_order_value
FROM (SELECT *, if(is_completed, order_total, 0) AS earned FROM stg_orders)
GROUP BY order_date
