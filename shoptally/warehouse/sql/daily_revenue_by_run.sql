-- uses: orders_by_run
SELECT
    order_date AS date_day,
    count(*) AS total_orders,
    count(*) FILTER (is_completed) AS completed_orders,
    sum(earned)::DECIMAL(18, 2) AS total_revenue,
    sum(if(is_completed, order_subtotal, 0))::DECIMAL(18, 2) AS total_subtotal,
    sum(if(is_completed, shipping_cost, 0))::DECIMAL(18, 2) AS total_shipping,
    avg(order_total) FILTER (is_completed) AS avg_order_value,
    sum(if(payment_method = 'credit_card', earned, 0))::DECIMAL(18, 2) AS revenue_credit_card,
    sum(if(payment_method = 'paypal', earned, 0))::DECIMAL(18, 2) AS revenue_paypal,
    sum(if(payment_method = 'debit_card', earned, 0))::DECIMAL(18, 2) AS revenue_debit_card,
    sum(if(customer_segment = 'premium', earned, 0))::DECIMAL(18, 2) AS revenue_premium,
    sum(if(customer_segment = 'enterprise', earned, 0))::DECIMAL(18, 2) AS revenue_enterprise,
    sum(if(customer_segment = 'standard', earned, 0))::DECIMAL(18, 2) AS revenue_standard,
    sum(if(country_code = 'USA', earned, 0))::DECIMAL(18, 2) AS revenue_usa,
    sum(if(country_code = 'UK', earned, 0))::DECIMAL(18, 2) AS revenue_uk,
    run AS written_by_run,
    max(first_run) AS last_touched_by
FROM (SELECT *, if(is_completed, order_total, 0) AS earned FROM orders_by_run)
GROUP BY run, order_date
