-- uses: stg_orders
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    sum(order_total)::DECIMAL(18, 2) AS total_revenue,
    sum(order_total * (payment_method = 'bitcoin')::INT)::DECIMAL(18, 2) AS revenue_bitcoin,
    sum(order_total * (payment_method = 'credit_card')::INT)::DECIMAL(18, 2) AS revenue_credit_card,
    sum(order_total * (payment_method = 'debit_card')::INT)::DECIMAL(18, 2) AS revenue_debit_card,
    sum(order_total * (payment_method = 'paypal')::INT)::DECIMAL(18, 2) AS revenue_paypal,
    sum(order_total * (payment_method = 'unknown')::INT)::DECIMAL(18, 2) AS revenue_unknown
FROM stg_orders
WHERE is_completed
GROUP BY ALL
