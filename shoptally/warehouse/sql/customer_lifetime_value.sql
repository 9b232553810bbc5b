-- uses: orders_by_run
SELECT
    customer_id,
    ifnull(sum(paid), 0)::DECIMAL(18, 2) AS total_revenue,
    count(DISTINCT paid_on) AS total_completed_orders,
    avg(paid) AS avg_order_value,
    max(paid_on) AS last_purchase_date,
    (max(paid_on) - min(paid_on))::INT AS customer_lifetime_days,
    avg(paid) * count(DISTINCT paid_on) * 1.5 AS predicted_ltv,
    DATE '2024-07-01' AS last_calculated_date
FROM (
    SELECT customer_id, if(is_completed, order_total, NULL) AS paid, if(is_completed, order_date, NULL) AS paid_on
    FROM orders_by_run
    WHERE run = 3
)
GROUP BY customer_id
