-- uses: stg_orders
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY last_purchase_date) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (
    SELECT
        customer_id,
        max(order_date) AS last_purchase_date,
        count(DISTINCT order_date) AS purchase_days,
        sum(order_total)::DECIMAL(18, 2) AS total_revenue
    FROM stg_orders
    WHERE is_completed
    GROUP BY customer_id
)
