-- uses: stg_orders
WITH purchases AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM stg_orders
    WHERE is_completed
),
months AS (
    SELECT
        cohort_month,
        date_diff('month', cohort_month, order_date)::INT AS months_since,
        (SELECT count(DISTINCT customer_id) FROM purchases c WHERE c.cohort_month = p.cohort_month) AS cohort_size,
        count(DISTINCT customer_id) AS active_customers,
        sum(order_total)::DECIMAL(18, 2) AS revenue
    FROM purchases p
    GROUP BY 1, 2
)
SELECT
    * EXCLUDE (revenue),
    active_customers / cohort_size AS retention_rate,
    revenue,
    (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since))::DECIMAL(18, 2) AS cumulative_revenue
FROM months
