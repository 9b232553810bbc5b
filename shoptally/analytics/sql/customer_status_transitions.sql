-- uses: stg_customers, stg_orders
WITH customer_months AS (
    SELECT
        customer_id,
        min(signup_date) AS signup_date,
        last_day(unnest(generate_series(DATE '2021-12-01', DATE '2024-06-01', INTERVAL 1 MONTH))) AS month_end
    FROM stg_customers
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
statuses AS (
    SELECT
        c.customer_id,
        month_end,
        CASE
            WHEN month_end < signup_date THEN 'not_signed_up'
            WHEN month_end - max(order_date) <= 30 THEN 'active'
            WHEN month_end - max(order_date) <= 90 THEN 'declining'
            WHEN month_end - max(order_date) > 90 THEN 'at_risk'
            ELSE 'never_ordered'
        END AS to_status
    FROM customer_months c
    LEFT JOIN stg_orders o ON o.customer_id = c.customer_id AND order_date <= month_end
    GROUP BY c.customer_id, signup_date, month_end
)
SELECT month_end, from_status, to_status, count(*) AS customers
FROM (SELECT *, lag(to_status) OVER (PARTITION BY customer_id ORDER BY month_end) AS from_status FROM statuses)
WHERE from_status IS NOT NULL
GROUP BY 1, 2, 3
