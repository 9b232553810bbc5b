-- uses: orders_by_run, customer_lifetime_value
WITH first_touch AS (
    SELECT customer_id, DATE '2024-01-01' AS touched FROM orders_by_run WHERE run = 1
),
second_touch AS (
    SELECT customer_id, DATE '2024-06-01' AS touched
    FROM orders_by_run
    WHERE run = 2 AND (first_run = 2 OR order_date >= (SELECT max(touched) FROM first_touch))
    UNION ALL
    SELECT * FROM first_touch
),
third_touch AS (
    SELECT customer_id, DATE '2024-07-01' AS touched
    FROM orders_by_run
    WHERE run = 3 AND (first_run = 3 OR order_date >= (SELECT max(touched) FROM second_touch))
    UNION ALL
    SELECT * FROM second_touch
)
SELECT v.* REPLACE (touched AS last_calculated_date)
FROM customer_lifetime_value v
JOIN (SELECT customer_id, max(touched) AS touched FROM third_touch GROUP BY customer_id) USING (customer_id)
