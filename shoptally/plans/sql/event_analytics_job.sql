-- uses: judged_payloads
WITH store AS (
    SELECT
        *,
        event_time::DATE AS event_date,
        ifnull(if(event_type = 'purchase', price::DECIMAL(28, 2) * quantity, 0), 0) AS earned
    FROM judged_payloads
    WHERE is_valid
    QUALIFY receipt_id = min(receipt_id) OVER (PARTITION BY event_id)
),
starts AS (SELECT min(event_date) AS start_date FROM store GROUP BY session_id),
sales AS (
    SELECT event_date AS sale_date, product_id, sum(earned) AS revenue
        FROM store WHERE event_type = 'purchase' GROUP BY 1, 2
)
SELECT
    event_date,
    count(*) AS total_events,
    count(DISTINCT hour(event_time)) AS active_hours,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT product_id) AS products,
    (SELECT count(*) FROM starts WHERE start_date = event_date) AS sessions_started,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    sum(earned)::DECIMAL(18, 2) AS total_revenue,
    (SELECT first(product_id ORDER BY revenue DESC, product_id) FROM sales WHERE sale_date = event_date)
        AS top_product_id
FROM store
GROUP BY event_date
