-- uses: stg_orders, customer_snapshot
WITH versions AS (SELECT *, nullif(lower(trim(customer_segment, ' ')), '') AS segment FROM customer_snapshot)
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    ifnull(back_then.segment, 'unknown') AS segment_then,
    ifnull(today.segment, 'unknown') AS segment_now,
    count(*) AS order_rows,
    sum(order_total)::DECIMAL(18, 2) AS revenue
FROM stg_orders o
LEFT JOIN versions back_then
    ON back_then.customer_id = o.customer_id
    AND back_then.valid_from < order_date + 1
    AND ifnull(back_then.valid_to, 'infinity') >= order_date + 1
LEFT JOIN (FROM versions WHERE valid_to IS NULL) today ON today.customer_id = o.customer_id
WHERE is_completed
GROUP BY 1, 2, 3
