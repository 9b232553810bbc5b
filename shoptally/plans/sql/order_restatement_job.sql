-- uses: loaded_orders
WITH daily AS (
    SELECT
        *, loaded_at::DATE AS load_date,
        [customer_id::VARCHAR, order_date::VARCHAR, order_status, payment_method, order_total::VARCHAR,
            shipping_cost::VARCHAR] AS content
    FROM loaded_orders
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id, loaded_at::DATE
        ORDER BY
            loaded_at DESC, customer_id DESC, order_date DESC, order_status DESC NULLS LAST, payment_method DESC,
            order_total DESC, shipping_cost DESC NULLS LAST
    )
),
versions AS (
    SELECT
        *, lag(content) OVER history AS old_content, lag(order_date) OVER history AS old_date,
        lead(load_date, 1, DATE 'infinity') OVER history AS replaced_on
    FROM daily
    WINDOW history AS (PARTITION BY order_id ORDER BY load_date)
),
logged AS (
    SELECT load_date, date_day, count(*) - count(old_content) AS new_orders, count(old_content) AS revised_orders
    FROM (SELECT *, unnest(list_distinct([order_date, old_date])) AS date_day FROM versions)
    WHERE content IS DISTINCT FROM old_content
    GROUP BY ALL
),
totals AS (
    SELECT
        logged.*, count(order_id) AS total_orders,
        ifnull(sum(order_total) FILTER (is_completed), 0)::DECIMAL(18, 2) AS total_revenue
    FROM logged
    LEFT JOIN versions v ON order_date = date_day AND v.load_date <= logged.load_date AND logged.load_date < replaced_on
    GROUP BY ALL
)
SELECT
    *,
    (total_revenue - ifnull(lag(total_revenue) OVER (PARTITION BY date_day ORDER BY load_date), 0))::DECIMAL(18, 2)
        AS revenue_change
FROM totals
