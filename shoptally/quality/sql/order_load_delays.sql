-- uses: loaded_orders
SELECT *, sum(revenue) OVER (ORDER BY days_late)::DOUBLE / nullif(sum(revenue) OVER (), 0) AS revenue_share_loaded
FROM (
    SELECT
        greatest(loaded_at::DATE - order_date, 0)::INT AS days_late,
        count(*) AS order_rows,
        sum(if(is_completed, order_total, 0))::DECIMAL(18, 2) AS revenue
    FROM loaded_orders
    GROUP BY ALL
)
