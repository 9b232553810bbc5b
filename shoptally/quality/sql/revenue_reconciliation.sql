-- uses: stg_orders, dim_customers, fct_orders, customer_lifetime_value, daily_revenue
WITH totals (check_name, total) AS (
    SELECT 'daily_revenue', sum(total_revenue) FROM daily_revenue
    UNION ALL SELECT 'customer_lifetime_value', sum(total_revenue) FROM customer_lifetime_value
    UNION ALL SELECT 'dim_customers', sum(lifetime_value) FROM dim_customers
    UNION ALL SELECT 'fct_orders', sum(line_item_revenue) FROM fct_orders
),
compared AS (
    SELECT
        check_name,
        (SELECT ifnull(sum(order_total), 0) FROM stg_orders WHERE is_completed)::DECIMAL(18, 2) AS expected,
        ifnull(total, 0)::DECIMAL(18, 2) AS actual
    FROM totals
),
checks AS (
    SELECT *, abs(actual - expected) / nullif(expected, 0) AS variance, ifnull(variance < 0.05, actual = 0) AS passed
    FROM compared
    UNION ALL
    SELECT 'row_count', 10, count(*)::DECIMAL(18, 2), NULL, count(*) >= 10 FROM fct_orders
)
SELECT *, avg(passed::INT) OVER () AS pass_rate FROM checks
