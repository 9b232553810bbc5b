-- uses: daily_revenue
WITH days AS (SELECT *, row_number() OVER (ORDER BY date_day) AS n FROM daily_revenue)
SELECT
    d.date_day, d.total_revenue, d.completed_orders, d.avg_order_value,
    (SELECT avg(total_revenue) FROM days WHERE n BETWEEN d.n - 6 AND d.n) AS revenue_7day_ma,
    (SELECT avg(total_revenue) FROM days WHERE n BETWEEN d.n - 29 AND d.n) AS revenue_30day_ma,
    m.total_revenue AS revenue_30days_ago,
    y.total_revenue AS revenue_1year_ago,
    100 * (d.total_revenue - m.total_revenue)::DOUBLE / nullif(m.total_revenue, 0) AS mom_growth_rate,
    100 * (d.total_revenue - y.total_revenue)::DOUBLE / nullif(y.total_revenue, 0) AS yoy_growth_rate
FROM days d
LEFT JOIN days m ON m.n = d.n - 30
LEFT JOIN days y ON y.n = d.n - 365
ORDER BY d.date_day DESC
