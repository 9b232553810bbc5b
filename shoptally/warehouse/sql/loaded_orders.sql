-- The staged orders, each with the time of its load.
SELECT
    order_id,
    customer_id,
    order_date,
    status AS order_status,
    coalesce(codes.method, 'unknown') AS payment_method,
    order_total,
    shipping_cost,
    TRY_CAST(order_total - shipping_cost AS DECIMAL(10, 2)) AS order_subtotal,
    status IS NOT DISTINCT FROM 'completed' AS is_completed,
    status IS NOT DISTINCT FROM 'cancelled' AS is_cancelled,
    status IS NOT DISTINCT FROM 'returned' AS is_returned,
    loaded_at AT TIME ZONE 'UTC' AS loaded_at
FROM (SELECT *, lower(trim(order_status, ' ')) AS status FROM raw_orders)
LEFT JOIN (VALUES ('cc', 'credit_card'), ('db', 'debit_card'), ('pp', 'paypal'), ('bc', 'bitcoin')) codes (code, method)
    ON codes.code = lower(trim(payment_method, ' '))
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND order_total >= 0
