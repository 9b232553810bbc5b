-- The percentage is worked out in whole cents, so that halves are exact.
WITH cents AS (
    SELECT *, (unit_price * 100)::HUGEINT AS price_cents, ((unit_price - cost) * 100)::HUGEINT AS margin_cents
    FROM raw_products
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND unit_price > 0
)
SELECT
    product_id,
    trim(product_name, ' ') AS product_name,
    lower(trim(category, ' ')) AS category,
    trim(supplier, ' ') AS supplier,
    unit_price,
    cost AS cost_per_unit,
    TRY_CAST(unit_price - cost AS DECIMAL(10, 2)) AS profit_margin_amount,
    TRY_CAST(
        (sign(margin_cents) * ((abs(margin_cents) * 20000 + price_cents) // (2 * price_cents)))::BIGINT * 0.01
        AS DECIMAL(5, 2)
    ) AS profit_margin_percentage,
    ['low_value', 'medium_value', 'high_value'][1 + (unit_price >= 100)::INT + (unit_price >= 500)::INT]
        AS price_category
FROM cents
