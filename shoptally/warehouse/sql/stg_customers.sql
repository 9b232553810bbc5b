WITH named AS (
    SELECT
        *,
        [
            array_to_string([
                CASE WHEN i = 1 OR name[i - 1] IN (' ', '-') THEN upper(name[i]) ELSE lower(name[i]) END
                FOR i IN generate_series(1, length(name))
            ], '')
            FOR name IN [trim(first_name, ' '), trim(last_name, ' ')]
        ] AS names
    FROM raw_customers
    WHERE contains(email, '@') AND signup_date IS NOT NULL
)
SELECT
    customer_id,
    names[1] AS first_name,
    names[2] AS last_name,
    lower(trim(email, ' ')) AS email,
    signup_date,
    upper(trim(country, ' ')) AS country_code,
    lower(trim(customer_segment, ' ')) AS customer_segment,
    names[1] || ' ' || names[2] AS full_name
FROM named
