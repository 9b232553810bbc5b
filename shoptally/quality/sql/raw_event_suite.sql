WITH counts (column_name, expectation, evaluated, failing) AS (
    SELECT unnest(['event_id', 'event_time']), 'exists', 1, 0
    UNION ALL SELECT 'event_id', 'not_null', count(*), count(*) - count(event_id) FROM raw_events
    UNION ALL SELECT 'event_time', 'not_null', count(*), count(*) - count(event_time) FROM raw_events
    UNION ALL SELECT 'event_id', 'unique', count(event_id), count(event_id) FILTER (copies > 1)
        FROM (SELECT event_id, count(*) OVER (PARTITION BY event_id) AS copies FROM raw_events)
    UNION ALL SELECT 'event_type', 'in_set', count(event_type), count(*) FILTER (
        event_type NOT IN ('page_view', 'click', 'add_to_cart', 'purchase', 'search', 'login', 'logout'))
            FROM raw_events
    UNION ALL SELECT 'price', 'between', count(price), count(*) FILTER (price NOT BETWEEN 0 AND 100000) FROM raw_events
    UNION ALL SELECT 'quantity', 'between', count(quantity), count(*) FILTER (quantity NOT BETWEEN 1 AND 100)
        FROM raw_events
    UNION ALL SELECT 'country', 'length', count(country), count(*) FILTER (length(country) <> 2) FROM raw_events
),
judged AS (SELECT *, failing = 0 OR (expectation = 'between' AND 100 * failing <= evaluated) AS passed FROM counts)
SELECT *, avg(passed::INT) OVER () AS suite_pass_rate FROM judged
