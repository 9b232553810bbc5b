-- uses: stored_events
WITH allowed (name) AS (SELECT unnest(['page_view', 'click', 'add_to_cart', 'purchase', 'search', 'login', 'logout']))
SELECT
    event_type,
    count(*) AS event_count,
    min(created_at) AS first_stored_at,
    max(created_at) AS last_stored_at,
    (SELECT name FROM allowed WHERE name = lower(trim(event_type, ' '))) AS likely_type
FROM stored_events
WHERE event_type NOT IN (FROM allowed)
GROUP BY event_type
