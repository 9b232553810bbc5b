WITH users AS (SELECT session_id, user_id, count(*) AS events FROM raw_events WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT
    session_id,
    count(*) AS user_count,
    sum(events)::BIGINT AS event_count,
    first(user_id ORDER BY events DESC, user_id) AS main_user_id,
    (sum(events) - max(events))::BIGINT AS other_events
FROM users
GROUP BY session_id
HAVING count(*) > 1
