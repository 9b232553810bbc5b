-- uses: stored_events
SELECT
    * EXCLUDE (earned),
    date_trunc('hour', event_time) AS hour,
    event_time::DATE AS date,
    dayofweek(event_time)::INT AS day_of_week,
    hour(event_time)::INT AS hour_of_day,
    isodow(event_time) >= 6 AS is_weekend,
    if(lower(trim(device_type, ' ')) IN ('mobile', 'desktop', 'tablet'), lower(trim(device_type, ' ')), 'other')
        AS device_category,
    CASE
        WHEN price < 50 THEN 'budget'
        WHEN price < 200 THEN 'mid-range'
        WHEN price < 1000 THEN 'premium'
        WHEN price >= 1000 THEN 'luxury'
    END AS price_tier
FROM stored_events
