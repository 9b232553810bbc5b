-- uses: payload_fields
SELECT
    *,
    if(is_malformed, ['malformed_json'], [code FOR code IN [
        CASE WHEN event_id IS NULL THEN 'missing_event_id' END,
        CASE WHEN event_type IS NULL THEN 'missing_event_type' END,
        CASE WHEN time_text IS NULL THEN 'missing_timestamp' END,
        CASE WHEN session_id IS NULL THEN 'missing_session_id' END,
        CASE WHEN regexp_replace(event_id, '[0-9a-fA-F]', '0', 'g') <> '00000000-0000-0000-0000-000000000000'
            THEN 'bad_event_id' END,
        CASE WHEN event_type NOT IN ('page_view', 'click', 'add_to_cart', 'purchase', 'search', 'login', 'logout')
            THEN 'bad_event_type' END,
        CASE WHEN time_text IS NOT NULL AND event_time IS NULL THEN 'bad_timestamp' END,
        CASE WHEN event_time > received_at + INTERVAL 1 HOUR THEN 'future_timestamp' END,
        CASE WHEN price_text IS NOT NULL AND (price IS NULL OR price < 0) THEN 'bad_price' END,
        CASE WHEN NOT regexp_full_match(country, '[A-Za-z][A-Za-z]') THEN 'bad_country' END,
        CASE WHEN NOT regexp_full_match(ip_address, '\d{1,3}(\.\d{1,3}){3}')
            OR list_max([TRY_CAST(part AS INT) FOR part IN string_split(ip_address, '.')]) > 255
            THEN 'bad_ip_address' END,
        CASE WHEN event_type = 'purchase' AND (product_id IS NULL OR price_text IS NULL) THEN 'incomplete_purchase' END
    ] IF code IS NOT NULL]) AS codes,
    len(codes) = 0 AS is_valid,
    array_to_string(codes, ',') AS errors,
    if(NOT is_malformed AND user_id IS NULL, 'anonymous_user', '') AS warnings
FROM payload_fields
