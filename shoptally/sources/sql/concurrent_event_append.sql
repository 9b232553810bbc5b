-- uses: stored_events
SELECT
    writer,
    created_at::DATE AS stored_date,
    count(*) AS stored_rows,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    (sum(count(*)) OVER (PARTITION BY writer))::BIGINT AS writer_inserted
FROM (SELECT *, ((ingest_id % 3 + 3) % 3)::INT AS writer FROM stored_events)
GROUP BY 1, 2
