-- uses: event_offences
SELECT
    check_name,
    (row_number() OVER (PARTITION BY check_name ORDER BY created_at DESC, ingest_id DESC))::INT AS sample_rank,
    ingest_id, event_id, created_at,
    count(*) OVER (PARTITION BY check_name) AS total_failing
FROM event_offences
QUALIFY sample_rank <= 10
