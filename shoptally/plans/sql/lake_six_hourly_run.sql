-- uses: stg_customers, order_enrichment_job, incremental_event_processor
SELECT *, 'success' AS status
FROM (VALUES
    ('customer_aggregation_job', 1, (SELECT count(*) FROM raw_customers), (SELECT count(*) FROM stg_customers)),
    ('order_enrichment_job', 1, (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM order_enrichment_job)),
    ('incremental_event_processor', 2, (SELECT count(*) FROM raw_events),
        (SELECT count(*) FROM incremental_event_processor))
) jobs (job_name, stage, records_processed, records_written)
