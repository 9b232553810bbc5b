"""Explicit schemas for the raw inputs. Nothing is inferred, so schema drift can't silently change a column type."""

# Order fields in the source files; ``loaded_at`` is added during ingestion.
ORDER_FIELDS = """
    order_id bigint, customer_id bigint, order_date date, order_status string, payment_method string,
    order_total decimal(10,2), shipping_cost decimal(10,2)
"""

RAW_SCHEMAS = {
    "raw_customers": """
        customer_id bigint, first_name string, last_name string, email string, signup_date date,
        country string, customer_segment string
    """,
    "raw_orders": f"{ORDER_FIELDS}, loaded_at timestamp",
    "raw_order_items": "order_id bigint, line_no int, product_id bigint, quantity int",
    "raw_products": """
        product_id bigint, product_name string, category string, unit_price decimal(10,2),
        cost decimal(10,2), supplier string
    """,
    "customer_extracts": """
        record_id bigint, extract_date date, customer_id bigint, email string, country string,
        customer_segment string, updated_at timestamp
    """,
    "order_csv_lines": "line_id bigint, file_name string, line_no int, line_text string",
    "raw_events": """
        ingest_id bigint, event_id string, event_type string, event_time timestamp, user_id string,
        session_id string, page_url string, device_type string, country string, ip_address string,
        product_id string, category string, price decimal(10,2), quantity int, created_at timestamp
    """,
    "event_payloads": "receipt_id bigint, batch_id bigint, received_at timestamp, body string",
    "model_runs": """
        run_id string, model_name string, run_started_at timestamp, run_completed_at timestamp,
        rows_affected bigint, status string
    """,
    "quality_rules": """
        rule_id bigint, table_name string, rule_type string, column_names array<string>,
        min_value double, max_value double, value_set array<string>, match_regex string,
        parent_table string, mostly double
    """,
}
