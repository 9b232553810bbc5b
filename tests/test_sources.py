"""Tests for reading JSON payloads, CSV lines and seed files, and publishing tables. Malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal
from random import Random

import pytest

from shoptally.config import utc
from shoptally.session import scoped_settings
from shoptally.sources import publishing, text_files
from shoptally.sources.order_csv import load_order_lines, parse_order_lines
from shoptally.sources.readers import read_seed
from tests.rows import create_dataframe
from tests.support import collect_sorted_rows, collect_sorted_values

ORDER_HEADER = "order_id,customer_id,order_date,order_status,payment_method,order_total,shipping_cost"


def test_order_load_quarantines_malformed_lines_and_overwrites_previous_load(
    spark, tmp_path
):
    valid_lines = ['1,-2,2024-02-29," Done, ""really"" ",cc,10.5,0', ',"",,,,,']
    malformed_lines = [
        "1,2,2023-02-29,a,cc,1,0",
        '1,2,,a"b,cc,1,0',
        "1,2,,a,cc,1.234,0",
        "1,2,,a,cc,1",
        ORDER_HEADER,
    ]
    (tmp_path / "day.csv").write_text(
        "\n".join([ORDER_HEADER, *valid_lines, "", *malformed_lines])
    )
    lines_df = text_files.read_order_files(spark, str(tmp_path / "day.csv"))
    load_order_lines(lines_df, str(tmp_path / "out"))
    result = load_order_lines(lines_df, str(tmp_path / "out"))
    assert collect_sorted_rows(result.orders.drop("line_id", "file_name")) == [
        (1, -2, date(2024, 2, 29), ' Done, "really" ', "cc", Decimal("10.50"), 0),
        (None,) * 7,
    ]
    assert collect_sorted_rows(result.rejected_lines, "line_no", "line_text") == list(
        enumerate(malformed_lines, start=5)
    )


def test_csv_fields_round_trip_arbitrary_text(spark):
    rng = Random(6)
    alphabet = "a ,\"\\#\t\r'é\0\uffff\ufeff"
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(1, 7))) for _ in range(500)
    ] + ['x"' * 50_000]
    fields = [
        '"' + text.replace('"', '""') + '"' if {",", '"'} & set(text) else text
        for text in texts
    ]
    rows = [
        (line_id, "day.csv", 2, f",,,{field},{field},,")
        for line_id, field in enumerate(fields)
    ]
    orders_df = parse_order_lines(create_dataframe(spark, rows, "order_csv_lines"))
    assert collect_sorted_rows(
        orders_df, "line_id", "order_status", "payment_method"
    ) == list(zip(range(len(texts)), texts, texts))


def test_line_numbers_and_ids_are_stable_across_input_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "\n".join(str(line_no) for line_no in range(1, 301))
    )
    unsplit_rows = collect_sorted_rows(
        text_files.read_order_files(spark, str(tmp_path))
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        assert (
            collect_sorted_rows(text_files.read_order_files(spark, str(tmp_path)))
            == unsplit_rows
        )
    assert [(line_no, text) for *_, line_no, text in unsplit_rows] == [
        (line_no, str(line_no)) for line_no in range(1, 301)
    ]


def test_read_seed_applies_schema_and_rejects_mismatched_header(spark, tmp_path):
    seed_path = tmp_path / "raw_orders.csv"
    seed_path.write_text(f"{ORDER_HEADER}\n5,6,2024-03-01,completed,pp,12.50,\n")
    assert collect_sorted_rows(
        read_seed(spark, str(seed_path), "raw_orders").drop("loaded_at")
    ) == [(5, 6, date(2024, 3, 1), "completed", "pp", Decimal("12.50"), None)]
    seed_path.write_text(
        seed_path.read_text().replace("order_id,customer_id", "customer_id,order_id")
    )
    with pytest.raises(Exception, match="header"):
        read_seed(spark, str(seed_path), "raw_orders").collect()


def test_custom_schema_is_prefixed_except_in_production():
    prod_target = publishing.Target("prod", "/lake")
    dev_target = publishing.Target("dev", "/lake")
    assert [target.schema_name() for target in (prod_target, dev_target)] == [
        "analytics",
        "analytics",
    ]
    assert [target.schema_name(" marts ") for target in (prod_target, dev_target)] == [
        "marts",
        "analytics_marts",
    ]


def test_documentation_is_preserved_on_rebuild_and_registered_in_catalog(
    spark, tmp_path
):
    docs = publishing.Documentation(
        "numbers", "The shop's numbers.", "team", True, "marts", {"id": "A number."}
    )
    target = publishing.Target("dev", str(tmp_path), default_schema="documented")
    for row_count in (5, 2):
        publishing.publish(spark.range(row_count), docs, target)
        table_name = publishing.register_table(spark, docs, target)
    assert (
        publishing.read_documentation(spark, target.table_path("numbers", "marts"))
        == docs
    )
    assert collect_sorted_values(spark.table(table_name), "id") == [0, 1]
    assert spark.catalog.getTable(table_name).description == "The shop's numbers."
    assert spark.table(table_name).schema["id"].metadata["comment"] == "A number."
