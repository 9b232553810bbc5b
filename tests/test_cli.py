"""End-to-end CLI tests, from input files to exit codes."""

import shlex

import pytest

from shoptally import cli
from shoptally.quality.suites import STORED_EVENT_SUITE
from tests.rows import append_raw_file, customer, event, order, payload, write_lake
from tests.support import collect_sorted_rows, collect_sorted_values

# Seed files for one synthetic customer.
SEED_CSVS = {
    "raw_customers": """customer_id,first_name,last_name,email,signup_date,country,customer_segment
1,ada,moss,ada@example.com,2021-03-04,UK,premium""",
    "raw_orders": """order_id,customer_id,order_date,order_status,payment_method,order_total,shipping_cost
1,1,2024-03-01,completed,pp,80.00,5.00""",
    "raw_products": """product_id,product_name,category,unit_price,cost,supplier
102,Kettle,Kitchen,25.00,10.00,Tinworks""",
}


@pytest.fixture
def shoptally(spark, tmp_path):
    """Return a CLI runner that replaces ``@`` in the command with the test's temporary directory."""
    return lambda command: cli.main(
        [arg.replace("@", str(tmp_path)) for arg in shlex.split(command)], spark
    )


def test_query_writes_report_from_loaded_seeds(spark, shoptally, tmp_path):
    for table, csv_text in SEED_CSVS.items():
        (tmp_path / f"{table}.csv").write_text(csv_text)
    assert shoptally("load-seeds --seed-folder @ --lake-folder @/lake") == 0
    with pytest.raises(SystemExit, match="--replace"):
        shoptally("load-seeds --seed-folder @ --lake-folder @/lake")
    assert (
        shoptally("query --name daily_revenue --lake-folder @/lake --output-path @/out")
        == 0
    )
    report_df = spark.read.parquet(str(tmp_path / "out" / "daily_revenue"))
    assert collect_sorted_rows(
        report_df, "total_revenue", "revenue_paypal", "revenue_uk", "revenue_usa"
    ) == [(80, 80, 80, 0)]


def test_ingested_json_lines_pass_event_store_checks(
    spark, shoptally, tmp_path, capsys
):
    (tmp_path / "events.jsonl").write_text(
        "\n".join([payload(1)["body"], payload(1)["body"], "made-up rubbish"])
    )
    path_args = "--input-path @/events.jsonl --store-path @/store --quarantine-path @/quarantine"
    assert shoptally(f"ingest --json-lines {path_args}") == 0
    assert "3 payloads: 2 valid, 1 invalid, 1 inserted" in capsys.readouterr().out
    assert (
        shoptally("check-events --input-path @/store --run-time 2024-06-10T12:00") == 0
    )


def test_failed_checks_return_exit_code_one(shoptally, tmp_path):
    append_raw_file(tmp_path, "raw_events", [event(1), event(1)])
    assert (
        shoptally(
            f"check-suite --input-path @/raw_events.parquet --suite-file '{STORED_EVENT_SUITE}'"
        )
        == 1
    )


def test_naive_timestamps_are_parsed_as_utc(spark, shoptally, tmp_path):
    append_raw_file(tmp_path, "raw_events", [event(1)])
    run_args = "--start 2024-06-10T12:00 --end 2024-06-10T15:00+02:00 --run-number 1"
    assert (
        shoptally(
            f"aggregate-hours --input-path @/raw_events.parquet --output-path @/hours {run_args}"
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "hours")),
        "total_events",
        "avg_session_duration",
    ) == [(1, 0)]


def test_business_rules_can_be_overridden(spark, shoptally, tmp_path):
    write_lake(tmp_path, raw_orders=[order(1, payment_method="gc")])
    path_args = "--orders-path @/raw_orders.parquet --products-path @/raw_products.parquet --output-path @/out"
    rule_args = """--business-rules '{"payment_codes": {"gc": "gift_card"}}'"""
    assert (
        shoptally(f"enrich-orders {path_args} --run-date 2024-06-30 {rule_args}") == 0
    )
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path / "out")), "payment_method"
    ) == ["gift_card"]


def test_ingest_keeps_both_batches_when_file_name_is_reused(spark, shoptally, tmp_path):
    for index, malformed_line in enumerate(["made-up rubbish", "more made-up rubbish"]):
        (tmp_path / "events.jsonl").write_text(
            f"{payload(index)['body']}\n{malformed_line}"
        )
        shoptally(
            "ingest --json-lines --input-path @/events.jsonl --store-path @/store --quarantine-path @/refused"
        )
    assert shoptally("compact-events --store-path @/store") == 0
    assert len(spark.read.parquet(str(tmp_path / "store")).inputFiles()) == 1
    assert spark.read.parquet(str(tmp_path / "refused")).count() == 2
    assert (
        len(
            set(
                collect_sorted_values(
                    spark.read.parquet(str(tmp_path / "store")), "ingest_id"
                )
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    ("line", "status", "printed"),
    [
        (
            "extend-revenue --lake-folder @ --output-path @/out --run-number 1 --lookback-days 3",
            0,
            "1 days written",
        ),
        (
            "refresh-metrics --lake-folder @ --output-path @/out --run-date 2024-07-01",
            0,
            "2 customers",
        ),
        (
            "snapshot-customers --input-path @/customer_extracts.parquet --output-path @/out",
            0,
            "0 versions",
        ),
        (
            "build-warehouse --lake-folder @ --output-path @/out --run-time 2024-08-01T02:00",
            1,
            "",
        ),
        ("check-rules --lake-folder @", 1, "rule 7"),
        (
            "release-marts --lake-folder @ --output-path @/out --run-date 2024-07-01",
            1,
            "",
        ),
        ("roll-back-marts --output-path @/out", 1, ""),
        (
            "restate-orders --orders-path @/raw_orders.parquet --output-path @/out --run-time 2024-07-02",
            0,
            "2 orders",
        ),
        (
            "backfill-hours --input-path @/raw_e* --output-path @/out --start 2024-06-01 --end 2024-06-02",
            0,
            "24 hours",
        ),
    ],
    ids=lambda value: str(value).partition(" ")[0],
)
def test_jobs_return_expected_exit_code_and_output(
    shoptally, tmp_path, capsys, line, status, printed
):
    rule = {
        "rule_id": 7,
        "table_name": "raw_orders",
        "rule_type": "even",
        "column_names": ["order_id"],
    }
    write_lake(
        tmp_path,
        raw_customers=[customer(1)],
        raw_orders=[order(1), order(2, 2)],
        quality_rules=[rule],
    )
    assert shoptally(line) == status
    assert printed in capsys.readouterr().out


def test_published_models_are_cataloged(shoptally, tmp_path, capsys):
    write_lake(tmp_path, raw_orders=[order(1)])
    assert (
        shoptally(
            "publish-models --lake-folder @ --output-path @/warehouse --run-time 2024-08-01T02:00"
        )
        == 0
    )
    assert (
        shoptally(
            "write-catalog --lake-folder @ --warehouse-path @/warehouse --output-path @/docs"
        )
        == 0
    )
    assert "98 columns listed" in capsys.readouterr().out


def test_streaming_job_is_selected_by_name(spark, shoptally, tmp_path):
    append_raw_file(tmp_path, "raw_orders", [order(1)])
    assert (
        shoptally(
            "stream --job revenue --lake-folder @ --checkpoint-path @/progress --output-path @/out"
        )
        == 0
    )
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path / "out" / "live_daily_revenue")),
        "total_revenue",
    ) == [100]


def test_every_query_is_listed_with_a_description(capsys):
    assert cli.main(["queries"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert "daily_revenue" in descriptions and all(
        text.endswith(".") for text in descriptions.values()
    )


@pytest.mark.parametrize(
    "line", ["", "query --lake-folder @", "query --name nothing --lake-folder @"]
)
def test_invalid_arguments_exit_with_error(shoptally, line):
    with pytest.raises(SystemExit) as exc_info:
        shoptally(line)
    assert exc_info.value.code
