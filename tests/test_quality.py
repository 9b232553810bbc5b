"""Tests that each data quality check passes on valid rows and counts injected violations."""

import json
from datetime import timedelta

import pytest

from shoptally.quality import checks, event_checks, model_checks, queries, suites
from shoptally.quality.comparison import compare_tables
from shoptally.quality.report import DataQualityError
from tests.rows import (
    NOON,
    customer,
    event,
    create_dataframe,
    order,
    purchase,
    write_lake,
)
from tests.support import collect_sorted_rows, collect_sorted_values

SCHEMA = "id int, size int, code string"
VALID_ROWS = [(2, 1, "ab"), (4, 3, "cd")]
ROWS_WITH_VIOLATIONS = [
    *VALID_ROWS,
    (3, 3, "abc"),
    (3, 10, "AB"),
    (3, None, None),
    (None, 1, "ab"),
    (None, 1, "ab"),
]


def test_each_check_counts_its_violations(spark):
    parent_df = create_dataframe(spark, [("2",), ("4",), ("4",), (None,)], "key string")
    cases = [
        (checks.not_null("id"), 2),
        (checks.in_set("code", ["ab", "cd", None]), 2),
        (checks.between("size", 1, 3), 1),
        (checks.length_between("code", longest=2), 1),
        (checks.matches("code", "[a-d]{2}"), 2),
        (checks.even("id"), 3),
        (checks.greater_than("id", "size"), 2),
        (checks.greater_than("id", "size", or_equal=True), 1),
        (checks.unique("id"), 1),
        (checks.unique("id", count_rows=True).named("unique_rows"), 3),
        (checks.unique_combination("id", "code"), 1),
        (checks.foreign_key("id", parent_df, "key"), 3),
        (checks.row_count_between(1, 2), 1),
    ]
    suite = [check for check, _ in cases]
    assert collect_sorted_values(
        checks.run_checks(create_dataframe(spark, VALID_ROWS, SCHEMA), suite), "status"
    ) == ["pass"] * len(suite)

    invalid_df = create_dataframe(spark, ROWS_WITH_VIOLATIONS, SCHEMA)
    expected = sorted((check.name, count) for check, count in cases)
    assert (
        collect_sorted_rows(
            checks.run_checks(invalid_df, suite).filter("status = 'fail'"),
            "check_name",
            "failing",
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            checks.get_failing_rows(invalid_df, suite)
            .groupBy("check_name")
            .sum("failing")
        )
        == expected
    )


def test_mostly_threshold_is_inclusive_and_warnings_do_not_fail(spark):
    below_99 = checks.between("id", highest=98)
    suite = [
        below_99.mostly(0.99).named("a"),
        below_99.mostly(0.991).named("b"),
        below_99.warning_only().named("c"),
    ]
    results_df = checks.run_checks(spark.range(100), suite)
    assert collect_sorted_rows(results_df, "check_name", "status") == [
        ("a", "pass"),
        ("b", "fail"),
        ("c", "warn"),
    ]


def test_event_store_report_raises_on_failures_but_not_warnings(spark):
    valid_events = [purchase(i) for i in range(100)]
    within_tolerance_df = create_dataframe(
        spark, [*valid_events, purchase(100, price=None)], "raw_events"
    )
    report = event_checks.check_event_store(
        within_tolerance_df, NOON + timedelta(days=366)
    )
    assert (report.total, report.passed, report.warned) == (
        12,
        True,
        ("old_time", "stale"),
    )
    report.raise_if_failed()

    invalid_df = create_dataframe(
        spark, [*valid_events[:99], purchase(0, price=None)], "raw_events"
    )
    with pytest.raises(
        DataQualityError,
        match="2 of 12 checks failed: duplicate_ids, incomplete_purchase",
    ):
        event_checks.check_event_store(invalid_df, NOON).raise_if_failed()


def test_stored_failures_overwrite_previous_run(spark, tmp_path):
    def run_and_read_failures(rows):
        model = model_checks.ModelTestSuite(
            "sizes",
            create_dataframe(spark, rows, SCHEMA),
            [checks.between("size", 1, 3)],
        )
        model_checks.check_models([model], str(tmp_path), "layer")
        return [
            json.loads(row_json)
            for row_json in collect_sorted_values(
                spark.read.parquet(str(tmp_path / "layer")), "offender"
            )
        ]

    assert run_and_read_failures(ROWS_WITH_VIOLATIONS) == [
        {"id": 3, "size": 10, "code": "AB"}
    ]
    assert run_and_read_failures(VALID_ROWS) == []


def write_suite(directory, *expectations):
    path = directory / "suite.json"
    configs = [
        {"expectation_type": expectation_type, "kwargs": kwargs}
        for expectation_type, kwargs in expectations
    ]
    path.write_text(json.dumps({"expectations": configs}))
    return path


def test_suite_file_runs_with_missing_column(spark, tmp_path):
    path = write_suite(
        tmp_path,
        ("expect_table_row_count_to_be_between", {"min_value": 1}),
        (
            "expect_column_pair_values_A_to_be_greater_than_B",
            {"column_A": "id", "column_B": "size", "mostly": 0.5},
        ),
        ("expect_column_values_to_match_regex", {"column": "code", "regex": "^[a-z]"}),
        ("expect_column_values_to_be_between", {"column": "weight", "max_value": 1}),
    )
    report = suites.run_suite(
        create_dataframe(spark, ROWS_WITH_VIOLATIONS, SCHEMA), suites.load_suite(path)
    )
    assert (report.failed, report.pass_rate) == (("between", "regex"), 0.5)


@pytest.mark.parametrize(
    "expectation", [("expect_luck", {}), ("expect_column_to_exist", {"name": "id"})]
)
def test_load_suite_rejects_invalid_expectations(spark, tmp_path, expectation):
    with pytest.raises(ValueError, match=expectation[0]):
        suites.load_suite(write_suite(tmp_path, expectation))


def collect_rule_results(spark, directory, query, rules):
    defaults = {"table_name": "raw_orders"}
    lake_path = write_lake(
        directory,
        raw_customers=[customer(1), customer(None)],
        raw_orders=[
            order(2),
            order(2),
            order(-3, 9, order_total=10, order_status="Done"),
            order(None, None),
        ],
        raw_events=[event(1)],
        quality_rules=[
            {
                "rule_id": rule_id,
                "rule_type": rule_type,
                "column_names": columns,
                **defaults,
                **params,
            }
            for rule_id, (rule_type, columns, params, _) in enumerate(rules)
        ],
    )
    return [row[1:] for row in collect_sorted_rows(query(spark, lake_path))]


def test_invalid_row_rules_do_not_block_valid_rules(spark, tmp_path):
    error = (None, None, "error")
    rules = [
        ("not_null", ["order_id"], {}, (4, 1, "fail")),
        ("not_null", ["order_id"], {"mostly": 0.75}, (4, 1, "pass")),
        ("not_null", ["cost"], {"table_name": "raw_products"}, (0, 0, "pass")),
        (
            "in_set",
            ["order_status"],
            {"value_set": ["completed", None]},
            (4, 1, "fail"),
        ),
        ("in_set", ["order_status"], {"value_set": []}, (4, 4, "fail")),
        ("matches", ["order_status"], {"match_regex": "c|D.*"}, (4, 3, "fail")),
        ("length", ["order_status"], {"min_value": 4}, (4, 0, "pass")),
        (
            "between",
            ["order_total"],
            {"min_value": 10.01, "max_value": 100},
            (4, 1, "fail"),
        ),
        ("even", ["order_id"], {}, (3, 1, "fail")),
        ("at_least", ["order_total", "shipping_cost"], {}, (4, 0, "pass")),
        ("greater", ["order_total", "shipping_cost"], {}, (4, 1, "fail")),
        ("greater", ["order_total", "order_id"], {}, error),
        ("greater", ["order_total"], {}, error),
        ("not_null", ["ORDER_ID"], {}, error),
        ("not_null", None, {}, error),
        ("not_null", ["order_id"], {"table_name": "refunds"}, error),
        ("even", ["order_status"], {}, error),
        ("in_set", ["order_status"], {}, error),
        ("matches", ["order_status"], {"match_regex": "a)(b"}, error),
    ]
    assert collect_rule_results(spark, tmp_path, queries.rule_row_checks, rules) == [
        rule[-1] for rule in rules
    ]


def test_invalid_table_rules_do_not_block_valid_rules(spark, tmp_path):
    error = (None, "error")
    rules = [
        ("exists", ["order_id", "Order_Id", None], {}, (2, "fail")),
        ("row_count", None, {"max_value": 4}, (4, "pass")),
        ("row_count", [], {"table_name": "raw_products", "min_value": 1}, (0, "fail")),
        (
            "unique",
            ["order_id", "customer_id", "order_id"],
            {"mostly": 0.1},
            (1, "fail"),
        ),
        ("unique", ["ingest_id"], {"table_name": "raw_events"}, (0, "pass")),
        ("refers", ["customer_id"], {"parent_table": "raw_customers"}, (1, "fail")),
        ("refers", ["order_id"], {"parent_table": "raw_customers"}, error),
        ("refers", ["customer_id"], {}, error),
        ("unique", ["colour"], {}, error),
        ("exists", [], {}, error),
    ]
    assert collect_rule_results(spark, tmp_path, queries.rule_table_checks, rules) == [
        rule[-1] for rule in rules
    ]


def test_compare_tables_accounts_for_every_key(spark):
    schema = "id int, label string, share double"
    actual = [
        (None, None, 0.1 + 0.2),
        (2, "b", None),
        (3, "c", 1.0),
        (3, "c", 1.0),
        (5, "e", 1.0),
    ]
    expected = [(None, None, 0.3), (2, "b", 1.0), (3, "c", 1.0), (4, "d", 1.0)]
    comparison_df = compare_tables(
        create_dataframe(spark, actual, schema),
        create_dataframe(spark, expected, schema),
        ["id"],
    )
    assert collect_sorted_rows(comparison_df) == [
        ("label", 2, 0, 1, 1, 1),
        ("share", 1, 1, 1, 1, 1),
    ]
