"""Data tests for each warehouse layer, with queries for diagnosing failures."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from shoptally.config import CUSTOMER_SEGMENTS, ORDER_STATUSES
from shoptally.operators.frames import create_literal_df, union_all
from shoptally.operators.skew import join_skewed, anti_join
from shoptally.quality.checks import (
    Check,
    between,
    get_failing_rows,
    satisfies,
    in_set,
    matches,
    not_null,
    foreign_key,
    unique,
    unique_combination,
)
from shoptally.sources.tables import replace_table

# Valid email format, the shop's opening date and the maximum plausible order total.
EMAIL_PATTERN = r"[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.-]+"
FIRST_SIGNUP_DATE = date(2020, 1, 1)
MAX_ORDER_TOTAL = 1_000_000


@dataclass(frozen=True)
class ModelTestSuite:
    """A model's rows and the checks that they must pass."""

    name: str
    rows: DataFrame
    checks: Sequence[Check]


def staging_layer(
    customers: DataFrame, orders: DataFrame, products: DataFrame, as_of: date
) -> list[ModelTestSuite]:
    """Return the key, range, accepted value, format and referential integrity tests for the staging tables."""
    customer_checks = [
        *_key("customer_id"),
        not_null("email"),
        matches("email", EMAIL_PATTERN),
        not_null("signup_date"),
        between("signup_date", FIRST_SIGNUP_DATE, as_of),
        in_set("customer_segment", CUSTOMER_SEGMENTS).named("accepted_values"),
    ]
    order_checks = [
        *_key("order_id"),
        not_null("customer_id"),
        foreign_key("customer_id", customers),
        not_null("order_total"),
        between("order_total", 0, MAX_ORDER_TOTAL),
        in_set("order_status", ORDER_STATUSES).named("accepted_values"),
    ]
    product_checks = [
        *_key("product_id"),
        not_null("unit_price"),
        between("unit_price", 0),
        between("profit_margin_percentage", 0, 100),
    ]
    return [
        ModelTestSuite("stg_customers", customers, customer_checks),
        ModelTestSuite("stg_orders", orders, order_checks),
        ModelTestSuite("stg_products", products, product_checks),
    ]


def intermediate_layer(
    customer_orders: DataFrame, order_items: DataFrame
) -> list[ModelTestSuite]:
    """Return key and range tests for the customer summary, and key tests for the inferred order items."""
    summary_checks = [
        *_key("customer_id"),
        between("lifetime_value", 0),
        between("return_rate", 0, 1),
    ]
    return [
        ModelTestSuite("int_customer_orders", customer_orders, summary_checks),
        ModelTestSuite(
            "int_order_items",
            order_items,
            [not_null("order_id"), not_null("product_id")],
        ),
    ]


def mart_layer(customers: DataFrame, facts: DataFrame) -> list[ModelTestSuite]:
    """Return the key, amount and referential integrity tests for the two marts."""
    customer_checks = [
        *_key("customer_key"),
        *_key("customer_id"),
        unique_combination("customer_id"),
        foreign_key("customer_id", facts, where=col("is_high_value")).named(
            "high_value_has_orders"
        ),
        not_null("lifetime_value"),
        between("lifetime_value", 0),
    ]
    fact_checks = [
        *_key("order_key"),
        *_key("order_id"),
        not_null("customer_key"),
        foreign_key("customer_key", customers),
        not_null("order_total"),
        between("order_total", 0),
        _positive_when_completed(),
    ]
    return [
        ModelTestSuite("dim_customers", customers, customer_checks),
        ModelTestSuite("fct_orders", facts, fact_checks),
    ]


def metric_layer(
    daily_revenue: DataFrame, lifetime_values: DataFrame
) -> list[ModelTestSuite]:
    """Return the key and non-null revenue tests for the two metric tables."""
    return [
        ModelTestSuite(
            "daily_revenue",
            daily_revenue,
            [*_key("date_day"), not_null("total_revenue")],
        ),
        ModelTestSuite(
            "customer_lifetime_value",
            lifetime_values,
            [*_key("customer_id"), not_null("total_revenue")],
        ),
    ]


def check_models(
    suites: Sequence[ModelTestSuite], failures_folder: str, layer: str
) -> DataFrame:
    """Run the model test suites and return one row per test with its number of ``failures``.

    The failing rows overwrite the ``layer`` table in ``failures_folder``. Failures are counted
    from that table, so the models are read only for that one write.
    """
    failing_df = union_all(
        get_failing_rows(suite.rows, suite.checks).select(
            lit(suite.name).alias("model"), "*"
        )
        for suite in suites
    )
    stored_failures = replace_table(failing_df, failures_folder, layer)
    declared_checks = create_literal_df(
        stored_failures.sparkSession,
        [
            (suite.name, check.column_name, check.name, 0)
            for suite in suites
            for check in suite.checks
        ],
        "model string, column_name string, check_name string, failing bigint",
    )
    return (
        declared_checks.unionByName(stored_failures.drop("offender"))
        .groupBy("model", "column_name", col("check_name").alias("test_name"))
        .agg(F.sum("failing").alias("failures"))
        .withColumn("passed", col("failures") == 0)
    )


def orphan_orders(
    orders: DataFrame, customers: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Return staged orders whose customer was dropped in staging (``filtered``) or has no raw row (``unknown``)."""
    staging_status = (
        raw_customers.select("customer_id", lit(False).alias("is_staged"))
        .unionByName(customers.select("customer_id", lit(True).alias("is_staged")))
        .groupBy("customer_id")
        .agg(bool_or("is_staged").alias("is_staged"))
    )
    is_staged = col("is_staged")
    orphans = join_skewed(orders, staging_status, ["customer_id"], "left").filter(
        ~is_staged.eqNullSafe(True)
    )
    reason = when(is_staged.isNull(), "unknown").otherwise("filtered")
    return orphans.select(
        "order_id", "customer_id", "order_date", "order_total", reason.alias("reason")
    )


def nonpositive_completed_orders(facts: DataFrame) -> DataFrame:
    """Return completed orders with a zero or negative total."""
    return facts.filter(_positive_when_completed().failing > 0).select(
        "order_id", "order_total", "order_status"
    )


def high_value_without_orders(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Return high-value customers missing from the fact table, which indicates that the marts are out of sync."""
    unmatched_df = anti_join(customers.filter("is_high_value"), facts, "customer_id")
    return unmatched_df.select("customer_id", "lifetime_value", "first_order_date")


def _key(column: str) -> list[Check]:
    return [unique(column), not_null(column)]


def _positive_when_completed() -> Check:
    return satisfies(
        "positive_when_completed",
        ["order_total"],
        col("order_total") > 0,
        where=col("is_completed"),
    )
