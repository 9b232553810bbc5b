"""Read-only impact analysis of proposed business rules on the warehouse and lake outputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    substring_index,
)

from shoptally.config import UNKNOWN, BusinessRules
from shoptally.functions.numbers import sum_money
from shoptally.operators.frames import union_all
from shoptally.operators.skew import join_skewed
from shoptally.warehouse.intermediate import customer_orders, enriched_orders
from shoptally.warehouse.models import Warehouse

_CLASSIFICATION_COLUMNS = ("value_segment", "customer_status")
# A customer's classifications depend only on these columns and the rules.
_RULE_INPUT_COLUMNS = ("lifetime_value", "last_order_date")
_SEPARATOR = "\t"


def compute_rule_impact(
    warehouse: Warehouse, proposed_rules: BusinessRules, lake_date: date
) -> DataFrame:
    """Return the row count and amount for each (old value, new value) pair, per model and column."""
    current_rules = warehouse.rules
    date_filter = col("order_date") <= lake_date
    summaries = (
        customer_orders(
            warehouse.stg_customers,
            warehouse.stg_orders.filter(date_filter),
            lake_date,
            rules,
        )
        for rules in (current_rules, proposed_rules)
    )
    dimensions = (
        warehouse.dim_customers,
        replace(warehouse, rules=proposed_rules).dim_customers,
    )
    # Orders have no unique join key, so build them once with each payment code mapped to both its old and new label.
    combined_labels = {
        code: _SEPARATOR.join(
            rules.payment_codes.get(code, UNKNOWN)
            for rules in (current_rules, proposed_rules)
        )
        for code in {**current_rules.payment_codes, **proposed_rules.payment_codes}
    }
    combined_warehouse = replace(
        warehouse, rules=replace(current_rules, payment_codes=combined_labels)
    )
    enriched_df = enriched_orders(
        combined_warehouse.stg_orders.filter(date_filter),
        combined_warehouse.stg_products,
    )
    diffs_by_model = {
        "dim_customers": _diff_classifications(
            *dimensions, [*_CLASSIFICATION_COLUMNS, "is_high_value"]
        ),
        "customer_aggregation_job": _diff_classifications(
            *summaries, _CLASSIFICATION_COLUMNS
        ),
        "fct_orders": _diff_payment_methods(combined_warehouse.attributed_orders),
        "order_enrichment_job": _diff_payment_methods(enriched_df),
    }
    changes = union_all(
        df.withColumn("model", lit(name)) for name, df in diffs_by_model.items()
    )
    return changes.groupBy("model", "column_name", "old_value", "new_value").agg(
        count("*").alias("row_count"), sum_money("amount").alias("amount")
    )


def _diff_classifications(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    join_key = struct(*_RULE_INPUT_COLUMNS).alias("grounds")
    new_classifications = new_df.select(
        join_key, struct(*columns).alias("new")
    ).distinct()
    value_pairs = (
        struct(
            lit(name), *(col(prefix + name).cast("string") for prefix in ("", "new."))
        )
        for name in columns
    )
    joined_df = join_skewed(
        old_df.select(join_key, *columns), new_classifications, ["grounds"]
    )
    return _to_change_records(
        joined_df.select(inline(array(*value_pairs)), "grounds.lifetime_value")
    )


def _diff_payment_methods(orders: DataFrame) -> DataFrame:
    labels = (substring_index("payment_method", _SEPARATOR, index) for index in (1, -1))
    return _to_change_records(
        orders.select(lit("payment_method"), *labels, "order_total")
    )


def _to_change_records(df: DataFrame) -> DataFrame:
    return df.toDF("column_name", "old_value", "new_value", "amount")
