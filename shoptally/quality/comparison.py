"""Compare two builds of a table, such as incremental vs. full refresh, or before and after a code change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StructField

from shoptally.sources.tables import require_same_columns

# Relative tolerance for floating-point differences caused by summation order.
DOUBLE_TOLERANCE = 1e-9


def compare_tables(
    actual: DataFrame, expected: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the keys with ``matching`` and ``differing`` values for each non-key column.

    Keys that can't be compared are counted as ``missing`` (only in expected), ``unexpected`` (only in actual)
    or ``repeated`` (duplicated in either). The five counts sum to the number of distinct keys, including null.
    """
    require_same_columns(actual.schema, expected.schema)
    value_fields = [field for field in expected.schema if field.name not in keys]
    row_struct = struct(*(field.name for field in value_fields))
    is_actual = col("_is_actual")
    paired_df = (
        actual.withColumn("_is_actual", lit(True))
        .unionByName(expected.withColumn("_is_actual", lit(False)))
        .groupBy(*keys)
        .agg(
            any_value(when(is_actual, row_struct), True).alias("_actual"),
            any_value(when(~is_actual, row_struct), True).alias("_expected"),
            when(count_if(is_actual) == 0, "missing")
            .when(count_if(~is_actual) == 0, "unexpected")
            .when(count("*") > 2, "repeated")
            .alias("_obstacle"),
        )
    )
    return paired_df.agg(
        array(*map(_comparison_counts, value_fields)).alias("columns")
    ).select(inline("columns"))


def _comparison_counts(field: StructField) -> Column:
    actual = col("_actual")[field.name]
    expected = col("_expected")[field.name]
    skip_reason = col("_obstacle")
    is_match = actual.eqNullSafe(expected)
    if isinstance(field.dataType, DoubleType):
        is_match |= (
            F.abs(actual - expected) <= F.abs(expected) * DOUBLE_TOLERANCE
        ).eqNullSafe(True)
    return struct(
        lit(field.name).alias("column_name"),
        count_if(skip_reason.isNull() & is_match).alias("matching"),
        count_if(skip_reason.isNull() & ~is_match).alias("differing"),
        *(
            count_if(skip_reason == reason).alias(reason)
            for reason in ("missing", "unexpected", "repeated")
        ),
    )
