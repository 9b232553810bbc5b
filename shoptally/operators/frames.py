"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    explode_outer,
    inline,
    lead,
    lit,
    sequence,
    struct,
    timestamp_micros,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from shoptally.functions.conditions import all_not_null
from shoptally.functions.times import HOUR, to_micros

_EPOCH = datetime.fromtimestamp(0, timezone.utc)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike ``createDataFrame``, reading it starts no Python worker."""
    row_type = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    structs = [struct(*map(lit, row)).cast(row_type) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(array(*structs).cast(ArrayType(row_type)))
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, the filter is pushed down to the file scan."""
    return df.filter(all_not_null(*columns))


def with_expensive_column(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column whose expression must be evaluated only once per row, such as a parse.

    The optimizer inlines a regular column's expression into every filter that uses it, but doesn't inline generators.
    """
    return df.withColumn(output_col, explode_outer(array(expr)))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the group limit in each task before the shuffle, so no group is shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the lowest ``order_by`` value."""
    return top_per_group(df, [key], [col(order_by)], 1, "_position").drop("_position")


def with_short_gaps_filled(df: DataFrame, column: str, max_gap: int) -> DataFrame:
    """Return a column's distinct day or hour numbers, filling gaps between values at most ``max_gap`` apart."""
    period = col(column)
    # The unpartitioned window is safe because there is at most one row per calendar day or hour.
    periods = (
        df.select(column)
        .distinct()
        .withColumn("following", lead(column).over(Window.orderBy(column)))
    )
    range_end = when(
        col("following") - period <= max_gap, col("following") - 1
    ).otherwise(period)
    return periods.select(explode(sequence(period, range_end)).alias(column))


def hour_spine(spark: SparkSession, start: datetime, end: datetime) -> DataFrame:
    """Return one row per ``hour`` from ``start`` (inclusive) to ``end`` (exclusive)."""
    if (start - _EPOCH) % HOUR or (end - _EPOCH) % HOUR:
        raise ValueError(
            f"A range of hours must start and end on the hour, not {start} to {end}."
        )
    epoch_micros = spark.range(
        to_micros(start - _EPOCH),
        to_micros(end - _EPOCH),
        to_micros(HOUR),
        numPartitions=1,
    )
    return epoch_micros.select(timestamp_micros("id").alias("hour"))
