"""Rank and lead window operations that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    last,
    lit,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shoptally.operators.skew import find_hot_keys, is_broadcastable
from shoptally.session import get_shuffle_partitions
from shoptally.sources.scratch import materialize

_SLICE = "_slice"
_OPENING = "_opening"
_BEYOND = "_beyond"
_AHEAD = "_ahead"


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group. With no keys, rank globally.

    The keys must not be null, and ``order_by`` must have no ties.
    """
    if is_broadcastable(df):
        return df.withColumn(
            output_col,
            row_number()
            .over(Window.partitionBy(*keys).orderBy(*order_by))
            .cast("long"),
        )
    bucketed = _assign_range_buckets(
        df, [*keys, *order_by], get_shuffle_partitions(df.sparkSession)
    )
    bucket_keys = [*keys, _SLICE]
    offset = F.sum("count").over(Window.partitionBy(*keys).orderBy(_SLICE)) - col(
        "count"
    )
    # Safe to broadcast: at most one row per bucket, for the group that continues from the previous bucket.
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, offset.alias(_AHEAD))
        .filter(col(_AHEAD) > 0)
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(*order_by)
    )
    return (
        bucketed.join(broadcast(offsets), bucket_keys, "left")
        .withColumn(output_col, coalesce(_AHEAD, lit(0)) + rank_in_bucket)
        .select(*df.columns, output_col)
    )


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the first non-null ``value_col`` among the following rows of the same group.

    Equivalent to ``lead`` if no value is null, and to a forward as-of join if ``df`` is the union of two
    inputs of which only one has values. The keys must not be null, and ``order_by`` must have no ties.
    """
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return df.withColumn(output_col, _next_value(value_col, keys, order_by))
    is_hot = xxhash64(*keys).isin(list(hot_keys))
    unskewed = df.filter(~is_hot).withColumn(
        output_col, _next_value(value_col, keys, order_by)
    )
    return unskewed.unionByName(
        _with_next_by_range(
            df.filter(is_hot),
            keys,
            order_by,
            value_col,
            output_col,
            sum(hot_keys.values()),
        )
    )


def _with_next_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    num_buckets: int,
) -> DataFrame:
    """Split large groups into range buckets and find each row's next value, falling back to later buckets."""
    bucketed = _assign_range_buckets(df, [*keys, *order_by], num_buckets)
    bucket_keys = [*keys, _SLICE]
    fallback_values = (
        bucketed.groupBy(*bucket_keys)
        .agg(
            min_by(
                value_col, when(col(value_col).isNotNull(), struct(*order_by))
            ).alias(_OPENING)
        )
        .select(*bucket_keys, _next_value(_OPENING, keys, [_SLICE]).alias(_BEYOND))
    )
    # Safe to broadcast: one row per bucket, plus one for each hot key that starts mid-bucket.
    return (
        bucketed.join(broadcast(fallback_values), bucket_keys)
        .withColumn(
            output_col, coalesce(_next_value(value_col, bucket_keys, order_by), _BEYOND)
        )
        .drop(_SLICE, _BEYOND)
    )


def _assign_range_buckets(
    df: DataFrame, order_by: Sequence[Column | str], num_buckets: int
) -> DataFrame:
    """Range-partition the rows and add a bucket id. Boundaries are sampled, so materialize to keep them stable."""
    return materialize(
        df.repartitionByRange(num_buckets, *order_by).withColumn(
            _SLICE, spark_partition_id()
        ),
        "slices",
    )


def _next_value(value_col: str, keys: Sequence[str], order_by: Sequence[str]) -> Column:
    # Sort descending to get a growing window frame, which runs in linear time; a shrinking frame is quadratic.
    descending_window = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    return last(value_col, ignorenulls=True).over(
        descending_window.rowsBetween(Window.unboundedPreceding, -1)
    )
