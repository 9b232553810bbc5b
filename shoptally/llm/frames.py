"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    forall,
    lit,
    sequence,
    transform,
    xxhash64,
)

from shoptally.llm.batches import iter_complete_groups
from shoptally.session import get_shuffle_partitions


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_results(
    df: DataFrame, results: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Left-join ``results`` back to the source DataFrame, replacing any columns with the same names.

    ``keys`` maps each join key column in ``results`` to its expression on ``df``. The results should be
    materialized so that Spark knows whether they are small enough to broadcast and can split a skewed join.
    """
    aliases = {key: unique_column_name(df, f"{key}_key") for key in keys}
    result_columns = [column for column in results.columns if column not in keys]
    keyed_df = df.withColumns({aliases[key]: expr for key, expr in keys.items()}).drop(
        *result_columns
    )
    return keyed_df.join(
        results.withColumnsRenamed(aliases), list(aliases.values()), "left"
    ).drop(*aliases.values())


def document_key() -> dict[str, Column]:
    """Return a composite key that distinguishes documents even if their IDs are null or duplicated.

    Identical rows have the same key.
    """
    return {
        "doc_number": coalesce(col("doc_id").cast("long"), lit(0)),
        "text_hash": xxhash64("text"),
    }


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups and their offsets. The caller must bound the group size."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in iter_complete_groups(batches, keys):
            yield from func(batch, offsets)

    # An explicit partition count stops AQE from coalescing partitions that are small but expensive to process.
    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return partitioned_df.sortWithinPartitions(*keys).mapInArrow(
        process_partition, schema
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


def explode_range(count: Column | int) -> Column:
    """Generate one row for each integer from 0 to ``count - 1``."""
    return explode(sequence(lit(0).cast("long"), lit(count) - 1))


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN elements."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))
