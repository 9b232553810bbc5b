"""Detect keys seen for the first time in a micro-batch, with no state expiry.

The state is one count per key, partially aggregated before the shuffle so a hot key cannot overload a task.
The batch handler receives the input rows along with the updated counts for their keys. A key is new if its
row count in the batch equals its cumulative count. Replaying a batch gives the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

_KEY_COUNT_COLUMN = "_tally"


def with_key_counts(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Union the stream with one running-count row per key in the batch (other columns null). Requires update mode."""
    counts = stream_df.groupBy(*keys).agg(count("*").alias(_KEY_COUNT_COLUMN))
    return stream_df.withColumn(_KEY_COUNT_COLUMN, lit(-1).cast("long")).unionByName(
        counts, allowMissingColumns=True
    )


def is_input_row() -> Column:
    """Return a predicate that matches input rows and excludes the count rows added by ``with_key_counts``."""
    return col(_KEY_COUNT_COLUMN) < 0


def is_new_key() -> Column:
    """Return a per-key aggregate over ``with_key_counts`` output that is true if no earlier batch had the key."""
    return F.sum(_KEY_COUNT_COLUMN) == 0
