"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
Most joins here have an aggregation on one side, so hot keys are salted explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import NumericType, TimestampType

from shoptally.operators.frames import create_literal_df, filter_not_null
from shoptally.session import get_shuffle_partitions
from shoptally.sources.scratch import materialize

# Maps the hash of each hot key to its number of salt values.
HotKeys = Mapping[int, int]

# Limits for hot key detection. They affect task balance only, never results.
MAX_HOT_KEYS = 1_000
SALTS_PER_PARTITION = 4
SAMPLE_BYTES_PER_SALT = 16 << 10

# Maximum size of a key bitmap in 64-bit words. Beyond about 50 million keys, false positives become more common.
MAX_BITMAP_WORDS = 1 << 22

_KEY_HASH = "_key_hash"
_LANES = "_lanes"
_LANE = "_lane"
_WORD, _BITS = "_word", "_bits"


def estimate_input_bytes(df: DataFrame) -> int | None:
    """Estimate the DataFrame's total input size from plan statistics, or return ``None`` if unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    ]
    unknown_size = df.sparkSession._jconf.defaultSizeInBytes()
    return None if unknown_size in sizes else sum(sizes)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's total input size is within the session's broadcast threshold."""
    size = estimate_input_bytes(df)
    return (
        size is not None and size <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys that would each fill a significant share of a shuffle partition. Null counts as a key.

    Requires one scan of the key columns, which is skipped for small inputs.
    """
    if is_broadcastable(df):
        return {}
    total_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    fraction = min(
        1.0, total_salts * SAMPLE_BYTES_PER_SALT / (estimate_input_bytes(df) or 1)
    )
    hashes = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .select(xxhash64(*keys).alias(_KEY_HASH))
    )
    counts = (
        hashes.rollup(_KEY_HASH)
        .count()
        .orderBy(desc("count"), asc_nulls_first(_KEY_HASH))
    )
    top_counts = dict(counts.limit(MAX_HOT_KEYS + 1).collect())
    sample_size = top_counts.pop(None, 0)

    salt_counts = {
        key_hash: math.ceil(total_salts * count / sample_size)
        for key_hash, count in top_counts.items()
        if count > 1
    }
    return {key_hash: count for key_hash, count in salt_counts.items() if count > 1}


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform ``df.join(lookup, keys, how)``, keeping tasks balanced even if ``df`` is skewed.

    The lookup must have no more rows than its source tables; if those are small, it is broadcast.
    Otherwise hot keys are salted, and only their lookup rows are replicated for each salt value.
    Pass ``hot`` if the hot keys are already known, or are cheaper to detect
    upstream of ``df``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the copied lookup rows.")
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    if hot is None:
        hot = find_hot_keys(df, keys)
    if not hot:
        return df.join(lookup, list(keys), how)

    # Safe to broadcast: at most MAX_HOT_KEYS rows.
    salt_counts = broadcast(
        create_literal_df(
            df.sparkSession, hot.items(), f"{_KEY_HASH} bigint, {_LANES} int"
        )
    )
    is_hot = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys)) == col(
        _KEY_HASH
    )
    num_salts = coalesce(_LANES, lit(1))
    salted = df.join(salt_counts, is_hot, "left").withColumn(
        _LANE, pmod(_deterministic_salt(df, keys), num_salts)
    )
    replicated = lookup.join(salt_counts, is_hot, "left").withColumn(
        _LANE, explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop(_KEY_HASH, _LANES)
        .join(replicated.drop(_KEY_HASH, _LANES), [*keys, _LANE], how)
        .drop(_LANE)
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner or left ``join_skewed`` on a ``bigint`` key that may be skewed on both sides.

    A key that is hot in ``right`` is guaranteed to match there, so the join sides can be swapped for that key.
    """
    right = filter_not_null(right, key)
    right_hot_keys = find_hot_keys(right, [key])
    if not right_hot_keys:
        return join_skewed(left, right, [key], how)
    # The hash is collision-free for bigints, so this matches exactly the hot keys.
    is_hot = isnotnull(key) & xxhash64(key).isin(list(right_hot_keys))
    regular_join = join_skewed(left.filter(~is_hot), right.filter(~is_hot), [key], how)
    return regular_join.unionByName(
        join_skewed(
            right.filter(is_hot), left.filter(is_hot), [key], hot=right_hot_keys
        )
    )


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``. Either side may have hot keys."""
    return join_skewed(left, _materialize_distinct_keys(right, key), [key], "left_semi")


def anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left`` whose key is null or missing from ``right``. Either side may have hot keys."""
    return join_skewed(left, _materialize_distinct_keys(right, key), [key], "left_anti")


def prefilter_by_bitmap(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left`` whose key is in ``right``, plus some false positives, without shuffling ``left``.

    Use before an exact join to avoid shuffling a large history table. The key must have the same type on both sides.
    """
    return split_by_bitmap(left, right, key)[0]


def split_by_bitmap(
    left: DataFrame, right: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``left`` into possible matches and definite non-matches using a single-hash Bloom filter of ``right``."""
    bit_index = pmod(xxhash64(key), lit(64 * MAX_BITMAP_WORDS)).cast("int")
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    # Safe to broadcast: at most MAX_BITMAP_WORDS rows.
    bitmap = broadcast(
        right.groupBy(word_index.alias(_WORD)).agg(bit_or(bit_mask).alias(_BITS))
    )
    is_set = (word_index == col(_WORD)) & (bit_mask.bitwiseAND(col(_BITS)) != 0)
    return left.join(bitmap, is_set, "left_semi"), left.join(
        bitmap, is_set, "left_anti"
    )


def join_salted_stream(
    stream: DataFrame, lookup: DataFrame, key: str, id_col: str, num_salts: int = 64
) -> DataFrame:
    """Perform a salted left join for a stream, whose hot keys can't be detected in advance.

    Unless the lookup is broadcastable, every key is spread over ``num_salts`` salts by hashing the unique ``id_col``.
    """
    if is_broadcastable(lookup):
        return stream.join(broadcast(lookup), key, "left")
    salted = stream.withColumn(_LANE, pmod(F.hash(id_col), lit(num_salts)))
    replicated = lookup.withColumn(_LANE, explode(sequence(lit(0), lit(num_salts - 1))))
    # Repartition explicitly: a stream's own partition count is sized for its state, which may be tiny.
    repartitioned = salted.repartition(
        get_shuffle_partitions(stream.sparkSession), key, _LANE
    )
    return repartitioned.join(replicated, [key, _LANE], "left").drop(_LANE)


def _deterministic_salt(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a salt that varies across a key's rows and, unlike a random salt, is stable across task retries.

    It is derived from the input partition id and the first non-key numeric or timestamp column, usually the row id.
    """
    candidate_cols = [
        field.name
        for field in df.drop(*keys).schema
        if isinstance(field.dataType, NumericType | TimestampType)
    ]
    return F.hash(*candidate_cols[:1], lit(0)).cast("long") + spark_partition_id()


def _materialize_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys. A large input may have few, so materialize them to give the planner their real size."""
    distinct_keys = df.select(key).distinct()
    return (
        distinct_keys
        if is_broadcastable(distinct_keys)
        else materialize(distinct_keys, "keys")
    )
