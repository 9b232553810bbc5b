"""Frequent item pair mining for baskets of any size.

Three optimizations limit the cost of large baskets without changing the result. Items that occur only once
are pruned. The largest baskets are never expanded into pairs, only probed for candidate pairs found
elsewhere. All other baskets are split into tiles of bounded size, which are distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shoptally.operators.skew import find_hot_keys, join_skewed, semi_join
from shoptally.sources.scratch import materialize

# Approximate number of items per block. A tile is the cross product of two blocks.
BLOCK_SIZE = 256

# Maximum number of oversized (multi-block) baskets to probe instead of expanding into pairs.
MAX_PROBED_BASKETS = 16


def find_frequent_pairs(
    basket_items: DataFrame,
    block_size: int = BLOCK_SIZE,
    max_probed: int = MAX_PROBED_BASKETS,
) -> DataFrame:
    """Return all item pairs that co-occur in at least two baskets.

    ``basket_items`` has one row per integer ``basket`` and ``item``, and is scanned several times. The result
    has ``item_a`` < ``item_b``, the pair's count ``pair_baskets``, and the item counts ``baskets_a`` and ``baskets_b``.
    """
    frequent_items = basket_items.groupBy("item").count().filter(col("count") > 1)
    basket_items = materialize(
        semi_join(basket_items, frequent_items, "item"), "baskets"
    )
    oversized = basket_items.groupBy("basket").count().filter(col("count") > block_size)
    probed_baskets = [
        row.basket
        for row in oversized.orderBy(desc("count"), "basket").take(max_probed)
    ]

    # Bit n of an item's mask is set if the n-th largest basket contains the item.
    bit = coalesce(
        *(
            when(col("basket") == basket, 1 << n)
            for n, basket in enumerate(probed_baskets)
        ),
        lit(0),
    )
    item_stats = basket_items.groupBy("item").agg(
        count("*").alias("baskets"), bit_or(bit).alias("mask")
    )

    to_expand = basket_items.filter(~col("basket").isin(probed_baskets)).withColumn(
        "weight", lit(1)
    )
    if probed_baskets:
        to_expand = _with_block_counts(
            to_expand.unionByName(_intersect_baskets(item_stats, probed_baskets)),
            block_size,
        )
    else:
        to_expand = to_expand.withColumn("blocks", lit(1))

    pairs = _count_pairs_by_tile(to_expand).filter(
        col("shared") + len(probed_baskets) >= 2
    )
    # Use item frequency in baskets as a proxy for skew in the pairs, which would be expensive to sample.
    hot_items = find_hot_keys(basket_items, ["item"])
    for side in "ab":
        side_stats = item_stats.toDF(*(f"{name}_{side}" for name in item_stats.columns))
        pairs = join_skewed(pairs, side_stats, [f"item_{side}"], hot=hot_items)
    pair_baskets = col("shared") + bit_count(col("mask_a").bitwiseAND(col("mask_b")))
    pair_counts = pairs.select(
        "item_a", "item_b", pair_baskets.alias("pair_baskets"), "baskets_a", "baskets_b"
    )
    return pair_counts.filter(col("pair_baskets") >= 2)


def _intersect_baskets(
    item_stats: DataFrame, probed_baskets: Sequence[int]
) -> DataFrame:
    """Return the pairwise intersections of the probed baskets as zero-weight baskets.

    These generate the pairs that occur only in probed baskets. Every pair they contain is frequent.
    """
    pair_masks = [
        (1 << i) | (1 << j) for i, j in combinations(range(len(probed_baskets)), 2)
    ]
    return (
        item_stats.filter(bit_count("mask") >= 2)
        .withColumn("basket", explode(lit(pair_masks).cast("array<bigint>")))
        .filter(col("mask").bitwiseAND(col("basket")) == col("basket"))
        .select("basket", "item", lit(0).alias("weight"))
    )


def _with_block_counts(basket_items: DataFrame, block_size: int) -> DataFrame:
    block_counts = basket_items.groupBy("basket", "weight").agg(
        ceil(count("*") / block_size).cast("int").alias("blocks")
    )
    return join_skewed(
        basket_items,
        block_counts.filter(col("blocks") > 1),
        ["basket", "weight"],
        "left",
    ).fillna({"blocks": 1})


def _count_pairs_by_tile(basket_items: DataFrame) -> DataFrame:
    """Sum the basket weights for each item pair. Each item is replicated to every tile that includes its block."""
    replicated = basket_items.withColumn(
        "own", pmod(xxhash64("item"), col("blocks")).cast("int")
    ).withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
    block, other_block = col("own"), col("other")
    tiles = replicated.groupBy(
        "basket",
        "weight",
        least(block, other_block).alias("row"),
        greatest(block, other_block).alias("column"),
    )
    tile_items = tiles.agg(
        collect_list(when(block <= other_block, col("item"))).alias("row_items"),
        collect_list(when(block >= other_block, col("item"))).alias("column_items"),
    )
    return (
        tile_items.withColumn("one", explode("row_items"))
        .withColumn("two", explode("column_items"))
        .filter((col("row") != col("column")) | (col("one") < col("two")))
        .groupBy(
            least("one", "two").alias("item_a"), greatest("one", "two").alias("item_b")
        )
        .agg(F.sum("weight").alias("shared"))
    )
