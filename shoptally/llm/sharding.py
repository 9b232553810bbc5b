"""Reshard a dataset to a new shard count or new shard sizes with minimal data movement.

A sharded dataset is a list of Parquet files, each assigned to one shard. Resharding solves a
minimum-cost flow from the current shard sizes to the target capacities, converts the flow into row
block transfers, and rewrites only the files that lose rows. All other files stay in place. Rows are
not shuffled, and existing files are never modified or deleted, so the previous layout stays readable.

Planning uses one metadata entry per file, plus one per ``BLOCK_ROWS`` rows of a large file, which is
comparable in size to Spark's own file listing.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    floor,
    from_json,
    greatest,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from shoptally.llm.flow import min_cost_flow
from shoptally.llm.frames import unique_column_name
from shoptally.sources.filesystem import create_text_file, exists, join_path, read_text

BLOCK_ROWS = 1 << 18

_MANIFEST_FILE = "manifest.json"


class Block(NamedTuple):
    """A contiguous row range in one file that never crosses a multiple of ``BLOCK_ROWS``."""

    shard: int
    file: str
    first_row: int
    rows: int
    size: int


@dataclass(frozen=True)
class ShardSet:
    """A sharded dataset. ``size`` is a SQL expression for the row size in bytes; null or less than 1 counts as 1."""

    spark: SparkSession
    schema: StructType
    size: str
    count: int
    blocks: Sequence[Block]

    @classmethod
    def of_table(
        cls, spark: SparkSession, path: str, size: str, count: int
    ) -> ShardSet:
        """Assign the files of an unpartitioned Parquet table to ``count`` shards round-robin, without rewriting them."""
        table = spark.read.option("recursiveFileLookup", True).parquet(path)
        blocks = _measure(table, size)
        shard_by_file = {
            file: index % count for index, file in enumerate(_distinct_files(blocks))
        }
        return cls(
            spark,
            table.schema,
            size,
            count,
            [block._replace(shard=shard_by_file[block.file]) for block in blocks],
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ShardSet:
        """Load a layout from the manifest that ``reshard`` wrote to ``folder``."""
        manifest_json = read_text(spark, join_path(folder, _MANIFEST_FILE))
        if manifest_json is None:
            raise FileNotFoundError(f"There is no finished layout at {folder}.")
        manifest = json.loads(manifest_json)
        blocks = [Block(*block) for block in manifest["blocks"]]
        return cls(
            spark,
            StructType.fromJson(manifest["schema"]),
            manifest["size"],
            manifest["count"],
            blocks,
        )

    def sizes(self) -> list[int]:
        """Return the size of each shard in bytes."""
        sizes = [0] * self.count
        for block in self.blocks:
            sizes[block.shard] += block.size
        return sizes

    def equal_capacities(self, count: int) -> list[int]:
        """Return capacities that divide the dataset evenly among ``count`` shards."""
        base_capacity, remainder = divmod(sum(self.sizes()), count)
        return [base_capacity + (shard < remainder) for shard in range(count)]

    def read(self) -> DataFrame:
        """Read all rows, adding ``shard`` and ``slot``, the zero-based row position within the shard."""
        df, block, row_offset = _with_blocks(
            self, self.blocks, _running_totals(self.blocks, "rows")
        )
        indexed_df = df.withColumns(
            {"shard": block["shard"].cast("int"), "slot": block["before"] + row_offset}
        )
        return indexed_df.drop(block, row_offset)


def reshard(
    shard_set: ShardSet,
    capacities: Sequence[int],
    folder: str,
    cost: Callable[[int, int], int] = lambda src, dst: src != dst,
) -> ShardSet:
    """Reshard the dataset to the given capacities, writing new files and a manifest to a new folder.

    ``cost`` gives the per-byte cost of moving data from a source shard to a target shard. Rows are never
    split: a row that spans a boundary is assigned by its midpoint, so a shard may deviate from its capacity
    by half a row per boundary. Nulls, duplicate rows and all columns are preserved, and an empty dataset
    produces empty shards. The manifest is written last and acts as the commit marker.
    """
    spark = shard_set.spark
    if exists(spark, join_path(folder, _MANIFEST_FILE)):
        raise FileExistsError(f"{folder} already holds a layout.")
    costs = np.array(
        [
            [cost(source, target) for target in range(len(capacities))]
            for source in range(shard_set.count)
        ],
        int,
    )
    transfers = _plan_transfers(
        shard_set,
        min_cost_flow(np.array(shard_set.sizes()), np.array(capacities), costs),
    )

    shard_by_file = {block.file: block.shard for block in shard_set.blocks}
    affected_files = {
        block.file for block in transfers if block.shard != shard_by_file[block.file]
    }
    blocks = [block for block in shard_set.blocks if block.file not in affected_files]
    if affected_files:
        blocks += _rewrite_blocks(
            shard_set,
            [block for block in transfers if block.file in affected_files],
            join_path(folder, "data"),
        )
    manifest = {
        "schema": shard_set.schema.jsonValue(),
        "size": shard_set.size,
        "count": len(capacities),
        "blocks": blocks,
    }
    create_text_file(spark, join_path(folder, _MANIFEST_FILE), json.dumps(manifest))
    return replace(shard_set, count=len(capacities), blocks=blocks)


def _plan_transfers(shard_set: ShardSet, flow: np.ndarray) -> list[Block]:
    """Return all rows as blocks assigned to target shards. Each shard keeps its leading bytes and transfers the rest."""
    transfer_ranges = []
    for source, byte_counts in enumerate(flow):
        targets = sorted(
            np.flatnonzero(byte_counts).tolist(), key=lambda target: target != source
        )
        transfer_ranges.append(
            list(zip(np.cumsum(byte_counts[targets]).tolist(), targets))
        )

    intact_blocks = []
    blocks_to_split = []
    start_offsets = []
    for block, start in zip(
        shard_set.blocks, _running_totals(shard_set.blocks, "size")
    ):
        end, target = next(
            byte_range
            for byte_range in transfer_ranges[block.shard]
            if byte_range[0] > start
        )
        if start + block.size <= end:
            intact_blocks.append(block._replace(shard=target))
        else:
            blocks_to_split.append(block)
            start_offsets.append(start)
    return (
        intact_blocks
        + _split_blocks(shard_set, blocks_to_split, start_offsets, transfer_ranges)
        if blocks_to_split
        else intact_blocks
    )


def _split_blocks(
    shard_set: ShardSet,
    blocks: Sequence[Block],
    start_offsets: Sequence[int],
    transfer_ranges: Sequence[Sequence[tuple[int, int]]],
) -> list[Block]:
    """Split blocks at transfer boundaries. ``transfer_ranges`` lists (end offset, target) pairs per source shard."""
    df, block, row_offset = _with_blocks(shard_set, blocks, start_offsets)
    row_sizes_df = df.select(
        block.alias("block"),
        row_offset.alias("place"),
        _row_size(shard_set.size).alias("size"),
    )
    block_window = Window.partitionBy("block.file", "block.first_row").orderBy("place")
    midpoint = (
        col("block.before") + F.sum("size").over(block_window) - ceil(col("size") / 2)
    )
    shard_ranges = from_json(
        lit(json.dumps(transfer_ranges)), "array<array<array<long>>>"
    )[col("block.shard")]
    target = F.filter(shard_ranges, lambda byte_range: byte_range[0] > col("middle"))[
        0
    ][1]
    splits_df = (
        row_sizes_df.withColumn("middle", midpoint)
        .withColumn("target", target)
        .groupBy("target", "block.file", "block.first_row")
        .agg(
            F.min("place").alias("place"),
            F.count("*").alias("rows"),
            F.sum("size").alias("size"),
        )
        .select("target", "file", col("first_row") + col("place"), "rows", "size")
    )
    return [Block(*row) for row in splits_df.collect()]


def _rewrite_blocks(
    shard_set: ShardSet, transfers: Sequence[Block], path: str
) -> list[Block]:
    df, block, row_offset = _with_blocks(shard_set, transfers, [0] * len(transfers))
    shard_col = unique_column_name(df, "shard")
    df.withColumn(shard_col, block["shard"]).drop(block, row_offset).write.partitionBy(
        shard_col
    ).parquet(path)
    written_blocks = _measure(
        shard_set.spark.read.schema(shard_set.schema)
        .option("recursiveFileLookup", True)
        .parquet(path),
        shard_set.size,
    )
    return [
        block._replace(shard=int(block.file.split("/")[-2].partition("=")[2]))
        for block in written_blocks
    ]


def _measure(table: DataFrame, size: str) -> list[Block]:
    """Compute a table's block metadata in file order, with every block initially assigned to shard 0."""
    metadata = table.metadataColumn("_metadata")
    row_sizes_df = table.select(
        metadata["file_path"], metadata["row_index"], _row_size(size)
    ).toDF("file", "row", "size")
    blocks_df = row_sizes_df.groupBy("file", _block_index(col("row"))).agg(
        F.min("row"), F.count("*"), F.sum("size")
    )
    return sorted(Block(0, file, *stats) for file, _, *stats in blocks_df.collect())


def _with_blocks(
    shard_set: ShardSet, blocks: Sequence[Block], before: Sequence[int]
) -> tuple[DataFrame, Column, Column]:
    """Read the blocks, adding columns for each row's block (including its ``before`` value) and offset within it."""
    spark = shard_set.spark
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file))
        for file in _distinct_files(blocks)
    ]
    df = (
        spark.read.schema(shard_set.schema)
        .option("recursiveFileLookup", True)
        .parquet(*paths)
    )
    block_col = unique_column_name(df, "block")
    offset_col = unique_column_name(df, "place")

    lookup_schema = pa.schema(
        [
            (name, pa.string() if name == "file" else pa.int64())
            for name in (*Block._fields, "before")
        ]
    )
    lookup_table = pa.Table.from_pylist(
        [block._asdict() | {"before": value} for block, value in zip(blocks, before)],
        lookup_schema,
    )
    lookup_df = spark.createDataFrame(lookup_table).select(struct("*").alias(block_col))

    metadata = df.metadataColumn("_metadata")
    block = col(block_col)
    row_offset = metadata["row_index"] - block["first_row"]
    join_conditions = [
        metadata["file_path"] == block["file"],
        _block_index(metadata["row_index"]) == _block_index(block["first_row"]),
        row_offset.between(0, block["rows"] - 1),
    ]
    return (
        df.join(lookup_df, join_conditions).withColumn(offset_col, row_offset),
        block,
        col(offset_col),
    )


def _running_totals(blocks: Iterable[Block], field_name: str) -> list[int]:
    """Return, for each block, the total ``rows`` or ``size`` of the preceding blocks in its shard."""
    totals, offsets = defaultdict(int), []
    for block in blocks:
        offsets.append(totals[block.shard])
        totals[block.shard] += getattr(block, field_name)
    return offsets


def _distinct_files(blocks: Iterable[Block]) -> list[str]:
    return list(dict.fromkeys(block.file for block in blocks))


def _block_index(row: Column) -> Column:
    return floor(row / BLOCK_ROWS)


def _row_size(size: str) -> Column:
    return greatest(expr(size).cast("long"), lit(1))
