"""Small-file compaction for incrementally loaded, date-partitioned tables.

Compacted files are written to a staging directory, then swapped in through a journal of renames.
An interrupted swap is completed on the next table access. Rows keep their ``load_id``.
Loads that arrive during compaction are left for the next run, but in-flight queries may need a retry.
Replaced files are moved to the table's ``_replaced`` directory. This module never deletes them:
retention is up to the table owner.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    from_json,
    lit,
    pmod,
    split_part,
    struct,
)

from shoptally.sources.filesystem import join_path
from shoptally.sources.tables import LOAD_ID, MERGED_FROM, REPLACED, AppendTable

TARGET_BYTES = 128 << 20


@dataclass(frozen=True)
class Compaction:
    """Data file counts before and after compaction."""

    files_before: int
    files_after: int


class _CompactionPlan(NamedTuple):
    """Plan for one date partition: its directory, the loads to compact and the output file count."""

    day: str
    loads: list[str]
    files: int


def compact(table: AppendTable, target_bytes: int = TARGET_BYTES) -> Compaction:
    """Compact each date partition's small files into files of about ``target_bytes``.

    A partition within the target size becomes one file. In larger partitions, loads whose files average
    at least half the target are skipped, so a few late-arriving rows don't trigger a full rewrite.
    Compaction is idempotent, but only one job may compact a table at a time.
    """
    if table.date_column is None or target_bytes < 1:
        raise ValueError(
            "Compaction needs a table that is kept by date, and a positive file size."
        )
    partitions = _list_loads_by_day(table)
    files_before = _count_files(partitions)
    # Compacted data compresses better, so another pass may reduce a partition's file count further.
    while plans := [
        plan
        for partition in partitions
        if (plan := _plan_compaction(partition, target_bytes))
    ]:
        _execute_compaction(table, plans)
        partitions = _list_loads_by_day(table)
    return Compaction(files_before, _count_files(partitions))


def _list_loads_by_day(table: AppendTable) -> list[Row]:
    """Collect each load's file count and size, grouped by date partition.

    With one entry per directory, the result is smaller than Spark's own file listing for the table.
    """
    load_stats_df = (
        table.files()
        .groupBy("day", "load")
        .agg(count("*").alias("files"), F.sum("bytes").alias("bytes"))
    )
    return (
        load_stats_df.groupBy("day")
        .agg(collect_list(struct("load", "files", "bytes")).alias("loads"))
        .collect()
    )


def _count_files(partitions: Sequence[Row]) -> int:
    return sum(load.files for partition in partitions for load in partition.loads)


def _plan_compaction(partition: Row, target_bytes: int) -> _CompactionPlan | None:
    fits_in_one_file = sum(load.bytes for load in partition.loads) <= target_bytes
    candidate_loads = [
        load
        for load in partition.loads
        if fits_in_one_file or 2 * load.bytes < load.files * target_bytes
    ]
    num_files = math.ceil(sum(load.bytes for load in candidate_loads) / target_bytes)
    return (
        _CompactionPlan(
            partition.day, [load.load for load in candidate_loads], num_files
        )
        if num_files < sum(load.files for load in candidate_loads)
        else None
    )


def _execute_compaction(table: AppendTable, plans: Sequence[_CompactionPlan]) -> None:
    merged_id = f"merged-{uuid.uuid4().hex}"
    staging_dir = join_path("_merging", merged_id)
    merged_dir = f"{LOAD_ID}={merged_id}"
    source_paths = [
        join_path(table.path, plan.day, load) for plan in plans for load in plan.loads
    ]
    source_df = table.read_folders(source_paths)

    # Use one task per output file. Hash each row's file path and row index to pick a task within its date partition.
    task_offsets = list(accumulate((plan.files for plan in plans), initial=0))
    task_ranges_by_partition = {
        plan.day: [offset, plan.files] for plan, offset in zip(plans, task_offsets)
    }
    file_metadata = source_df.metadataColumn("_metadata")
    partition_dir = split_part(file_metadata["file_path"], lit("/"), lit(-3))
    task_range = from_json(
        lit(json.dumps(task_ranges_by_partition)), "map<string,array<int>>"
    )[partition_dir]
    task_id = task_range[0] + pmod(
        F.hash(file_metadata["file_path"], file_metadata["row_index"]), task_range[1]
    )
    column_exprs = {
        "_task": task_id,
        MERGED_FROM: coalesce(MERGED_FROM, LOAD_ID),
        LOAD_ID: lit(merged_id),
    }
    repartitioned_df = (
        source_df.withColumns(column_exprs)
        .repartitionById(task_offsets[-1], "_task")
        .drop("_task")
    )
    writer = repartitioned_df.write.option("maxRecordsPerFile", 0).partitionBy(
        table.date_column, LOAD_ID
    )
    writer.parquet(join_path(table.path, staging_dir))

    moves = []
    for plan in plans:
        moves += [
            (join_path(plan.day, load), join_path(REPLACED, load, plan.day))
            for load in plan.loads
        ]
        moves.append(
            (
                join_path(staging_dir, plan.day, merged_dir),
                join_path(plan.day, merged_dir),
            )
        )
    table.move_folders(moves)
