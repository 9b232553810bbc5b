"""Replay a stored table as a stream for backfills."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptally.sources.filesystem import join_path
from shoptally.sources.readers import read_raw, stream_raw, table_path
from shoptally.sources.scratch import create_scratch_folder


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str] = ("*",),
    batches: int = 3,
) -> DataFrame:
    """Stream the selected columns of an entire raw table in about ``batches`` micro-batches."""
    path, files = prepare_replay_files(spark, data_dir, table, columns, batches)
    return stream_raw(spark, path, table, math.ceil(len(files) / batches)).select(
        *columns
    )


def prepare_replay_files(
    spark: SparkSession, data_dir: str, table: str, columns: Sequence[str], batches: int
) -> tuple[str, list[str]]:
    """Return the source path and file names for replaying a raw table in ``batches`` micro-batches.

    Micro-batches consist of whole files. A table with enough files is streamed in place;
    otherwise its data is first copied, unchanged, into smaller files in a scratch directory.
    """
    path = table_path(data_dir, table)
    df = read_raw(spark, path, table)
    if len(df.inputFiles()) < batches:
        path = join_path(create_scratch_folder(spark, table), "rows")
        df.select(*columns).write.option(
            "maxRecordsPerFile", math.ceil(df.count() / batches)
        ).parquet(path)
    return path, sorted(
        file.rpartition("/")[2] for file in read_raw(spark, path, table).inputFiles()
    )
