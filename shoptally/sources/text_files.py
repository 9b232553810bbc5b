"""Readers for incoming text files: order CSVs and JSON Lines event files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    xxhash64,
)


def read_order_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV lines into the ``order_csv_lines`` schema."""
    return _read_numbered_lines(spark, path).select(
        "line_id", "file_name", "line_no", "line_text"
    )


def read_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON lines into the ``event_payloads`` schema. Each file is a batch, received at its modification time."""
    return _read_numbered_lines(spark, path).select(
        col("line_id").alias("receipt_id"),
        col("delivery").alias("batch_id"),
        col("written_at").alias("received_at"),
        col("line_text").alias("body"),
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, giving each line its line number within the file and a deterministic id.

    A redelivered file with the same name is distinguished by its modification time and size, and gets new ids.
    Lines are numbered within each input split and offset by the line count of the preceding splits,
    so a large file is never processed by a single task.
    """
    split_keys = ["file_name", "split_start"]
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_modification_time").alias("written_at"),
        xxhash64(
            *(
                f"_metadata.file_{field}"
                for field in ("path", "modification_time", "size")
            )
        ).alias("delivery"),
        col("value").alias("line_text"),
    )
    prior_splits = (
        Window.partitionBy("file_name")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    line_offset = coalesce(F.sum("count").over(prior_splits), lit(0))
    offsets = (
        lines.groupBy(*split_keys)
        .count()
        .select(*split_keys, line_offset.alias("lines_before"))
    )
    return (
        lines.withColumn("read_order", monotonically_increasing_id())
        .withColumn(
            "place_in_split",
            row_number().over(Window.partitionBy(*split_keys).orderBy("read_order")),
        )
        .join(offsets, split_keys)
        .withColumn("line_no", col("lines_before") + col("place_in_split"))
        .withColumn("line_id", shiftrightunsigned("delivery", 2) + col("line_no"))
    )
