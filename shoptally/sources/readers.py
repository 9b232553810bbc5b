"""Batch and streaming readers for the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptally.sources.filesystem import exists, join_path
from shoptally.sources.schemas import ORDER_FIELDS, RAW_SCHEMAS


def table_path(folder: str, table: str) -> str:
    """Return a raw table's path in the data lake, which may be a single Parquet file or a directory."""
    return join_path(folder, f"{table}.parquet")


def read_raw(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the given raw table's schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a raw table from a data lake directory."""
    return read_raw(spark, table_path(folder, table), table)


def stream_raw(
    spark: SparkSession,
    path: str,
    table: str,
    files_per_batch: int | None = None,
    file_pattern: str = "*",
) -> DataFrame:
    """Stream existing and new Parquet files at ``path`` using the given raw table's schema."""
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no input at {path}.")
    # The default maxFileAge silently skips files more than a week older than the latest file seen.
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).options(
        pathGlobFilter=file_pattern, maxFileAge="36500d"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a single-file path, but accepts a glob that matches only that path.
    parent_dir, separator, basename = path.rstrip("/").rpartition("/")
    return reader.option("recursiveFileLookup", True).parquet(
        f"{parent_dir}{separator}{{{basename}}}"
    )


def read_seed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a manually maintained seed CSV with a header, using the given raw table's schema.

    Seeds are expected to be clean: a header mismatch or malformed record raises an error.
    For orders, ``loaded_at`` is set to the file modification time.
    """
    reader = spark.read.options(
        header=True, enforceSchema=False, escape='"', mode="FAILFAST"
    )
    if table == "raw_orders":
        return (
            reader.schema(ORDER_FIELDS)
            .csv(path)
            .withColumn("loaded_at", col("_metadata.file_modification_time"))
        )
    return reader.schema(RAW_SCHEMAS[table]).csv(path)
