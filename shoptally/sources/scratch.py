"""Application-scoped scratch storage in a directory shared by all executors."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shoptally.session import is_local, scoped_settings
from shoptally.sources.filesystem import (
    join_path,
    make_temporary_folder,
    temporary_folder,
)

# Computes a DataFrame once and returns a DataFrame backed by the stored result.
Materializer = Callable[[DataFrame], DataFrame]

_LOW_RESOURCE_SETTINGS = {
    # Shuffle files aren't needed after materialization, but would otherwise remain until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: each is copied several times between the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(3 << 20),
    # The vectorized reader decodes this many rows per batch, regardless of string length.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return make_temporary_folder(spark, _get_scratch_root(spark), label)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    Subsequent reads benefit from column pruning.
    """
    return _write_and_read_back(
        df, join_path(create_scratch_folder(df.sparkSession, label), "rows")
    )


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables and shuffle files are deleted by the time the context exits.

    Any result derived from those tables must be materialized before leaving the context.
    """
    with temporary_folder(
        spark, _get_scratch_root(spark), label
    ) as temp_dir, scoped_settings(spark, _LOW_RESOURCE_SETTINGS):
        yield lambda df: _write_and_read_back(df, join_path(temp_dir, uuid.uuid4().hex))


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{spark._jvm.System.getProperty('java.io.tmpdir')}"
