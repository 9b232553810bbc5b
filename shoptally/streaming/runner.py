"""Helpers for starting streaming queries with checkpoint, trigger and state store settings."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptally.session import is_local, scoped_settings, get_shuffle_partitions
from shoptally.sources.filesystem import exists, join_path
from shoptally.sources.tables import AppendTable, KeyedTable

# In tables that accumulate across batches, this column records the last batch applied to each row.
LAST_BATCH_COLUMN = "last_batch"

BatchHandler = Callable[[DataFrame, int], object]

# Daily and hourly totals are partially aggregated before the shuffle and keep little state at any input size.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

# State that grows with event volume is kept in RocksDB on executor disks, with changelog checkpointing.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would require a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class LostCheckpointError(RuntimeError):
    """Raised when a missing checkpoint would make a job reprocess input that its output already includes."""


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries with a given checkpoint location and trigger.

    Without ``trigger_seconds``, a query processes all available new input and then terminates. With
    it, the query keeps running on a processing-time trigger.
    """

    checkpoint: str
    trigger_seconds: int | None = None
    label: str | None = None

    def part(self, name: str) -> StreamRunner:
        """Return a runner with its own checkpoint subfolder, for one query of a multi-query job."""
        return replace(
            self,
            checkpoint=join_path(self.checkpoint, name),
            label=self.label and f"{self.label}-{name}",
        )

    def require_progress_for(self, table: KeyedTable | AppendTable) -> None:
        """Raise ``LostCheckpointError`` if a table that accumulates batches exists but the checkpoint is new."""
        if table.exists() and not exists(
            table.spark, join_path(self.checkpoint, "offsets")
        ):
            raise LostCheckpointError(
                f"{table.path} wasn't written under {self.checkpoint}; choose a new output."
            )

    def each_batch(self, stream_df: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and its id. It must be idempotent: the last batch may be replayed."""
        return self._start(
            stream_df.sparkSession, stream_df.writeStream.foreachBatch(handler), {}
        )

    def each_update(self, totals: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Like ``each_batch``, but in update mode, for streaming aggregations with unbounded key cardinality."""
        writer = totals.writeStream.outputMode("update").foreachBatch(handler)
        return self._start(
            totals.sparkSession, writer, _get_large_state_settings(totals.sparkSession)
        )

    def upsert_totals(self, totals: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Upsert a daily or hourly streaming aggregation into ``table``, writing only the rows each batch changed."""
        writer = totals.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: table.upsert(batch_df)
        )
        return self._start(totals.sparkSession, writer, _SMALL_STATE_SETTINGS)

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, settings: Mapping[str, str]
    ) -> StreamingQuery:
        if self.trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.trigger_seconds} seconds")
        if self.label is not None:
            writer = writer.queryName(self.label)
        # A query copies the session's settings when it starts, so they can be restored right afterwards.
        with scoped_settings(spark, settings):
            return writer.option("checkpointLocation", self.checkpoint).start()


def batch_load_id(batch_df: DataFrame, batch_id: int) -> str:
    """Return a load id that is unique to the batch and stable across replays. Call from within a batch handler."""
    return f"{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def append_batch(table: AppendTable, rows: DataFrame, batch_id: int) -> int:
    """Append rows idempotently from within a batch handler: a replayed batch overwrites only its own load."""
    return table.append(rows, batch_load_id(rows, batch_id))


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()


def _get_large_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the RocksDB state store settings and the shuffle partition count.

    Every batch commits one state store per partition, so local mode caps partitions at the number of cores.
    """
    num_partitions = get_shuffle_partitions(spark)
    if is_local(spark):
        num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    return {
        **_LARGE_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
