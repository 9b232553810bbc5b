"""Index for pruning the event store's date partitions when looking up event or session IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from shoptally.operators.skew import prefilter_by_bitmap, semi_join
from shoptally.sources.filesystem import join_path, read_text, write_text
from shoptally.sources.tables import AppendTable, DailyTable

INDEXED_COLUMNS = ("event_id", "session_id")


class KeyIndex:
    """Index of 64-bit event and session ID hashes, stored by date in a hidden directory of the event store.

    The index is transparent to writers: each lookup first reindexes the partitions whose files have changed.
    Only one job at a time may use a store's index.
    """

    def __init__(self, store: AppendTable) -> None:
        self.store = store
        self._hashes = DailyTable(
            store.spark, join_path(store.path, "_index", "hashes"), store.date_column
        )
        self._versions_path = join_path(store.path, "_index", "indexed_days")

    def days_with(self, keys: DataFrame, column: str) -> DataFrame:
        """Read the full date partitions containing any ``column`` value in ``keys``, with rare false positives."""
        self._catch_up()
        key_hashes = keys.select(xxhash64(column).alias(column))
        matches = semi_join(
            prefilter_by_bitmap(self._hashes.read(), key_hashes, column),
            key_hashes,
            column,
        )
        return self.store.read_days(self.store.days_of(matches))

    def _catch_up(self) -> None:
        store = self.store
        partition_digests = (
            store.files()
            .groupBy("day")
            .agg(bit_xor(xxhash64("load", "name")))
            .collect()
        )
        versions = {f"{day} {digest}": day for day, digest in partition_digests}
        indexed_versions = set(
            (read_text(store.spark, self._versions_path) or "").splitlines()
        )
        changed_days = [
            day for version, day in versions.items() if version not in indexed_versions
        ]
        if changed_days or not self._hashes.exists():
            hashes = (xxhash64(column).alias(column) for column in INDEXED_COLUMNS)
            self._hashes.replace_days(
                store.read_days(changed_days).select(*hashes, store.date_column)
            )
            write_text(store.spark, self._versions_path, "\n".join(versions))
