"""Parquet tables that jobs overwrite, append to or upsert into.

All but ``VersionedTable`` are ordinary partitioned folders, which ``spark.read.parquet`` can read. Every
write can be retried after a failure without losing or duplicating rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    dayofmonth,
    lit,
    month,
    pmod,
    split_part,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from shoptally.operators.skew import prefilter_by_bitmap
from shoptally.sources.filesystem import (
    create_text_file,
    exists,
    join_path,
    list_folder,
    read_text,
    rename,
    staging_folder,
    write_text,
)

LOAD_ID = "load_id"

# The column that holds a row's original load id in compacted files, and the hidden folder for the replaced loads.
MERGED_FROM, REPLACED = "merged_from", "_replaced"

# Hidden folders used for table swaps: one holds the inactive build, the other the outgoing build mid-swap.
_STANDBY, _EXCHANGE = "_standby", "_exchange"

# Spark's placeholder for a null value in a partition folder name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class SchemaDriftError(ValueError):
    """Raised when the incoming schema differs from the stored table's schema."""

    def __init__(self, column: str, reason: str) -> None:
        super().__init__(f"Column {column!r} {reason}; nothing was written.")
        self.column = column


def require_same_columns(
    incoming_schema: StructType, stored_schema: StructType
) -> None:
    """Raise ``SchemaDriftError`` unless both schemas have the same column names and types, in any order."""
    incoming_types = {
        field.name: field.dataType.simpleString() for field in incoming_schema
    }
    stored_types = {
        field.name: field.dataType.simpleString() for field in stored_schema
    }
    for name, data_type in incoming_types.items():
        if name not in stored_types:
            raise SchemaDriftError(name, "is not in the stored table")
        if data_type != stored_types[name]:
            raise SchemaDriftError(
                name, f"is stored as {stored_types[name]} but offered as {data_type}"
            )
    for name in stored_types:
        if name not in incoming_types:
            raise SchemaDriftError(name, "is missing from the offered rows")


def replace_table(
    df: DataFrame,
    folder: str,
    name: str,
    sidecar_files: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace table ``name`` in ``folder`` with ``df`` and return the written table.

    The data and the text files in ``sidecar_files`` are written to a standby folder, which is then swapped with
    the live one. A failed build leaves the table unchanged, and a successful one retains the previous build.
    """
    spark = df.sparkSession
    standby_path = join_path(folder, _STANDBY, name)
    _complete_table_swap(spark, folder, name)
    df.write.mode("overwrite").parquet(standby_path)
    for file_name, text in (sidecar_files or {}).items():
        write_text(spark, join_path(standby_path, file_name), text)
    _exchange(spark, folder, name)
    return spark.read.schema(df.schema).parquet(join_path(folder, name))


def _exchange(spark: SparkSession, folder: str, name: str) -> None:
    live = join_path(folder, name)
    if exists(spark, live):
        rename(spark, live, join_path(folder, _EXCHANGE, name))
        _complete_table_swap(spark, folder, name)
    else:
        rename(spark, join_path(folder, _STANDBY, name), live)


def _complete_table_swap(spark: SparkSession, folder: str, name: str) -> None:
    live, standby, outgoing = (
        join_path(folder, *parts, name) for parts in ([], [_STANDBY], [_EXCHANGE])
    )
    if exists(spark, outgoing):
        if not exists(spark, live):
            rename(spark, standby, live)
        rename(spark, outgoing, standby)


def overwrite_run_date_partition(
    df: DataFrame, folder: str, run_date: date
) -> DataFrame:
    """Overwrite only the partition for ``run_date`` and return the full table."""
    replace_table(df, folder, f"run_date={run_date.isoformat()}")
    schema = StructType(list(df.schema)).add("run_date", "date")
    return (
        df.sparkSession.read.schema(schema)
        .parquet(folder)
        .select("run_date", *df.columns)
    )


@dataclass(frozen=True)
class Partitioning:
    """A keyed table's partition column and expression. A given key must always map to the same integer value."""

    name: str
    value: Column


def by_year(day: Column | str) -> Partitioning:
    """Partition by year. Suits tables with a few rows per day or hour, where a year fits in a small file."""
    return Partitioning("year", year(day))


def by_month(day: Column | str) -> Partitioning:
    """Partition by month, e.g. ``month=202406``. Suits tables with thousands of rows per day."""
    return Partitioning("month", year(day) * 100 + month(day))


def by_day(day: Column | str) -> Partitioning:
    """Partition by day, e.g. ``day=20240630``. Suits large tables whose updates touch only a few days."""
    return Partitioning("day", year(day) * 10_000 + month(day) * 100 + dayofmonth(day))


def by_hash(key: str, num_buckets: int = 8) -> Partitioning:
    """Partition by hash bucket, for tables whose keys have no date. A large bucket is written as multiple files."""
    return Partitioning("bucket", pmod(xxhash64(key), lit(num_buckets)).cast("int"))


class _Table:
    """Base class for partitioned Parquet tables whose schema is fixed by the first write."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._schema_path = join_path(path, "_schema.json")

    def exists(self) -> bool:
        """Return whether the table has been written to, even if the write was empty."""
        return exists(self.spark, self._schema_path)

    def schema(self) -> StructType:
        """Return the stored schema, which every write must match."""
        schema_json = read_text(self.spark, self._schema_path)
        if schema_json is None:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return StructType.fromJson(json.loads(schema_json))

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""
        raise NotImplementedError

    def high_water_mark(self, column: str) -> date | datetime | int | None:
        """Return the column's maximum value, or ``None`` if the table is missing or empty."""
        if not self.exists():
            return None
        max_value = self.read().agg(F.max(column)).first()[0]
        return (
            max_value.astimezone(timezone.utc)
            if isinstance(max_value, datetime)
            else max_value
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        if not self.exists():
            create_text_file(self.spark, self._schema_path, df.schema.json())
        schema = self.schema()
        require_same_columns(df.schema, schema)
        return df.select(*schema.names)

    def _replace_partitions(
        self, df: DataFrame, *partition_columns: str, path: str | None = None
    ) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_columns).parquet(path or self.path)


class DailyTable(_Table):
    """A date-partitioned table that is updated by overwriting whole partitions."""

    def __init__(self, spark: SparkSession, path: str, date_column: str) -> None:
        super().__init__(spark, path)
        self.date_column = date_column

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in ``df``, leaving the others unchanged."""
        self._replace_partitions(
            self._conform(df).hint("rebalance", self.date_column), self.date_column
        )

    def read(self) -> DataFrame:
        """Read all date partitions."""
        schema = self.schema()
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)


class AppendTable(_Table):
    """A table that is appended to in loads, optionally partitioned by a date column.

    Each load has its own partitions and staging folder, so concurrent appends are safe.
    Reusing a load id overwrites that load, except in date partitions where it has already been
    compacted. In both cases, retries and replayed streaming batches are idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, date_column: str | None = None
    ) -> None:
        super().__init__(spark, path)
        self.date_column = date_column
        self._moves_path = join_path(path, "_moves", "pending.json")

    def append(self, df: DataFrame, load_id: str | int | None = None) -> int:
        """Append ``df`` as one load and return the number of rows written. ``load_id`` is generated if omitted."""
        load_df = self._conform(df).withColumn(
            LOAD_ID, lit(uuid.uuid4().hex if load_id is None else str(load_id))
        )
        date_columns = [self.date_column] if self.date_column else []
        if date_columns:
            load_df = self._without_merged_days(load_df, load_id).hint(
                "rebalance", *date_columns
            )
        observation = Observation()
        # Observe after the shuffle so each row is counted once, even if an upstream stage is retried.
        self._replace_partitions(
            load_df.observe(observation, count("*").alias("rows")),
            *date_columns,
            LOAD_ID,
        )
        return observation.get["rows"]

    def read(self) -> DataFrame:
        """Read all rows, each with its original ``load_id``."""
        self._finish_moves()
        df = self.read_folders([self.path])
        if exists(self.spark, join_path(self.path, REPLACED)):
            df = df.withColumn(LOAD_ID, coalesce(MERGED_FROM, LOAD_ID))
        return df.select(*self.schema().names, LOAD_ID)

    def read_days(self, days: Sequence[str]) -> DataFrame:
        """Like ``read``, but pruned to the date partitions whose folder names are in ``days``."""
        return self.read().filter(self.day_folder().isin(list(days)))

    def days_of(self, df: DataFrame) -> list[str]:
        """Collect the date partition folder names for ``df``. The result is bounded at one entry per date."""
        return df.agg(collect_set(self.day_folder())).first()[0]

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given table folders as stored, including the ``load_id`` and ``merged_from`` columns."""
        schema = self.schema().add(MERGED_FROM, "string").add(LOAD_ID, "string")
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def files(self) -> DataFrame:
        """List a date-partitioned table's data files: ``day`` and ``load`` folder names, ``name`` and ``bytes``."""
        self._finish_moves()
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        path_parts = (
            split_part("path", lit("/"), lit(level)) for level in (-3, -2, -1)
        )
        return files_df.select(*path_parts, "length").toDF(
            "day", "load", "name", "bytes"
        )

    def day_folder(self) -> Column:
        """Return an expression for a row's date partition folder name."""
        day = coalesce(col(self.date_column).cast("string"), lit(_NULL_PARTITION))
        return concat(lit(f"{self.date_column}="), day)

    def move_folders(self, moves: Sequence[tuple[str, str]]) -> None:
        """Rename folders within the table. If interrupted, the moves resume the next time the table is used."""
        create_text_file(self.spark, self._moves_path, json.dumps(moves))
        self._finish_moves()

    def _finish_moves(self) -> None:
        pending = read_text(self.spark, self._moves_path)
        if pending is None:
            return
        for move in json.loads(pending):
            source, destination = (join_path(self.path, folder) for folder in move)
            if exists(self.spark, source):
                rename(self.spark, source, destination)
        rename(
            self.spark,
            self._moves_path,
            join_path(self.path, "_moves", f"done-{uuid.uuid4().hex}.json"),
        )

    def _without_merged_days(
        self, load_df: DataFrame, load_id: str | int | None
    ) -> DataFrame:
        if load_id is None:
            return load_df
        self._finish_moves()
        compacted_days = list_folder(
            self.spark, join_path(self.path, REPLACED, f"{LOAD_ID}={load_id}")
        )
        return (
            load_df.filter(~self.day_folder().isin(compacted_days))
            if compacted_days
            else load_df
        )


class KeyedTable(_Table):
    """A single-writer table that supports upserts by key.

    An upsert rewrites only the affected partitions. Their new contents are staged first, so no
    data is lost if the writer fails during the overwrite: the next use of the table completes it.
    Because reads can trigger this recovery, only the writing job should use this class; other
    consumers should read the folder as plain Parquet.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partitioning: Partitioning,
    ) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)
        self.partitioning = partitioning
        self._staging = join_path(path, "_upsert")
        # Marker file: holds the staging folder's name while an upsert is being committed, and is empty otherwise.
        self._pending_path = join_path(self._staging, "pending")

    def read(self) -> DataFrame:
        """Read the table as of the last upsert. The DataFrame is valid only until the next upsert."""
        self._finish_interrupted_upsert()
        return self._read(self.path).drop(self.partitioning.name)

    def read_matching(self, df: DataFrame) -> DataFrame:
        """Like ``read``, but limited to the keys present in ``df``. Null keys never match.

        In partitions with no match, only the key columns are scanned, and a bitmap prefilter avoids shuffling them.
        """
        self._finish_interrupted_upsert()
        partition_column = self.partitioning.name
        keys_df = df.select(*self.keys).distinct()
        matched_df = prefilter_by_bitmap(self._read(self.path), df, self.keys[0]).join(
            keys_df, self.keys, "left_semi"
        )
        matched_partitions = matched_df.agg(collect_set(partition_column)).first()[0]
        return matched_df.filter(col(partition_column).isin(matched_partitions)).select(
            *self.schema().names
        )

    def upsert(self, df: DataFrame) -> int:
        """Upsert ``df``, replacing all stored rows with matching keys, and return its row count.

        Raises ``SchemaDriftError`` before writing anything if its schema differs from the table's.
        """
        partition_column = self.partitioning.name
        updates_df = self._conform(df).withColumn(
            partition_column, self.partitioning.value
        )
        self._finish_interrupted_upsert()

        observation = Observation()
        metrics = count("*").alias("rows"), collect_set(partition_column).alias(
            "partitions"
        )
        with staging_folder(self.spark, self._staging) as staged_path:
            updates_df.observe(observation, *metrics).write.parquet(staged_path)
            if observation.get["rows"]:
                self._stage_surviving_rows(staged_path, observation.get["partitions"])
                write_text(
                    self.spark, self._pending_path, staged_path.rpartition("/")[2]
                )
                self._apply_staged_rows(staged_path)
        return observation.get["rows"]

    def _stage_surviving_rows(
        self, staged_path: str, partitions: Iterable[int]
    ) -> None:
        folders = (
            join_path(self.path, f"{self.partitioning.name}={value}")
            for value in partitions
        )
        existing_folders = [folder for folder in folders if exists(self.spark, folder)]
        if existing_folders:
            stored_df = self._read(*existing_folders)
            updates_df = self._read(staged_path)
            join_condition = [
                stored_df[key].eqNullSafe(updates_df[key]) for key in self.keys
            ]
            stored_df.join(updates_df, join_condition, "left_anti").write.mode(
                "append"
            ).parquet(staged_path)

    def _apply_staged_rows(self, staged_path: str) -> None:
        partition_column = self.partitioning.name
        self._replace_partitions(
            self._read(staged_path).hint("rebalance", partition_column),
            partition_column,
        )
        write_text(self.spark, self._pending_path, "")

    def _finish_interrupted_upsert(self) -> None:
        if pending := read_text(self.spark, self._pending_path):
            self._apply_staged_rows(join_path(self._staging, pending))

    def _read(self, *folders: str) -> DataFrame:
        schema = self.schema().add(self.partitioning.name, "integer")
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )


class VersionedTable(_Table):
    """A merge-on-read alternative to ``KeyedTable``, for updates spread across the whole table, such as customers.

    An upsert writes only its own rows as a new version, so its cost scales with the update. Reads return each key's
    rows from its latest version and must go through this class. Versions are compacted after ``MAX_VERSIONS``.
    """

    MAX_VERSIONS = 16

    _ROWS = "rows"
    _VERSION = "table_version"

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)
        self._rows_path = join_path(path, self._ROWS)

    def read(self) -> DataFrame:
        """Read the table as of the last upsert."""
        schema = self.schema()
        folders = self._version_folders()
        base_df = self.spark.read.schema(schema).parquet(*folders[:1])
        if len(folders) < 2:
            return base_df
        updates_df = (
            self.spark.read.schema(schema)
            .option("basePath", self._rows_path)
            .parquet(*folders[1:])
        )
        is_latest = col(self._VERSION) == F.max(self._VERSION).over(
            Window.partitionBy(*self.keys)
        )
        latest_df = (
            updates_df.withColumn(self._VERSION, is_latest)
            .filter(self._VERSION)
            .drop(self._VERSION)
        )
        join_condition = [base_df[key].eqNullSafe(updates_df[key]) for key in self.keys]
        return base_df.join(updates_df, join_condition, "left_anti").unionByName(
            latest_df
        )

    def upsert(self, df: DataFrame) -> int:
        """Upsert ``df``, replacing all stored rows with matching keys, and return its row count.

        The new version is committed atomically. Raises ``SchemaDriftError`` if the schema differs from the table's.
        """
        version = len(self._version_folders())
        observation = Observation()
        updates_df = self._conform(df).withColumn(self._VERSION, lit(version))
        observed_df = updates_df.observe(observation, count("*").alias("rows"))
        self._replace_partitions(observed_df, self._VERSION, path=self._rows_path)
        if observation.get["rows"] and version >= self.MAX_VERSIONS:
            self.compact()
        return observation.get["rows"]

    def compact(self) -> None:
        """Merge all versions into one."""
        writer = (
            self.read()
            .withColumn(self._VERSION, lit(0))
            .write.mode("overwrite")
            .partitionBy(self._VERSION)
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            join_path(self.path, _STANDBY, self._ROWS)
        )
        _exchange(self.spark, self.path, self._ROWS)

    def _version_folders(self) -> list[str]:
        _complete_table_swap(self.spark, self.path, self._ROWS)
        num_versions = sum(
            name.startswith(self._VERSION)
            for name in list_folder(self.spark, self._rows_path)
        )
        return [
            join_path(self._rows_path, f"{self._VERSION}={version}")
            for version in range(num_versions)
        ]
