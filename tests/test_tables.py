"""Tests for table upserts, appends, schema drift detection and crash recovery."""

import shutil
from datetime import date
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error

from shoptally.session import run_concurrently
from shoptally.sources import publishing, tables
from shoptally.sources.scratch import materialize, create_scratch_folder
from shoptally.sources.tables import (
    AppendTable,
    DailyTable,
    KeyedTable,
    Partitioning,
    SchemaDriftError,
    VersionedTable,
    by_hash,
    by_year,
)
from tests.rows import create_dataframe
from tests.support import crashing, collect_sorted_rows, collect_sorted_values

OLD = date(2023, 5, 1)
NEW = date(2024, 5, 1)
NEWER = date(2024, 5, 2)


@pytest.fixture
def days(spark):
    return lambda *rows: create_dataframe(spark, rows, "date_day date, amount int")


@pytest.fixture
def table(spark, tmp_path, days):
    keyed_table = KeyedTable(spark, str(tmp_path), ["date_day"], by_year("date_day"))
    keyed_table.upsert(days((OLD, 1), (NEW, 2), (NEWER, 3)))
    return keyed_table


def test_upsert_replaces_matching_keys_without_rewriting_other_partitions(
    spark, table, days, tmp_path
):
    old_files = set(tmp_path.glob("year=2023/*"))
    assert table.upsert(days((NEW, 20))) == 1
    assert collect_sorted_rows(table.read()) == [(OLD, 1), (NEW, 20), (NEWER, 3)]
    assert set(tmp_path.glob("year=2023/*")) == old_files
    assert collect_sorted_values(spark.read.parquet(table.path), "amount") == [1, 3, 20]
    assert not list(tmp_path.glob("_upsert/**/*.parquet"))


def test_upsert_accepts_source_derived_from_target_table(table):
    table.upsert(
        table.read()
        .withColumn("amount", col("amount") * 2)
        .select("amount", "date_day")
    )
    assert collect_sorted_rows(table.read()) == [(OLD, 2), (NEW, 4), (NEWER, 6)]


def test_upsert_replaces_all_rows_per_key_including_null_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], by_hash("id"))
    table.upsert(
        create_dataframe(
            spark, [(1, "a"), (1, "b"), (None, "c"), (2, "d")], "id int, label string"
        )
    )
    table.upsert(
        create_dataframe(spark, [(1, "x"), (None, "y")], "id int, label string")
    )
    assert collect_sorted_rows(table.read()) == [(1, "x"), (2, "d"), (None, "y")]


def test_schema_drift_raises_with_column_name_even_for_empty_input(table, days):
    drifted_dfs = {
        "note": days((NEW, 9)).withColumn("note", lit("")),
        "date_day": days().drop("date_day"),
        "amount": days((NEW, 9)).withColumn("amount", col("amount").cast("long")),
    }
    for column, drifted_df in drifted_dfs.items():
        with pytest.raises(SchemaDriftError, match=column) as exc_info:
            table.upsert(drifted_df)
        assert exc_info.value.column == column
    assert collect_sorted_values(table.read(), "amount") == [1, 2, 3]


def test_upsert_leaves_table_unchanged_when_source_evaluation_fails(table, days):
    with pytest.raises(Exception, match="broken row"):
        table.upsert(
            days((NEW, 9))
            .repartition(2)
            .withColumn("amount", raise_error("broken row").cast("int"))
        )
    assert collect_sorted_values(table.read(), "amount") == [1, 2, 3]


def test_crash_during_partition_swap_loses_no_data(table, days, tmp_path):
    with crashing(KeyedTable, "_replace_partitions"):
        table.upsert(days((NEW, 20)))
    # Spark deletes the old partition before moving the new one in; simulate a crash between the two steps.
    shutil.rmtree(tmp_path / "year=2024")
    assert collect_sorted_rows(table.read()) == [(OLD, 1), (NEW, 20), (NEWER, 3)]


def test_high_water_mark_is_none_for_missing_or_empty_table(spark, tmp_path, days):
    table = KeyedTable(spark, str(tmp_path), ["date_day"], by_year("date_day"))
    assert table.high_water_mark("date_day") is None
    assert table.upsert(days()) == 0
    assert table.high_water_mark("date_day") is None
    table.upsert(days((OLD, 1), (NEW, 2)))
    assert table.high_water_mark("date_day") == NEW


def test_versioned_upsert_preserves_existing_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"])
    table.upsert(
        create_dataframe(
            spark, [(1, "a"), (1, "b"), (None, "c"), (2, "d")], "id int, label string"
        )
    )
    initial_files = set(tmp_path.rglob("*.parquet"))
    for rows in ([(1, "w"), (None, "y")], [], [(1, "x")]):
        assert table.upsert(
            create_dataframe(spark, rows, "id int, label string")
        ) == len(rows)
    assert initial_files < set(tmp_path.rglob("*.parquet"))
    assert collect_sorted_rows(table.read()) == [(1, "x"), (2, "d"), (None, "y")]

    with crashing(tables, "rename", on_call=2):
        table.compact()
    assert collect_sorted_rows(table.read()) == [(1, "x"), (2, "d"), (None, "y")]
    assert len(list(tmp_path.glob("rows/table_version=*"))) == 1


def test_failed_rebuild_preserves_previous_data_and_documentation(spark, tmp_path):
    docs = publishing.Documentation("numbers", "Numbers.", "team")
    target = publishing.Target("dev", str(tmp_path))
    for row_count in (5, 3, 2):
        publishing.publish(spark.range(row_count), docs, target)
    with pytest.raises(Exception, match="broken row"):
        publishing.publish(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('broken row')) id"),
            docs,
            target,
        )
    assert collect_sorted_values(
        spark.read.parquet(target.table_path("numbers")), "id"
    ) == [0, 1]
    assert publishing.read_documentation(spark, target.table_path("numbers")) == docs


def test_append_is_idempotent_for_same_load_id(spark, tmp_path, days):
    append_table = AppendTable(spark, str(tmp_path), "date_day")
    assert [
        append_table.append(days((OLD, 1), (NEW, 2)), "first") for _ in range(2)
    ] == [2, 2]
    assert append_table.append(days((NEW, 3))) == 1
    assert append_table.append(days()) == 0
    assert collect_sorted_values(append_table.read(), "amount") == [1, 2, 3]


def test_concurrent_appends_to_same_partition_lose_no_data(spark, tmp_path, days):
    batch_dfs = [days(*[(NEW, row_count)] * row_count) for row_count in range(1, 6)]
    writers = [
        partial(AppendTable(spark, str(tmp_path), "date_day").append, batch_df)
        for batch_df in batch_dfs
    ]
    assert run_concurrently(spark, writers) == [1, 2, 3, 4, 5]
    assert AppendTable(spark, str(tmp_path), "date_day").read().count() == 15


def test_replace_days_overwrites_only_matching_dates(spark, tmp_path, days):
    daily_table = DailyTable(spark, str(tmp_path), "date_day")
    daily_table.replace_days(days((OLD, 1), (NEW, 2), (NEW, 3)))
    daily_table.replace_days(days((NEW, 4)))
    assert collect_sorted_rows(daily_table.read()) == [(OLD, 1), (NEW, 4)]


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "anything"
        )


def test_read_matching_prunes_partitions_without_matching_keys(
    spark, tmp_path, nothing_is_small
):
    table = KeyedTable(
        spark, str(tmp_path), ["name"], Partitioning("part", col("amount") % 10)
    )
    table.upsert(
        create_dataframe(
            spark,
            [(1, "a"), (11, "a"), (21, "b"), (2, "c"), (12, None)],
            "amount int, name string",
        )
    )
    matched_df = table.read_matching(
        create_dataframe(spark, [("a",), ("a",), ("new",), (None,)], "name string")
    )
    empty_df = table.read_matching(create_dataframe(spark, [("new",)], "name string"))
    # Corrupt the non-matching partition so the read fails unless it is pruned.
    [pruned_file] = tmp_path.glob("part=2/*.parquet")
    pruned_file.write_text("not Parquet")
    assert collect_sorted_rows(matched_df) == [(1, "a"), (11, "a")]
    assert collect_sorted_rows(empty_df) == []
