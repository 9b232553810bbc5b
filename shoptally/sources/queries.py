"""Built-in ingestion queries. Each takes a SparkSession and the raw data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, get, lit, pmod

from shoptally.functions.measures import is_page_view
from shoptally.functions.times import utc_date
from shoptally.session import run_concurrently
from shoptally.sources.order_csv import load_order_lines
from shoptally.sources.readers import read_table
from shoptally.sources.scratch import create_scratch_folder
from shoptally.sources.tables import LOAD_ID, AppendTable


def order_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order CSV lines and return the loaded and rejected records, read back from both output tables."""
    load_result = load_order_lines(
        read_table(spark, data_dir, "order_csv_lines"),
        create_scratch_folder(spark, "order_load"),
    )
    lineage_columns = ["line_id", "file_name"]
    loaded_df = load_result.orders.select(
        *lineage_columns,
        lit(False).alias("is_malformed"),
        *load_result.orders.drop(*lineage_columns).columns,
    )
    rejected_df = load_result.rejected_lines.select(
        *lineage_columns, lit(True).alias("is_malformed")
    )
    return loaded_df.unionByName(rejected_df, allowMissingColumns=True)


def concurrent_event_append(
    spark: SparkSession, data_dir: str, num_writers: int = 3
) -> DataFrame:
    """Split events across concurrent writers appending to one table, and compare reported and stored row counts."""
    events_df = read_table(spark, data_dir, "raw_events")
    table = AppendTable(spark, create_scratch_folder(spark, "events"))
    shards = [
        events_df.filter(pmod("ingest_id", lit(num_writers)) == writer_id)
        for writer_id in range(num_writers)
    ]
    inserted_counts = run_concurrently(
        spark,
        [
            partial(table.append, shard, writer_id)
            for writer_id, shard in enumerate(shards)
        ],
    )
    return (
        table.read()
        .groupBy(
            col(LOAD_ID).cast("int").alias("writer"),
            utc_date("created_at").alias("stored_date"),
        )
        .agg(
            count("*").alias("stored_rows"),
            count_if(is_page_view()).alias("page_views"),
        )
        .withColumn("writer_inserted", get(lit(inserted_counts), "writer").cast("long"))
    )
