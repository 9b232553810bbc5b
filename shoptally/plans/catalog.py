"""Data catalog for the published warehouse: each model's columns, documentation, lineage and row count."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shoptally.operators.frames import create_literal_df, union_all
from shoptally.plans.nightly import METRIC_TABLES
from shoptally.session import run_concurrently
from shoptally.sources.publishing import Documentation, Target, read_documentation
from shoptally.sources.tables import replace_table
from shoptally.warehouse import documentation, incremental
from shoptally.warehouse.models import Warehouse

_COLUMN_METADATA_SCHEMA = (
    "column_name string, data_type string, column_description string"
)

# Audit columns record how a row was written and have no business meaning.
_EXCLUDED_COLUMNS = (*incremental.METADATA_COLUMNS, "written_by_run")


def write_catalog(
    warehouse: Warehouse, target: Target, output_folder: str
) -> DataFrame:
    """Overwrite the ``catalog`` table in ``output_folder`` with one row per column of each published model.

    Everything is read from the target, except the schemas and row counts of views, which come from the warehouse.
    """
    tasks = [
        partial(_build_catalog_entries, warehouse, target, model)
        for model in documentation.MODELS
    ]
    return replace_table(
        union_all(run_concurrently(warehouse.spark, tasks)).coalesce(1),
        output_folder,
        "catalog",
    )


def _build_catalog_entries(
    warehouse: Warehouse, target: Target, model: Documentation
) -> DataFrame:
    path = target.table_path(model.table, model.custom_schema)
    published_docs = read_documentation(warehouse.spark, path)
    df = _read_published_model(warehouse, published_docs, path).drop(*_EXCLUDED_COLUMNS)
    column_metadata = [
        (name, data_type, published_docs.columns.get(name))
        for name, data_type in df.dtypes
    ]
    model_metadata = {
        "materialization": published_docs.materialization,
        "owner": published_docs.owner,
        "refresh_frequency": published_docs.refresh_frequency,
        "contains_pii": published_docs.contains_pii,
        "parents": ",".join(sorted(published_docs.parents)),
        "row_count": lit(df.count()).cast("long"),
        "model_description": published_docs.description,
    }
    return create_literal_df(
        warehouse.spark, column_metadata, _COLUMN_METADATA_SCHEMA
    ).select(
        lit(published_docs.table).alias("model"),
        "column_name",
        "data_type",
        *(lit(value).alias(name) for name, value in model_metadata.items()),
        "column_description",
    )


def _read_published_model(
    warehouse: Warehouse, model: Documentation, path: str
) -> DataFrame:
    if model.materialization == "view":
        return getattr(warehouse, model.table)
    if model.materialization == "incremental":
        return METRIC_TABLES[model.table](warehouse.spark, path).read()
    return warehouse.spark.read.parquet(path)
