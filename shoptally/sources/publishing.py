"""Publish tables and their documentation to environment-specific schemas."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from shoptally.sources.filesystem import join_path, read_text, write_text
from shoptally.sources.tables import replace_table

PRODUCTION_TARGET = "prod"
_DOCUMENTATION_FILE = "_documentation.json"


@dataclass(frozen=True)
class Target:
    """A target environment for table builds. Each schema is a subdirectory of ``folder``."""

    name: str
    folder: str
    default_schema: str = "analytics"

    def schema_name(self, custom_schema: str | None = None) -> str:
        """Resolve the schema name. Non-production targets prefix custom schemas to distinguish them from production."""
        if custom_schema is None:
            return self.default_schema
        prefix = "" if self.name == PRODUCTION_TARGET else f"{self.default_schema}_"
        return prefix + custom_schema.strip()

    def schema_folder(self, custom_schema: str | None = None) -> str:
        """Return the directory containing a schema's tables."""
        return join_path(self.folder, self.schema_name(custom_schema))

    def table_path(self, table_name: str, custom_schema: str | None = None) -> str:
        """Return the path to a table's directory."""
        return join_path(self.schema_folder(custom_schema), table_name)


@dataclass(frozen=True)
class Documentation:
    """Descriptive table metadata for downstream consumers."""

    table: str
    description: str
    owner: str
    contains_pii: bool = False
    custom_schema: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)
    materialization: str = "table"
    refresh_frequency: str = "daily"
    parents: list[str] = field(default_factory=list)


def publish(rows: DataFrame, documentation: Documentation, target: Target) -> DataFrame:
    """Overwrite the target table, write its documentation alongside it, and read it back.

    Column descriptions are also stored in the Parquet metadata, and Spark shows them as column comments.
    """
    for column, description in documentation.columns.items():
        rows = rows.withMetadata(column, {"comment": description})
    sidecar_files = {_DOCUMENTATION_FILE: _to_json(documentation)}
    return replace_table(
        rows,
        target.schema_folder(documentation.custom_schema),
        documentation.table,
        sidecar_files,
    )


def publish_view(
    rows: DataFrame, documentation: Documentation, target: Target
) -> DataFrame:
    """Register ``rows`` as a temporary view and write its documentation to the target table path."""
    for column, description in documentation.columns.items():
        rows = rows.withMetadata(column, {"comment": description})
    rows.createOrReplaceTempView(documentation.table)
    path = target.table_path(documentation.table, documentation.custom_schema)
    store_documentation(rows.sparkSession, path, documentation)
    return rows


def store_documentation(
    spark: SparkSession, table_path: str, documentation: Documentation
) -> None:
    """Write the documentation as a sidecar file in the table directory, so it is moved or copied with the table."""
    write_text(
        spark, join_path(table_path, _DOCUMENTATION_FILE), _to_json(documentation)
    )


def read_documentation(spark: SparkSession, table_path: str) -> Documentation:
    """Read the documentation stored with a published table."""
    documentation_json = read_text(spark, join_path(table_path, _DOCUMENTATION_FILE))
    if documentation_json is None:
        raise FileNotFoundError(f"No documented table is published at {table_path}.")
    return Documentation(**json.loads(documentation_json))


def register_table(
    spark: SparkSession, documentation: Documentation, target: Target
) -> str:
    """Register a published table in the session catalog and return its qualified name.

    The table is external: its files stay at the published location, and rebuilds are visible through the catalog.
    """
    schema = target.schema_name(documentation.custom_schema)
    qualified_name = f"`{schema}`.`{documentation.table}`"
    path = target.table_path(documentation.table, documentation.custom_schema)
    properties = {
        "comment": documentation.description,
        "data_owner": documentation.owner,
        "contains_pii": str(documentation.contains_pii).lower(),
    }
    properties_sql = ", ".join(
        f"{_quote_sql_string(key)} = {_quote_sql_string(value)}"
        for key, value in properties.items()
    )
    schema_dir = target.schema_folder(documentation.custom_schema)
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION {_quote_sql_string(schema_dir)}"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} USING parquet LOCATION {_quote_sql_string(path)}"
    )
    spark.sql(f"ALTER TABLE {qualified_name} SET TBLPROPERTIES ({properties_sql})")
    spark.catalog.refreshTable(qualified_name)
    return qualified_name


def _to_json(documentation: Documentation) -> str:
    return json.dumps(asdict(documentation), indent=2)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
