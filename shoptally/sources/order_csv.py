"""Strict ingestion of order CSV files: each line is either fully parsed or rejected.

Spark's CSV reader tolerates unescaped quotes, padded numbers and extra decimal places, and drops some
control characters. Orders are financial data, so lines are validated and split with regexes instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    struct,
    when,
)
from pyspark.sql.types import DataType, StructType

from shoptally.functions.conditions import all_of
from shoptally.functions.numbers import PRICE
from shoptally.functions.text import is_full_match
from shoptally.operators.frames import with_expensive_column
from shoptally.session import run_concurrently
from shoptally.sources.schemas import ORDER_FIELDS
from shoptally.sources.tables import replace_table

# A quoted or unquoted text field. Possessive quantifiers prevent a stack overflow on very long fields.
_TEXT_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'

# Matches a field and its trailing comma, capturing the content without enclosing quotes. Assumes a well-formed line.
_FIELD_CONTENT_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?,'

# Required format for each non-string type.
_PATTERNS_BY_TYPE = {
    "bigint": r"-?\d+",
    "date": r"\d{4}-\d{2}-\d{2}",
    PRICE: r"-?\d{1,8}(?:\.\d{1,2})?",
}


@dataclass(frozen=True)
class OrderLoadResult:
    """The two output tables of an order load."""

    orders: DataFrame
    rejected_lines: DataFrame


def parse_order_lines(lines_df: DataFrame) -> DataFrame:
    """Parse CSV lines, adding the order columns and an ``is_malformed`` flag. Skip headers and empty lines."""
    schema = StructType.fromDDL(ORDER_FIELDS)
    is_well_formed = is_full_match(
        "line_text", ",".join(_field_pattern(field.dataType) for field in schema)
    )
    raw_fields = regexp_extract_all(
        concat("line_text", lit(",")), lit(_FIELD_CONTENT_PATTERN)
    )
    unescaped_fields = (
        nullif(replace(get("_fields", index), lit('""'), lit('"')), lit("")).alias(name)
        for index, name in enumerate(schema.names)
    )
    records_df = lines_df.filter((col("line_no") != 1) & (col("line_text") != ""))
    records_df = with_expensive_column(
        records_df, "_fields", when(is_well_formed, raw_fields)
    )
    records_df = records_df.withColumn(
        "_texts", when(isnotnull("_fields"), struct(*unescaped_fields))
    )

    # A well-formed value can still fail to cast, e.g. an ID that overflows or an invalid calendar date.
    string_values = col("_texts")
    typed_values = col("_values")
    all_casts_valid = all_of(
        string_values[name].isNull() | typed_values[name].isNotNull()
        for name in schema.names
    )
    records_df = records_df.withColumn("_values", string_values.try_cast(schema))
    records_df = with_expensive_column(
        records_df, "_order", when(all_casts_valid, typed_values)
    )
    return records_df.select(
        *lines_df.columns, isnull("_order").alias("is_malformed"), "_order.*"
    )


def load_order_lines(lines_df: DataFrame, output_dir: str) -> OrderLoadResult:
    """Overwrite ``orders`` with the valid records and ``rejected_lines`` with the malformed lines in ``output_dir``."""
    parsed_df = parse_order_lines(lines_df)
    orders_df = parsed_df.filter(~col("is_malformed")).drop(
        "line_no", "line_text", "is_malformed"
    )
    rejected_df = parsed_df.filter("is_malformed").select(
        "line_id", "file_name", "line_no", "line_text"
    )
    write_jobs = [
        lambda: replace_table(orders_df, output_dir, "orders"),
        lambda: replace_table(rejected_df, output_dir, "rejected_lines"),
    ]
    return OrderLoadResult(*run_concurrently(lines_df.sparkSession, write_jobs))


def _field_pattern(data_type: DataType) -> str:
    """Build the regex for a CSV field of the given type, allowing quoted and empty values."""
    value_pattern = _PATTERNS_BY_TYPE.get(data_type.simpleString())
    return (
        f"(?:{_TEXT_FIELD_PATTERN})"
        if value_pattern is None
        else f'(?:{value_pattern}|"(?:{value_pattern})?"|)'
    )
