"""String normalization, pattern matching and label mapping."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    left,
    lit,
    lower,
    md5,
    rlike,
    split,
    substr,
    transform,
    trim,
    try_element_at,
    upper,
    when,
)


def trim_lower(text: Column | str) -> Column:
    """Trim leading and trailing spaces and convert to lowercase."""
    return lower(trim(text))


def trim_upper(text: Column | str) -> Column:
    """Trim leading and trailing spaces and convert to uppercase."""
    return upper(trim(text))


def title_case_name(text: Column | str) -> Column:
    """Trim a name and convert it to title case: ``" aNNa-lena"`` becomes ``"Anna-Lena"``.

    ``initcap`` does not treat a hyphen as a word boundary.
    """
    parts = split(trim(text), "(?<=[ -])")
    capitalized = transform(
        parts,
        lambda part: concat(upper(left(part, lit(1))), lower(substr(part, lit(2)))),
    )
    return array_join(capitalized, "")


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex to match the entire string. ``$`` would allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches the regex. Return null for null input."""
    return rlike(text, lit(anchor_pattern(pattern)))


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast a string to ``data_type``, returning null if it doesn't fully match ``pattern`` or the cast fails."""
    return when(is_full_match(text, pattern), text.try_cast(data_type))


def map_codes(code: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Map a code to its name, or to ``default`` for null and unmapped codes."""
    lookup = create_map(*(lit(text) for entry in mapping.items() for text in entry))
    return coalesce(try_element_at(lookup, code), lit(default))


def concat_flag_labels(flags: Mapping[str, Column], separator: str = ",") -> Column:
    """Concatenate, in order, the labels whose conditions are true. Return an empty string if none are."""
    return concat_ws(
        separator, *(when(condition, label) for label, condition in flags.items())
    )


def surrogate_key(*columns: str) -> Column:
    """Build a deterministic surrogate key: the MD5 of the hyphen-joined values, with nulls as empty strings."""
    return md5(
        concat_ws(
            "-", *(coalesce(col(name).cast("string"), lit("")) for name in columns)
        )
    )
