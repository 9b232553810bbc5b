"""Helpers for combining boolean column expressions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, lit


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND. An empty input evaluates to true."""
    return reduce(and_, conditions, lit(True))


def all_not_null(*columns: str) -> Column:
    """Check whether all the given columns are non-null."""
    return all_of(isnotnull(name) for name in columns)
