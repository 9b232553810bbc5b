"""Summary report for a set of data quality checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shoptally.operators.frames import create_literal_df
from shoptally.quality.checks import FAIL, WARN


class DataQualityError(RuntimeError):
    """Raised when stale or invalid data prevents the pipeline from continuing."""


@dataclass(frozen=True)
class QualityReport:
    """Results of a set of checks. Warnings are included but never fail the report."""

    results: DataFrame
    total: int
    failed: tuple[str, ...]
    warned: tuple[str, ...]

    @classmethod
    def of(cls, results: DataFrame) -> QualityReport:
        """Collect ``results`` into a report. Expects one row per check, with ``check_name`` and ``status``."""
        rows = results.collect()
        return cls(
            results=create_literal_df(results.sparkSession, rows, results.schema),
            total=len(rows),
            failed=tuple(sorted(row.check_name for row in rows if row.status == FAIL)),
            warned=tuple(sorted(row.check_name for row in rows if row.status == WARN)),
        )

    @property
    def passed(self) -> bool:
        """Whether no check failed."""
        return not self.failed

    @property
    def pass_rate(self) -> float:
        """The fraction of checks that neither failed nor warned."""
        return (self.total - len(self.failed) - len(self.warned)) / self.total

    def raise_if_failed(self) -> None:
        """Raise ``DataQualityError`` listing the failed checks, if there are any."""
        if self.failed:
            raise DataQualityError(
                f"{len(self.failed)} of {self.total} checks failed: {', '.join(self.failed)}"
            )
