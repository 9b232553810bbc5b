"""Record version history as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, count, desc, lead, lit

from shoptally.operators.frames import top_per_group, filter_not_null


@dataclass(frozen=True)
class Versioning:
    """Builds SCD2 history from periodic extracts of a table.

    Each extract is deduplicated by key, keeping the latest ``updated_at`` and breaking ties by the highest
    ``serial``. A record opens a new version only if it is newer than all previous versions. A version is
    valid from its ``updated_at`` until that of the next version; the current version has a null ``valid_to``.
    """

    key: str
    updated_at: str
    extracted_at: str
    serial: str
    attributes: Sequence[str]

    def history(self, extracts: DataFrame) -> DataFrame:
        """Build the full version history from the extracts alone."""
        return self._close(self._advancing(self._candidates(extracts)))

    def changes(self, history: DataFrame, extracts: DataFrame) -> DataFrame:
        """Return the full updated history for only the keys that have a new version in ``extracts``."""
        existing_versions = history.join(
            extracts.select(self.key).distinct(), self.key, "left_semi"
        ).drop("valid_to")
        versions = self._advancing(
            self._candidates(extracts).unionByName(
                existing_versions, allowMissingColumns=True
            )
        )
        new_version_count = count(self.extracted_at).over(Window.partitionBy(self.key))
        return self._close(
            versions.withColumn("_new_versions", new_version_count).filter(
                col("_new_versions") > 0
            )
        )

    def _candidates(self, extracts: DataFrame) -> DataFrame:
        """Deduplicate to one record per key and extract, which bounds the size of downstream windows."""
        records = filter_not_null(extracts, self.key, self.updated_at)
        latest_first = desc(self.updated_at), desc(self.serial)
        return top_per_group(
            records, [self.key, self.extracted_at], latest_first, 1, "_rank"
        ).select(
            self.key,
            col(self.updated_at).alias("valid_from"),
            self.extracted_at,
            self.serial,
            *self.attributes,
        )

    def _advancing(self, candidates: DataFrame) -> DataFrame:
        """Keep candidates newer than all preceding ones. Stored versions have a null extract time and sort first."""
        window = Window.partitionBy(self.key).orderBy(
            asc_nulls_first(self.extracted_at), "valid_from"
        )
        previous_max = F.max("valid_from").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return candidates.withColumn(
            "_opens", coalesce(col("valid_from") > previous_max, lit(True))
        ).filter("_opens")

    def _close(self, versions: DataFrame) -> DataFrame:
        valid_to = lead("valid_from").over(
            Window.partitionBy(self.key).orderBy("valid_from")
        )
        return versions.select(
            self.key,
            "valid_from",
            valid_to.alias("valid_to"),
            self.serial,
            *self.attributes,
        )
