"""Exact quantile scores without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, floor, lit, log1p, signum, when

# Values are ranked within log-scale bands about 0.4% wide; the 64-bit integer range spans under 23,000 bands.
_BANDS_PER_LOG_UNIT = 256


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], parts: int
) -> DataFrame:
    """Add a quantile score from 1 to ``parts`` for each named measure, which must be a non-null integer.

    If k of the n rows have a strictly lower value, the score is ``1 + floor(parts * k / n)``. This equals one
    plus the number of cut points below the value, so the rows themselves don't need to be ranked.
    """
    cut_points = _compute_cut_points(df, measures, parts)
    return df.withColumns(
        {
            name: sum(
                (
                    (value > cut_point).cast("int")
                    for cut_point in cut_points.get(name, ())
                ),
                lit(1),
            )
            for name, value in measures.items()
        }
    )


def _compute_cut_points(
    df: DataFrame, measures: Mapping[str, Column], parts: int
) -> dict[str, list[int]]:
    """Return, per measure, the lowest values whose cumulative frequency reaches 1/parts, 2/parts, and so on."""
    value = col("value")
    values = df.select(
        *(measure.cast("long").alias(name) for name, measure in measures.items())
    )
    histogram = (
        values.unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
        .withColumn(
            "band", floor(signum(value) * log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
        )
    )

    measure_window = Window.partitionBy("measure")
    band_size = F.sum("count")
    bands = histogram.groupBy("measure", "band").agg(
        (F.sum(band_size).over(measure_window.orderBy("band")) - band_size).alias(
            "rows_below"
        ),
        F.sum(band_size).over(measure_window).alias("all_rows"),
    )

    cumulative_count = col("rows_below") + F.sum("count").over(
        Window.partitionBy("measure", "band").orderBy("value")
    )
    ranked = histogram.join(broadcast(bands), ["measure", "band"]).withColumn(
        "covered", cumulative_count
    )
    cut_points = (
        F.min(when(col("covered") * parts >= col("all_rows") * part, value))
        for part in range(1, parts)
    )
    return dict(ranked.groupBy("measure").agg(array(*cut_points)).collect())
