"""Flag web captures using the blocklists and allowlists in effect at fetch time.

A list is a changelog of timestamped entries. Each entry is valid until the next one for the same pattern
and category, which defines its validity interval. For every pattern that matches a capture's URL, an
as-of join finds the interval containing the fetch time. A site listed for one month therefore loses
only that month's captures, and reprocessing an old crawl gives the same results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    element_at,
    isnotnull,
    least,
    lit,
    lower,
    max_by,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    unix_micros,
    when,
)

from shoptally.llm.frames import join_results, let
from shoptally.operators.frames import filter_not_null
from shoptally.operators.ordered import with_next
from shoptally.operators.skew import join_skewed
from shoptally.sources.scratch import materialize, workspace

# Valid actions in ascending priority, used to break ties between entries with the same timestamp.
ACTIONS = ("remove", "allow", "block")

# Matches an optional scheme and user, the host, an optional port, and the path.
_URL_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?(/[^?#\s]*)?"
_IP_ADDRESS_PATTERN = r"^(\[.*|[0-9.]+)$"
_OPEN_INTERVAL_END = 2**63 - 1


def build_validity_intervals(entries_df: DataFrame) -> DataFrame:
    """Convert entries (``pattern, category, action, listed_at``) to half-open ``valid_from, valid_to`` intervals.

    A pattern is a domain, including its subdomains, with an optional path prefix. ``valid_to`` is null for
    current entries. Entries without a host, a timestamp or a valid action are ignored, a null category
    becomes an empty string, and entries are deduplicated.
    """
    host, path = _parse_host_and_path(col("pattern"))
    priority = nullif(array_position(lit(list(ACTIONS)), lower("action")), lit(0))
    cleaned_df = entries_df.select(
        when(host != "", concat(host, path)).alias("pattern"),
        coalesce("category", lit("")).alias("category"),
        col("listed_at").cast("timestamp").alias("valid_from"),
        priority.cast("int").alias("strength"),
    )
    grouped_changes = filter_not_null(
        cleaned_df, "pattern", "valid_from", "strength"
    ).groupBy("pattern", "category", "valid_from")
    deduplicated_df = grouped_changes.agg(
        element_at(lit(list(ACTIONS)), F.max("strength")).alias("action")
    )
    intervals_df = with_next(
        deduplicated_df,
        ["pattern", "category"],
        ["valid_from"],
        "valid_from",
        "valid_to",
    )
    listed_df = intervals_df.filter(col("action") != "remove")
    return listed_df.select("pattern", "category", "action", "valid_from", "valid_to")


def flag_blocked_captures(captures_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the applied ``list_entry`` to captures with ``url`` and ``fetched_at``.

    Among the entries in effect, precedence goes to the most host labels, then the longest path, then allow
    over block. Matching ignores case, scheme, user, port, query and fragment, and IP addresses must match
    exactly. Captures with no matching entry, host or timestamp are not blocked. Every input row, including
    duplicates, is returned exactly once, and an empty list blocks nothing.
    """
    join_keys = {
        "address": col("url"),
        "instant": unix_micros(col("fetched_at").cast("timestamp")),
    }
    fetches_df = filter_not_null(
        captures_df.select(*(expr.alias(name) for name, expr in join_keys.items())),
        *join_keys,
    ).distinct()
    with workspace(captures_df.sparkSession, "url-lists") as checkpoint:
        intervals_df = checkpoint(build_validity_intervals(entries_df))
        active_matches_df = _join_as_of(
            checkpoint(_join_matching_patterns(fetches_df, intervals_df)), intervals_df
        )
        precedence = struct(
            "labels", "segments", col("list_entry.action") == "allow", "category"
        )
        best_matches_df = active_matches_df.groupBy(*join_keys).agg(
            max_by("list_entry", precedence).alias("list_entry")
        )
        best_matches_df = materialize(best_matches_df, "verdicts")
    return join_results(captures_df, best_matches_df, join_keys).withColumn(
        "blocked", col("list_entry.action").eqNullSafe("block")
    )


def _join_matching_patterns(
    fetches_df: DataFrame, intervals_df: DataFrame
) -> DataFrame:
    """Join each fetch to every pattern and category that matches its URL, regardless of validity interval."""
    pattern = col("pattern")
    depths = (
        size(split(substring_index(pattern, "/", 1), r"\.")),
        size(split(pattern, "/")) - 1,
    )
    # Nothing deeper than the deepest pattern can match, which bounds the number of lookup keys per URL.
    max_labels, max_segments = intervals_df.agg(
        *(coalesce(F.max(depth), lit(1)) for depth in depths)
    ).first()

    def build_domain_suffixes(labels: Column) -> Column:
        counts = sequence(lit(1), least(size(labels), lit(max_labels)))
        return transform(
            counts, lambda count: array_join(F.slice(labels, -count, count), ".")
        )

    def build_path_prefixes(segments: Column) -> Column:
        counts = sequence(lit(1), least(size(segments), lit(max_segments + 1)))
        return transform(
            counts, lambda count: array_join(F.slice(segments, 1, count), "/")
        )

    host, path = _parse_host_and_path(col("address"))
    suffixes = when(host.rlike(_IP_ADDRESS_PATTERN), array(host)).otherwise(
        let(split(host, r"\."), build_domain_suffixes)
    )
    lookups_df = (
        fetches_df.select("*", posexplode(suffixes).alias("labels", "domain"))
        .select(
            "*",
            posexplode(let(split(path, "/"), build_path_prefixes)).alias(
                "segments", "folder"
            ),
        )
        .select(
            "address",
            "instant",
            "labels",
            "segments",
            concat("domain", "folder").alias("pattern"),
        )
    )
    return join_skewed(
        lookups_df, intervals_df.select("pattern", "category").distinct(), ["pattern"]
    )


def _join_as_of(lookups_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Join each lookup to the interval for its pattern and category that contains its timestamp.

    Lookups and interval ends are unioned and sorted together, so the cost for a heavily crawled site with a
    long history scales with the sum of their row counts rather than the product.
    """
    interval_ends_df = intervals_df.select(
        "pattern",
        "category",
        coalesce(unix_micros("valid_to"), lit(_OPEN_INTERVAL_END)).alias("instant"),
        struct("*").alias("interval"),
    )
    timelines_df = lookups_df.unionByName(interval_ends_df, allowMissingColumns=True)
    # Interval ends have a null address and sort before lookups with the same timestamp, making valid_to exclusive.
    joined_df = with_next(
        timelines_df,
        ["pattern", "category"],
        ["instant", "address"],
        "interval",
        "list_entry",
    )
    return joined_df.filter(
        isnotnull("address") & (unix_micros("list_entry.valid_from") <= col("instant"))
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (regexp_extract(lower(url), _URL_PATTERN, group) for group in (1, 2))
    return btrim(host, lit(".")), regexp_replace(path, "/(?=/|$)", "")
