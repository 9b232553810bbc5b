"""Synthetic corpus helpers and brute-force reference implementations of the operators."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations, groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"

_SYLLABLES = "ba de fi go ku la me ni ö pu ra sé ti vo wu za".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema string."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def write_table(
    lake_dir: Path, table_name: str, rows: Iterable[tuple], schema: str
) -> str:
    """Write the rows as a Parquet table in ``lake_dir`` and return the directory path."""
    lake_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), lake_dir / f"{table_name}.parquet")
    return str(lake_dir)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def find_connected_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[set[int]]:
    """Return the connected component of each node, using brute-force pairwise comparison."""
    components = [{node} for node in range(num_nodes)]
    for left, right in combinations(range(num_nodes), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return components


def least_id(rows: Sequence[tuple], indices: Iterable[int]) -> int | None:
    """Return the minimum non-null ID (first column) of the rows at ``indices``, or None if there is none."""
    return min(
        (rows[index][0] for index in indices if rows[index][0] is not None),
        default=None,
    )


def find_duplicate_spans(
    texts: Sequence[str | None], length: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by repeated ``length``-byte windows, by counting all windows."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    spans_per_text = []
    for data in encoded:
        covered = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if window_counts[data[start : start + length]] > 1:
                covered[start : start + length] = b"\x01" * length
        runs = (
            list(run)
            for is_covered, run in groupby(range(len(data)), covered.__getitem__)
            if is_covered
        )
        spans_per_text.append([(run[0], run[-1] + 1) for run in runs])
    return spans_per_text


def _to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
