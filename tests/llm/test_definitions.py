"""Tests for the similarity joins against all-pairs SQL definitions run in DuckDB."""

import pyarrow.parquet as pq

from shoptally.definitions import build_sql_definition
from shoptally.llm.queries import near_duplicate_documents, near_duplicate_embeddings
from tests.llm.support import EMBEDDINGS_SCHEMA, write_table
from tests.support import assert_equals_sql


def test_near_duplicate_documents_matches_sql_definition(spark, data_root):
    lake_dir = str(data_root / "sf0.01")
    assert_equals_sql(
        near_duplicate_documents(spark, lake_dir),
        lake_dir,
        build_sql_definition("near_duplicate_documents"),
    )


def test_near_duplicate_embeddings_matches_sql_definition(spark, data_root, tmp_path):
    sample = pq.read_table(data_root / "sf0.01" / "embeddings.parquet").to_pylist()
    # Zero the leading coordinates to create synthetic near-duplicates on both sides of the similarity threshold.
    vectors = [
        ([0.0] * num_zeroed + row["embedding"][num_zeroed:], row["label"])
        for row in sample
        for num_zeroed in (0, 3, 6)
    ]
    lake_dir = write_table(
        tmp_path,
        "embeddings",
        [(vec_id, *row) for vec_id, row in enumerate(vectors)],
        EMBEDDINGS_SCHEMA,
    )
    result_df = near_duplicate_embeddings(spark, lake_dir)
    assert_equals_sql(
        result_df, lake_dir, build_sql_definition("near_duplicate_embeddings")
    )
    assert len(sample) < result_df.filter("kept").count() < len(vectors)
