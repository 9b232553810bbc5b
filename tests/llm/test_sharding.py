"""Tests for minimum-cost flow and resharding of stored files."""

import zlib
from itertools import product

import numpy as np
import pytest

from shoptally.llm import sharding
from shoptally.llm.flow import min_cost_flow
from shoptally.llm.queries import document_shards
from shoptally.llm.sharding import ShardSet, reshard
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text, to_multiset, write_table


def assert_contiguous_slots(rows):
    for shard in {row.shard for row in rows}:
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_min_cost_flow_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(60):
        supplies, capacities, costs = (
            rng.integers(0, 3, 3),
            rng.integers(2, 4, 3),
            rng.integers(0, 6, (3, 3)),
        )
        flow, unit_sources = min_cost_flow(supplies, capacities, costs), np.repeat(
            range(3), supplies
        )
        assignments = (
            np.array(assignment, int)
            for assignment in product(range(3), repeat=len(unit_sources))
        )
        min_cost = min(
            costs[unit_sources, targets].sum()
            for targets in assignments
            if (np.bincount(targets, minlength=3) <= capacities).all()
        )
        assert (
            (flow.sum(axis=1) == supplies).all()
            and (flow.sum(axis=0) <= capacities).all()
            and flow.min() >= 0
        )
        assert (flow * costs).sum() == min_cost


def test_min_cost_flow_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="can't take"):
        min_cost_flow(np.array([3]), np.array([2]), np.array([[0]]))


def test_reshard_moves_only_excess_rows_and_rewrites_only_affected_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 16)
    table_dir = tmp_path / "old table"
    schema = f"{DOCUMENTS_SCHEMA}, shard string, place string, _metadata string"
    for name, ids in {"a": range(30), "b": range(30, 50), "c": range(50, 120)}.items():
        write_table(
            table_dir,
            name,
            [(doc_id, "x" * 10, "clash", "clash", "clash") for doc_id in ids],
            schema,
        )
    old_shards = ShardSet.of_table(spark, str(table_dir), "length(text)", 2)
    new_shards = reshard(
        old_shards, old_shards.equal_capacities(3), str(tmp_path / "new")
    )
    assert (old_shards.sizes(), new_shards.sizes()) == ([1000, 200], [400, 400, 400])
    assert {
        block.file[-9:] for block in new_shards.blocks if "/new/" not in block.file
    } == {"a.parquet", "b.parquet"}

    old_shard_by_doc_id = {row.doc_id: row.shard for row in old_shards.read().collect()}
    rows = ShardSet.load(spark, str(tmp_path / "new")).read().collect()
    assert sorted(row.doc_id for row in rows) == list(range(120))
    assert sum(row.shard != old_shard_by_doc_id[row.doc_id] for row in rows) == 60
    assert {(row.place, row["_metadata"]) for row in rows} == {("clash", "clash")}
    assert_contiguous_slots(rows)

    assert (
        reshard(new_shards, [500, 500, 500], str(tmp_path / "roomy")).blocks
        == new_shards.blocks
    )
    assert reshard(new_shards, [900, 300], str(tmp_path / "fewer")).sizes() == [
        900,
        300,
    ]
    with pytest.raises(FileExistsError):
        reshard(old_shards, [1200], str(tmp_path / "new"))


def test_shards_are_balanced_with_edge_case_documents(spark, tmp_path):
    docs = [(doc_id, generate_text(doc_id, 5 + doc_id % 30)) for doc_id in range(600)]
    docs += [docs[0], docs[0], (1, "same id"), (None, "no id"), (700, None), (701, "")]
    rows = document_shards(
        spark, write_table(tmp_path, "documents", docs, DOCUMENTS_SCHEMA)
    ).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded]
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(16)
    ]
    assert max(abs(size - sum(shard_sizes) / 16) for size in shard_sizes) <= max(
        row.size for row in rows
    )
    assert_contiguous_slots(rows)


@pytest.mark.parametrize("docs", [[], [(1, "x" * 500_000), (2, "y")]])
def test_handles_empty_input_and_oversized_documents(spark, tmp_path, docs):
    shards_df = document_shards(
        spark, write_table(tmp_path, "documents", docs, DOCUMENTS_SCHEMA)
    )
    assert to_multiset(shards_df.select("doc_id", "size")) == to_multiset(
        (doc_id, len(text) + 1) for doc_id, text in docs
    )
