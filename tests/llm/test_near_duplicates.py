"""Tests for near-duplicate document detection against brute-force pairwise comparison."""

import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoptally.llm import contraction
from shoptally.llm.batches import column
from shoptally.llm.linking import link_within_groups
from shoptally.llm.near_duplicates import drop_near_duplicates
from shoptally.llm.queries import near_duplicate_documents
from shoptally.llm.sketches import SimilarityConfig, count_shared_in_union
from shoptally.sources.scratch import workspace
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    find_connected_components,
    replace_random_words,
    create_dataframe,
    least_id,
    generate_text,
    to_multiset,
    write_table,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_word_bigrams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))
    return set(zip(words, words[1:])) if len(words) > 1 else set(words)


def make_numbered_words(prefix, first, last):
    return " ".join(f"{prefix}{number}" for number in range(first, last + 1))


def test_near_duplicate_documents_matches_brute_force_on_edge_cases(
    spark, tmp_path, data_root
):
    texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    texts += [
        replace_random_words(generate_text(0, 100), seed, 1 + seed % 6)
        for seed in range(300)
    ] + [generate_text(1, 30)] * 40
    texts += [
        make_numbered_words("chain", 8 * step, 8 * step + 100) for step in range(6)
    ]
    texts += [
        make_numbered_words("edge", 0, 500),
        make_numbered_words("edge", 0, 400),
        make_numbered_words("miss", 0, 500),
        make_numbered_words("miss", 0, 399),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "One",
        "one\x0b",
        "É",
        "é",
        "a b",
        "a b",
        "a b a b a",
        "b a b",
    ]
    texts += [
        generate_text(2, 30_000),
        replace_random_words(generate_text(2, 30_000), 0, 500),
    ]
    docs = [
        *enumerate(texts),
        (5, texts[5]),
        (6, "another text"),
        (None, texts[7]),
        (None, "no id at all"),
    ]

    shingle_sets = [get_word_bigrams(text) for _, text in docs]
    sizes = list(map(len, shingle_sets))
    components = find_connected_components(
        len(docs),
        lambda a, b: sizes[a]
        and 9 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * (sizes[a] + sizes[b]),
    )
    component_ids = [least_id(docs, component) for component in components]
    expected = [
        (doc[0], len(shingles), component_id, doc[0] == component_id)
        for doc, shingles, component_id in zip(docs, shingle_sets, component_ids)
    ]
    lake_dir = write_table(tmp_path, "documents", docs, DOCUMENTS_SCHEMA)
    assert to_multiset(near_duplicate_documents(spark, lake_dir)) == to_multiset(
        expected
    )


def test_keeps_one_row_per_duplicate_group(spark, nothing_is_small):
    text = generate_text(0, 300)
    other_text = generate_text(1, 300)
    expected_docs = [
        (1, replace_random_words(text, 0, 2)),
        (4, other_text),
        (7, replace_random_words(text, 1, 40)),
    ]
    expected_docs += [(None, "no id"), (5, None), (5, None), (6, "")]
    duplicate_docs = [
        (2, text),
        (3, text.replace(" ", "\n")),
        (None, text),
        (4, other_text),
        (None, "no id"),
    ]
    docs_df = create_dataframe(
        spark,
        [(*doc, "a", "b") for doc in expected_docs + duplicate_docs],
        f"{DOCUMENTS_SCHEMA}, rows string, kept string",
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns and to_multiset(
        result_df
    ) == to_multiset((*doc, "a", "b") for doc in expected_docs)


@pytest.mark.parametrize("links_at_once", [16, contraction.LINKS_AT_ONCE])
def test_finds_all_edges_in_large_sparse_group(spark, monkeypatch, links_at_once):
    monkeypatch.setattr(contraction, "LINKS_AT_ONCE", links_at_once)
    members_df = create_dataframe(
        spark, [(0, node, 90) for node in range(90)], "group long, node long, size long"
    )

    def build_adjacency_predicate(rows):
        nodes = column(rows, "node")
        return lambda left, right: (abs(nodes[left] - nodes[right]) == 1) & (
            nodes[left] // 10 == nodes[right] // 10
        )

    with workspace(spark, "test") as store:
        actual = to_multiset(
            link_within_groups(members_df, build_adjacency_predicate, 8, store)
        )
    assert actual == to_multiset(
        (node, node // 10 * 10) for node in range(90) if node % 10
    )


def test_pairs_at_jaccard_threshold_pass_sketch_filter():
    config = SimilarityConfig(shingle_words=1)
    texts = [
        [make_numbered_words(f"w{pair}-", first, first + 449) for pair in range(300)]
        for first in (0, 50)
    ]
    sketches = [config.sketch(pa.array(side_texts)) for side_texts in texts]
    shared_counts = count_shared_in_union(
        *(np.array(sketch.field("values").to_pylist()) for sketch in sketches)
    )
    assert abs(shared_counts.mean() / config.sketch_size - 0.8) < 0.01
    assert (shared_counts >= sketches[0].field("needed").to_numpy()).all()
