"""Tests for connected components by local contraction, against a reference that merges sets edge by edge."""

import random

import pytest

from shoptally.llm import contraction
from shoptally.sources.scratch import workspace
from tests.llm.support import create_dataframe, to_multiset


def compute_expected_component_labels(edges):
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]


@pytest.mark.parametrize("links_at_once", [25, contraction.LINKS_AT_ONCE])
def test_labels_path_star_and_random_graph_components_with_min_node(
    spark, monkeypatch, nothing_is_small, links_at_once
):
    monkeypatch.setattr(contraction, "LINKS_AT_ONCE", links_at_once)
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(600)] + [
        (1500, leaf) for leaf in range(1000, 1400)
    ]
    edges += [
        (rng.randrange(2000, 2500), rng.randrange(2000, 2500)) for _ in range(400)
    ]
    edges += [(3000, 3000), (-(2**63), 2**63 - 1), *[(3001, 3002)] * 60]
    rng.shuffle(edges)
    with workspace(spark, "test") as store:
        actual = to_multiset(
            contraction.find_connected_components(
                create_dataframe(spark, edges, "a long, b long").repartition(5), store
            )
        )
    assert actual == to_multiset(compute_expected_component_labels(edges))


def test_empty_edge_list_returns_no_rows(spark):
    with workspace(spark, "test") as store:
        assert contraction.find_connected_components(
            create_dataframe(spark, [], "a long, b long"), store
        ).isEmpty()
