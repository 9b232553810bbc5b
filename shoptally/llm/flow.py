"""Minimum-cost flow from suppliers to consumers, by successive shortest paths."""

from __future__ import annotations

import numpy as np


def min_cost_flow(
    supplies: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost integer flow matrix ``[supplier, consumer]`` that ships all supply within capacity.

    Costs are non-negative integers per unit.
    """
    if supplies.sum() > capacities.sum():
        raise ValueError(
            f"Capacities of {capacities.sum()} in all can't take {supplies.sum()}."
        )
    remaining_supply = supplies.astype(np.int64)
    remaining_capacity = capacities.astype(np.int64)
    flow = np.zeros(costs.shape, np.int64)
    # Zero-cost edges are already shortest paths, so fill them without searching.
    for supplier, consumer in np.argwhere(costs == 0):
        flow[supplier, consumer] = amount = min(
            remaining_supply[supplier], remaining_capacity[consumer]
        )
        remaining_supply[supplier] -= amount
        remaining_capacity[consumer] -= amount
    while remaining_supply.any():
        suppliers, consumers = _find_shortest_path(
            remaining_supply > 0, remaining_capacity > 0, costs, flow
        )
        reverse_edges = suppliers[1:], consumers[:-1]
        amount = min(
            remaining_supply[suppliers[0]],
            remaining_capacity[consumers[-1]],
            *flow[reverse_edges],
        )
        flow[suppliers, consumers] += amount
        flow[reverse_edges] -= amount
        remaining_supply[suppliers[0]] -= amount
        remaining_capacity[consumers[-1]] -= amount
    return flow


def _find_shortest_path(
    has_supply: np.ndarray,
    has_capacity: np.ndarray,
    costs: np.ndarray,
    flow: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the shortest augmenting path in the residual network with Bellman-Ford.

    A reverse edge from a consumer to a supplier cancels existing flow, so its cost is negated.
    """
    supplier_dist = np.where(has_supply, 0.0, np.inf)
    consumer_dist = np.full(len(has_capacity), np.inf)
    supplier_pred = np.full(len(has_supply), -1)
    consumer_pred = np.full(len(has_capacity), -1)
    reverse_costs = np.where(flow > 0, -costs, np.inf).T
    while _relax_edges(supplier_dist, costs, consumer_dist, consumer_pred):
        if not _relax_edges(consumer_dist, reverse_costs, supplier_dist, supplier_pred):
            break
    path = []
    consumer = np.where(has_capacity, consumer_dist, np.inf).argmin()
    while consumer >= 0:
        path.append((consumer_pred[consumer], consumer))
        consumer = supplier_pred[consumer_pred[consumer]]
    suppliers, consumers = np.array(path[::-1]).T
    return suppliers, consumers


def _relax_edges(
    source_dist: np.ndarray,
    costs: np.ndarray,
    target_dist: np.ndarray,
    predecessors: np.ndarray,
) -> bool:
    """Update target distances and predecessors in place, and return whether any distance decreased."""
    candidate_dist = source_dist[:, None] + costs
    min_dist = candidate_dist.min(axis=0)
    improved = min_dist < target_dist
    target_dist[improved], predecessors[improved] = (
        min_dist[improved],
        candidate_dist.argmin(axis=0)[improved],
    )
    return bool(improved.any())
