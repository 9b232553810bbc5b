"""Compare reports that have no SQL definition with brute-force implementations on edge-case data."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoptally.analytics import queries
from shoptally.warehouse.models import Warehouse
from tests.odd_rows import odd_tables
from tests.support import collect_sorted_rows


def test_identity_stitching_matches_brute_force_connected_components(
    spark, odd_lake, nothing_is_small
):
    user_sessions = {
        (row["user_id"], row["session_id"])
        for row in odd_tables()["raw_events"]
        if row["user_id"]
    }
    components = {user: {user} for user, _ in user_sessions}
    for session in {session for _, session in user_sessions if session}:
        merged = set().union(
            *(
                components[user]
                for user, other_session in user_sessions
                if other_session == session
            )
        )
        components.update(dict.fromkeys(merged, merged))
    session_counts = Counter(user for user, session in user_sessions if session)
    expected = [
        (user, min(component), len(component), session_counts[user])
        for user, component in sorted(components.items())
    ]
    assert collect_sorted_rows(queries.identity_stitching(spark, odd_lake)) == expected


def test_page_purchase_probability_matches_markov_chain_solution(
    spark, odd_lake, nothing_is_small
):
    sessions = defaultdict(list)
    for row in odd_tables()["raw_events"]:
        if row["session_id"] is not None and row["event_time"]:
            if row["event_type"] == "purchase":
                sessions[row["session_id"]].append(
                    (row["event_time"], row["ingest_id"], True)
                )
            elif row["page_url"] is not None:
                page = re.split("[?#]", row["page_url"])[0]
                sessions[row["session_id"]].append(
                    (row["event_time"], row["ingest_id"], page)
                )
    # The absorbing states are True (purchase) and False (end of session).
    paths = [
        [state for *_, state in sorted(events)] + [False]
        for events in sessions.values()
    ]
    transition_counts = Counter(
        transition
        for path in paths
        for transition in zip(path, path[1:])
        if transition[0] is not True
    )
    visit_counts = Counter(page for page, _ in transition_counts.elements())
    pages = sorted(visit_counts)
    matrix = [
        [
            visit_counts[page] * (page == next_page)
            - transition_counts[page, next_page]
            for next_page in pages
        ]
        for page in pages
    ]
    probabilities = np.linalg.solve(
        matrix, [transition_counts[page, True] for page in pages]
    )

    assert collect_sorted_rows(queries.page_purchase_probability(spark, odd_lake)) == [
        (
            page,
            visit_counts[page],
            transition_counts[page, True],
            pytest.approx(probability, rel=1e-4),
        )
        for page, probability in zip(pages, probabilities)
    ]


def test_order_value_quantiles_are_within_rank_error_bounds(spark, odd_lake):
    order_totals = defaultdict(list)
    for row in Warehouse(spark, odd_lake).stg_orders.filter("is_completed").collect():
        order_totals[row.order_date.replace(day=1), row.payment_method].append(
            row.order_total
        )
    result = collect_sorted_rows(queries.approx_order_value_quantiles(spark, odd_lake))
    assert [row[:3] for row in result] == [
        (*group_key, len(values)) for group_key, values in sorted(order_totals.items())
    ]
    for month, payment_method, order_count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * order_count), 1)
            max_rank = math.ceil((quantile + 0.005) * order_count)
            assert (
                estimate
                in sorted(order_totals[month, payment_method])[min_rank - 1 : max_rank]
            )
