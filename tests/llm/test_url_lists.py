"""Tests for flagging captures against point-in-time URL lists. All sites and entries are synthetic."""

import random
from datetime import datetime, timedelta, timezone

from shoptally.llm.url_lists import ACTIONS, flag_blocked_captures
from tests.llm.support import create_dataframe, to_multiset

ENTRIES_SCHEMA = "pattern string, category string, action string, listed_at timestamp"
CAPTURES_SCHEMA = "url string, fetched_at timestamp, address string"


def day(offset):
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=offset)


def test_captures_match_expected_list_entries(spark):
    entries = [
        ("Bad.example", "spam", "block", day(10)),
        ("bad.example", "spam", "block", day(10)),
        ("bad.example", "spam", "remove", day(20)),
        ("bad.example", "malware", "remove", day(12)),
        ("docs.bad.example", None, "allow", day(0)),
        ("https://fine.example/ads/", "spam", "BLOCK", day(0)),
        ("tied.example", "spam", "remove", day(5)),
        ("tied.example", "spam", "block", day(5)),
        ("3.4", "spam", "block", day(0)),
        (None, "spam", "block", day(0)),
        ("fine.example", "spam", "block", None),
        ("fine.example", "spam", None, day(0)),
    ]
    cases = [
        ("http://bad.example/", day(9), None),
        ("http://bad.example/", day(10), "block bad.example"),
        ("http://bad.example/", day(10), "block bad.example"),
        ("HTTPS://me@WWW.Bad.Example.:8080/x?y#z", day(19), "block bad.example"),
        (
            "http://" + "a." * 5000 + "bad.example" + "/b" * 5000,
            day(15),
            "block bad.example",
        ),
        ("http://bad.example/", day(20), None),
        ("http://notbad.example/?u=bad.example", day(15), None),
        ("http://bad.example@fine.example/", day(15), None),
        ("http://docs.bad.example/", day(15), "allow docs.bad.example"),
        ("fine.example//ads/1.html", day(900), "block fine.example/ads"),
        ("http://fine.example/adsense", day(1), None),
        ("http://tied.example", day(5), "block tied.example"),
        ("http://1.2.3.4/", day(1), None),
        ("http://bad.example/", None, None),
        (None, day(15), None),
        ("", day(15), None),
    ]
    rows = flag_blocked_captures(
        create_dataframe(spark, cases, CAPTURES_SCHEMA),
        create_dataframe(spark, entries, ENTRIES_SCHEMA),
    ).collect()
    assert len(rows) == len(cases)
    for row in rows:
        assert (
            row.list_entry and f"{row.list_entry.action} {row.list_entry.pattern}"
        ) == row.address
        assert row.blocked == (row.address or "").startswith("block")


def test_skewed_site_with_long_history_matches_log_replay(spark, nothing_is_small):
    rng = random.Random(0)
    sites = ["busy.example"] * 5 + ["a.example", "b.example"]
    entries = [
        (rng.choice(sites), "spam", rng.choice(ACTIONS), day(rng.randrange(300)))
        for _ in range(200)
    ]
    visits = [
        (rng.choice(sites), day(rng.randrange(300)), str(index))
        for index in range(2000)
    ]

    def is_blocked(site, fetched_at):
        history = [
            (listed_at, ACTIONS.index(action))
            for pattern, _, action, listed_at in entries
            if pattern == site and listed_at <= fetched_at
        ]
        return bool(history) and ACTIONS[max(history)[1]] == "block"

    captures_df = create_dataframe(
        spark,
        [
            (f"http://{site}/{visit_id}", fetched_at, visit_id)
            for site, fetched_at, visit_id in visits
        ],
        CAPTURES_SCHEMA,
    )
    flagged_df = flag_blocked_captures(
        captures_df, create_dataframe(spark, entries, ENTRIES_SCHEMA)
    )
    expected = [
        (visit_id, is_blocked(site, fetched_at))
        for site, fetched_at, visit_id in visits
    ]
    assert to_multiset(flagged_df.select("address", "blocked")) == to_multiset(expected)


def test_empty_inputs(spark):
    captures_df = create_dataframe(
        spark, [("http://a.example", day(0), "")], CAPTURES_SCHEMA
    )
    empty_entries_df = create_dataframe(spark, [], ENTRIES_SCHEMA)
    assert to_multiset(
        flag_blocked_captures(captures_df, empty_entries_df).select("blocked")
    ) == {(False,): 1}
    assert flag_blocked_captures(captures_df.limit(0), empty_entries_df).isEmpty()
