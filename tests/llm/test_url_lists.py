"""Tests for URL blocklists and allowlists. All URLs and list entries are synthetic."""

from __future__ import annotations

import random
import re
from datetime import UTC, datetime, timedelta

import pytest

from formline.llm import url_lists
from tests.helpers import assert_same_rows, evaluate, executed_plan, collect_rows
from tests.llm.corpora import table, with_clashing_columns


def day(offset):
    return (
        None
        if offset is None
        else datetime(1969, 12, 1, tzinfo=UTC) + timedelta(days=offset)
    )


def create_entries_df(spark, rows):
    timestamped_rows = [
        (pattern, action, day(offset), "a list") for pattern, action, offset in rows
    ]
    return table(
        spark,
        timestamped_rows,
        "pattern string, action string, listed_at timestamp, category string",
    )


def create_captures_df(spark, rows):
    timestamped_rows = [(i, url, day(offset)) for i, (url, offset) in enumerate(rows)]
    return table(spark, timestamped_rows, "id long, url string, fetched_at timestamp")


def brute_force_match(host, path, fetch_day, entries):
    """Return (pattern, blocked) for the most specific matching entry active as of the fetch."""
    latest_actions = {}
    for pattern, action, _ in sorted(
        (entry for entry in entries if entry[2] <= fetch_day),
        key=lambda e: (e[2], url_lists.ACTIONS.index(e[1])),
    ):
        latest_actions[pattern] = action
    matches = []
    for pattern, action in latest_actions.items():
        domain, slash, prefix = pattern.partition("/")
        if (
            action != "remove"
            and f".{host}".endswith(f".{domain}")
            and f"{path}/".startswith(f"{slash}{prefix}/")
        ):
            matches.append((len(domain), len(prefix), pattern, action == "block"))
    return max(matches)[2:] if matches else (None, False)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("period_days", [1, 30])
def test_point_in_time_join_matches_brute_force(spark, period_days):
    rng = random.Random(0)
    hosts = ["a.test", "w.a.test", "x.w.a.test", "aa.test", "b.test"]
    paths = [
        "",
        "/p",
        "/p/q",
        "/pp",
        "/p/q/r/s",
    ]
    entries = [
        (
            rng.choice([*hosts[:2], *hosts[3:]]) + rng.choice(paths[:3]),
            rng.choice(url_lists.ACTIONS),
            rng.randrange(120) / 2,
        )
        for _ in range(150)
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(-9, 300) / 4)
        for _ in range(1500)
    ]
    captures_df = create_captures_df(
        spark,
        [
            (f"https://{host}{path}?x=/p", fetch_day)
            for host, path, fetch_day in captures
        ],
    )
    result_df = url_lists.apply_url_lists(
        captures_df, create_entries_df(spark, entries), period_days=period_days
    )
    expected = [
        (i, *brute_force_match(*capture, entries)) for i, capture in enumerate(captures)
    ]
    assert_same_rows(result_df.select("id", "list_entry.pattern", "blocked"), expected)
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", executed_plan(result_df)
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("HTTP://A.test./", "block", 0),
        ("a.test", "remove", 2),
        ("a.test", "Block", 40),
        ("a.test", "allow", 40),
        ("a.test//p/", "allow", 1),
        ("a.test/p", "block", 100),
        ("b.test", "remove", 5),
        (None, "block", 0),
        ("", "block", 0),
        ("c.test", None, 0),
        ("c.test", "watch", 0),
        ("c.test", "block", None),
    ]
    intervals_df = url_lists.build_validity_intervals(
        create_entries_df(spark, entries)
    ).drop("category")
    assert sorted(collect_rows(intervals_df), key=lambda row: (row[0], row[2])) == [
        ("a.test", "block", day(0), day(2)),
        ("a.test", "block", day(40), None),
        ("a.test/p", "allow", day(1), day(100)),
        ("a.test/p", "block", day(100), None),
    ]


def test_extract_host_matches_browser_parsing(spark):
    expected_hosts = {
        " HTTPS://good.test@Bad.Test.:8080/a@b": "bad.test",
        "https://bad.test\\@good.test": "bad.test",
        "//bad.test?next=a@good.test": "bad.test",
        "bad.test:80/path": "bad.test",
        "http://[::1]:80/": "[::1]",
        "file:///notes.txt": None,
        "": None,
        None: None,
    }
    assert evaluate(
        spark, url_lists.extract_host("cell"), list(expected_hosts)
    ) == list(expected_hosts.values())


def test_preserves_rows_and_columns_for_edge_case_captures(spark):
    captures = [
        ("http://a.test" + "/deep" * 50_000, 1),
        ("http://10.0.3.4/", 1),
        ("http://9.0.3.4/", 1),
    ]
    captures += [("http://a.test", None), (None, 1), ("", 1), ("%%%", 1)]
    captures_df = with_clashing_columns(
        create_captures_df(spark, captures),
        "pattern",
        "at",
        "visit",
        "action",
        "blocked",
    )
    entries_df = create_entries_df(
        spark, [("a.test", "block", 0), ("10.0.3.4", "block", 0), ("0.3.4", "block", 0)]
    )
    result_df = url_lists.apply_url_lists(
        captures_df.union(captures_df),
        with_clashing_columns(entries_df, "url", "first"),
    )
    assert result_df.columns == [*captures_df.columns, "list_entry"]
    assert_same_rows(
        result_df.select("id", "blocked", "pattern"),
        [(i, i < 2, "own") for i in range(7)] * 2,
    )


def test_empty_tables(spark):
    result_df = url_lists.apply_url_lists(
        create_captures_df(spark, [("http://a.test", 1)]), create_entries_df(spark, [])
    )
    assert collect_rows(result_df.select("list_entry", "blocked")) == [(None, False)]
    assert url_lists.apply_url_lists(
        create_captures_df(spark, []),
        create_entries_df(spark, [("a.test", "block", 0)]),
    ).isEmpty()
