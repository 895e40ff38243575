"""Captures are evaluated against the URL rules in effect at fetch time. All URLs are fake."""

import re
from datetime import datetime, timedelta
from random import Random

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows
from tillstone.llm.url_lists import ACTIONS, apply_url_rules

CAPTURE_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz, pattern string"
ENTRY_SCHEMA = "pattern string, action string, listed_at timestamp_ntz, expires_at timestamp_ntz, category string"


def day_to_timestamp(day: int | None) -> datetime | None:
    return None if day is None else datetime(2025, 3, 1) + timedelta(days=day)


def evaluate_captures(spark, captures, entries):
    capture_rows = [
        (page_id, url, day_to_timestamp(day), "clash") for page_id, url, day in captures
    ]
    entry_rows = [
        (pattern, action, day_to_timestamp(start), day_to_timestamp(end), "spam")
        for pattern, action, start, end in entries
    ]
    return apply_url_rules(
        with_conflicting_columns(spark.createDataFrame(capture_rows, CAPTURE_SCHEMA)),
        with_conflicting_columns(spark.createDataFrame(entry_rows, ENTRY_SCHEMA)),
    )


def test_url_rule_examples_and_query_plan(spark, capsys):
    entries = [
        *[("Bad.example", "block", 10, None)] * 2,
        ("bad.example", "remove", 20, None),
        ("*.bad.example.", "block", 30, 40),
        ("https://bad.example/Good/", "allow", 12, None),
        ("tie.example", "allow", 1, None),
        ("tie.example", "block", 1, 5),
        ("[::1]", "block", 1, None),
        ("never.example", "block", 5, 5),
        ("never.example", "shrug", 6, None),
        ("never.example", None, 6, None),
        ("never.example", "block", None, None),
        (None, "block", 1, None),
        ("/path", "block", 1, None),
    ]
    cases = {
        ("http://bad.example/", 9): (False, None),
        ("http://bad.example/", 10): (True, "bad.example"),
        ("http://bad.example/", 20): (False, None),
        ("http://bad.example/", 39): (True, "bad.example"),
        ("http://bad.example/", 40): (False, None),
        ("HTTPS://user:word@a.b.BAD.example.:8080?x#y", 11): (True, "bad.example"),
        ("http://notbad.example/bad.example?bad.example", 11): (False, None),
        ("http://bad.example@fine.example/", 11): (False, None),
        ("http://m.bad.example/Good/page", 11): (True, "bad.example"),
        ("http://m.bad.example//Good?page", 12): (False, "bad.example/Good"),
        ("http://bad.example/Goods", 12): (True, "bad.example"),
        ("http://bad.example/good", 12): (True, "bad.example"),
        ("http://" + "a." * 20_000 + "bad.example" + "/b" * 20_000, 12): (
            True,
            "bad.example",
        ),
        ("tie.example", 2): (True, "tie.example"),
        ("http://[::1]:80/", 2): (True, "[::1]"),
        ("http://never.example/path", 7): (False, None),
        ("http://bad.example/", None): (False, None),
        (None, 11): (False, None),
        ("", 11): (False, None),
    }
    result_df = evaluate_captures(
        spark, [(None, url, day) for url, day in cases] * 2, entries
    )
    expected = [
        (url, day_to_timestamp(day), *outcome) for (url, day), outcome in cases.items()
    ]
    assert_same_rows(
        result_df.select("url", "fetched_at", "blocked", "pattern"), expected
    )
    result_df.explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)


@pytest.mark.usefixtures("tiny_groups_are_hot")
def test_skewed_host_with_long_rule_history_matches_reference(spark):
    rng = Random(6)
    patterns = ["example", "hot.example", "hot.example/a", "m.hot.example"]
    entries = [
        (
            rng.choice(patterns),
            rng.choice(ACTIONS),
            start,
            rng.choice([None, start + rng.randrange(9)]),
        )
        for start in rng.sample(range(600), 250)
    ]
    patterns_by_url = {
        "//hot.example/a/b": patterns[:3],
        "//m.hot.example/a": patterns,
        "//cold.example/a": patterns[:1],
    }
    captures = [
        (n, rng.choice(list(patterns_by_url)), rng.choice([77, rng.randrange(620)]))
        for n in range(900)
    ]

    def evaluate_as_of(url: str, day: int) -> tuple:
        latest = {
            entry[0]: entry
            for entry in sorted(entries, key=lambda entry: entry[2])
            if entry[2] <= day
        }
        matching = (
            latest[pattern]
            for pattern in reversed(patterns_by_url[url])
            if pattern in latest
        )
        active = (
            entry
            for entry in matching
            if entry[1] != "remove" and (entry[3] is None or day < entry[3])
        )
        pattern, action, start, _ = next(active, [None] * 4)
        return action == "block", pattern, day_to_timestamp(start)

    result_df = evaluate_captures(spark, captures, entries).select(
        "page_id", "blocked", "pattern", "valid_from"
    )
    assert_same_rows(
        result_df,
        [(page_id, *evaluate_as_of(url, day)) for page_id, url, day in captures],
    )


def test_empty_inputs(spark):
    assert_same_rows(
        evaluate_captures(spark, [(1, "a.example", 1)], []).select(
            "page_id", "blocked"
        ),
        [(1, False)],
    )
    assert evaluate_captures(spark, [], [("a.example", "block", 1, None)]).isEmpty()
