"""Frequent courses of play equal those found by listing every subsequence."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from playtrace.operators.patterns import frequent_patterns


def plain(rows: list[list[str]], percent: int) -> dict[str, int]:
    found = Counter()
    for codes in rows:
        found.update({">".join(c) for n in range(1, len(codes) + 1) for c in combinations(codes, n)})
    return {p: n for p, n in found.items() if 100 * n >= percent * len(rows)}


def test_equals_listing_all_subsequences(spark):
    random.seed(3)
    # Made-up courses over four codes; repeated and one-event rows are among them, and one frequent pattern has nine codes.
    rows = [[random.choice("abcd") for _ in range(random.randint(1, 8))] for _ in range(36)] + [list("abcabcabd")] * 4
    frame = spark.createDataFrame([(r,) for r in rows], "codes array<string>")
    got = {r.pattern: r for r in frequent_patterns(frame).collect()}
    assert {p: r.segments for p, r in got.items()} == plain(rows, 10)
    assert max(r.length for r in got.values()) == 9
    assert all(r.support == r.segments / 40 and r.length == len(p.split(">")) for p, r in got.items())


def test_no_rows_give_no_patterns(spark):
    assert frequent_patterns(spark.createDataFrame([], "codes array<string>")).count() == 0
