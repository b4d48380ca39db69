"""Team intervals and segments on a hand-written timeline, in both semantics.

Players, instances and times are made up for the test. Times are seconds after
2016-03-01 10:00:00 UTC.
"""

from __future__ import annotations

import pytest

from playtrace.profile import DEFAULT, LITERAL_PROFILE

from .helpers import chain_from_lines

T0_MS = 1456826400000
LOOKUP = [("5300055", 2), ("5300060", 0), ("5300125", 0), ("5300300", 0), ("5300400", 0), ("5300400", 1)]

TIMELINES = {
    "1000001": "0:first(S1) 1:action 2:up(2) 3:enter(M1) 4:action 5:leave(M1) 6:action 7:up(3) "
               "8:enter(M2) 9:action 10:leave(M2) 11:up(4) 12:action",
    "1000002": "1:leave(M1) 3:enter(M1) 5:leave(M1) 8:enter(M2) 10:leave(M2)",
    "1000003": "3:enter(M1) 5:leave(M1)",
    "1000004": "0:up(7) 1:action",
}


def render(role: str, second: int, event: str) -> str:
    ts = f"2016-03-01 10:00:{second:02d}"
    kind, _, arg = event.partition("(")
    arg = arg.rstrip(")")
    if kind in ("first", "enter"):
        flag, grade = ("1", "1") if kind == "first" else ("0", "5")
        return f"{ts}|INFO|PLAYER|[5300055]{flag}@s,,{grade},,{role},,a,,b,,3,4,,{arg}"
    if kind == "leave":
        return f"{ts}|INFO|PLAYER|[5300060]{role},,{arg}"
    if kind == "up":
        return f"{ts}|INFO|PLAYER|[5300125]{role},,{arg}"
    return f"{ts}|INFO|PLAYER|[5300300]{role},,x"


def log_lines():
    out = []
    for role, spec in TIMELINES.items():
        for item in spec.split():
            second, event = item.split(":")
            out.append(render(role, int(second), event))
    return out


def seconds(ms: int) -> int:
    return (ms - T0_MS) // 1000


EXPECTED = {
    "intended": {
        "intervals": {("1000001", 3, 5), ("1000001", 8, 10), ("1000002", 3, 5), ("1000002", 8, 10), ("1000003", 3, 5)},
        "grade": {("1000001", "1", (0, 1)), ("1000001", "2", (2, 6)), ("1000001", "3", (7,))},
        "team": {("1000001", "M1", (3, 4, 5)), ("1000002", "M1", (3, 5))},
        "personal_actors": 3,
        "team_actors": 3,
    },
    "literal": {
        "intervals": {("1000001", 3, 10), ("1000002", 3, 1), ("1000002", 8, 5)},
        "grade": {("1000001", "1", (0, 1)), ("1000001", "2", (2,))},
        "team": {("1000001", "M1", (3, 4, 5, 6, 7))},
        "personal_actors": 4,
        "team_actors": 3,
    },
}


def packed(segments):
    out = set()
    for r in segments.collect():
        out.add((r.role, r.mark, tuple(seconds(int(s.split("@")[0])) for s in r.seqs)))
    return out


@pytest.fixture(scope="module", params=["intended", "literal"])
def case(request, spark):
    profile = DEFAULT if request.param == "intended" else LITERAL_PROFILE
    chain = chain_from_lines(spark, log_lines(), LOOKUP, profile)
    return chain, EXPECTED[request.param]


def test_valid_records_and_actors(case):
    chain, _ = case
    assert chain.events.count() == 22
    assert chain.events.select("role").distinct().count() == 4


def test_team_instances(case):
    chain, _ = case
    assert {(r.instance_id, r.entries) for r in chain.team_instances.collect()} == {("M1", 3), ("M2", 2)}


def test_intervals(case):
    chain, expected = case
    got = {(r.role, seconds(r.start_ms), seconds(r.end_ms)) for r in chain.intervals.collect()}
    assert got == expected["intervals"]


def test_grade_segments(case):
    chain, expected = case
    assert packed(chain.grade_segments) == expected["grade"]


def test_team_segments(case):
    chain, expected = case
    assert packed(chain.team_segments) == expected["team"]


def test_stage_counts(case):
    chain, expected = case
    counts = {r.stage: r.n for r in chain.stage_counts().collect()}
    assert counts["personal_actors"] == expected["personal_actors"]
    assert counts["team_actors"] == expected["team_actors"]
    assert counts["grade_segments"] == len(expected["grade"])
    assert counts["team_segments"] == len(expected["team"])


def test_stored_row(spark):
    chain = chain_from_lines(spark, log_lines(), LOOKUP, DEFAULT)
    row = chain.grade_segments.filter("mark = '3'").collect()[0]
    assert (row.role, row.mark, list(row.seqs)) == ("1000001", "3", ["1456826407000@5300125@1000001,,3"])
