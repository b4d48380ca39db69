"""Parsing and attribution rules on hand-written log lines, in both semantics.

The log lines and player ids here are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playtrace.profile import DEFAULT, LITERAL_PROFILE

from .helpers import chain_from_lines

T = "2016-03-01 10:00:00"
LOOKUP = [("5300055", 2), ("5300060", 0), ("5300125", 0), ("5300300", 0), ("5300400", 0), ("5300400", 1)]

# line ; literal result ; intended result. A result lists each record: an actor
# id, or "E" and the record's error codes in dump order (actor, timestamp, code, payload).
CASES = """
T|INFO|PLAYER|[5300125]1000001,,2 ; 1000001 ; 1000001
T|INFO|PLAYER|[5300400]1000001,,1000002 ; 1000001 1000002 ; 1000001 1000002
T|INFO|PLAYER|[5300400]1000001,, ; 1000001 E114 ; 1000001 E114
T|INFO|PLAYER|[5300300]0123456,,x ; 123456 ; 123456
T|INFO|PLAYER|[5300300]abc,,x ; E115 ; E115
T|INFO|PLAYER|[5300300]113,,x ; E113 ; E115
T|INFO|PLAYER|[5300300] ; E115 ; E115
T|INFO|PLAYER|[5399999]1000001 ; E113 ; E113
T|INFO|PLAYER|[53001250]1000001 ; E106@104 ; E106@104
garbage ; E106@102@101@104 ; E106@102@101@104
2017-03-01 10:00:00|INFO|PLAYER|[5300300]1000001,,x ; E102 ; E102
2016-02-30 10:00:00|INFO|PLAYER|[5300300]1000001,,x ; 1000001 ; E102
T|INFO|ITEM|[5300210]x,,1000005,,y ; 1000005 ; 1000005
T|INFO|ITEM|[5300210][a][b][c]1000006,,y ; 1000006 ; 1000006
T|INFO|ITEM|[5300210]x,,y ; E108 ; E108
T|INFO|SHOP|[5300510]item=3 playerId=1000007 ; 1000007 ; 1000007
T|INFO|SHOP|[5300510]item=3 ; E109 ; E109
T|INFO|MAIL|[5300581]to 1000008 ok ; 1000008 ; 1000008
T|INFO|MAIL|[5300581]to 1000008 ; E110 ; E110
T|INFO|SALE|[5300585]PlayerId=1000009 ; E111 ; 1000009
T|INFO|PLAYER|[5300585]1000009,,x ; E111 ; 1000009
T|INFO|SALE|[5300586]SellerId=1000010 BuyerId=1000011 ; E112 ; 1000010 1000011
T|INFO|SALE|[5300586]SellerId=1000010 ; E112 ; E112
T|INFO|PLAYER|[5300586]1000010,,x ; E112 ; 1000010
"""


def parse_cases():
    out = []
    for raw in CASES.strip().splitlines():
        line, literal, intended = [p.strip() for p in raw.split(" ; ")]
        out.append((line.replace("T|", T + "|", 1) if line.startswith("T|") else line, literal, intended))
    return out


def rendered(chain):
    recs = chain.records.select(
        "line_id", "slot", "role",
        F.concat_ws("@", "role_err", "ts_err", "code_err", "payload_err").alias("errs"),
    ).collect()
    by_line: dict[int, list] = {}
    for r in sorted(recs, key=lambda r: (r.line_id, r.slot)):
        item = r.role if r.errs == "" else "E" + r.errs
        by_line.setdefault(r.line_id, []).append(item)
    return {k: " ".join(v) for k, v in by_line.items()}


@pytest.mark.parametrize("profile,column", [(LITERAL_PROFILE, 1), (DEFAULT, 2)], ids=["literal", "intended"])
def test_attribution_rules(spark, profile, column):
    cases = parse_cases()
    chain = chain_from_lines(spark, [c[0] for c in cases], LOOKUP, profile)
    got = rendered(chain)
    for i, case in enumerate(cases):
        assert got[i] == case[column], f"line {case[0]!r}"


def test_leading_zero_and_epoch(spark):
    chain = chain_from_lines(spark, [f"{T}|INFO|PLAYER|[5300300]0123456,,x"], LOOKUP, DEFAULT)
    (event,) = chain.events.collect()
    assert event.role == "123456"
    assert event.ts_ms == 1456826400000


def test_literal_rolls_impossible_dates_over(spark):
    lines = [
        "2016-02-30 10:00:00|INFO|PLAYER|[5300300]1000001,,x",
        "2016-04-31 00:00:00|INFO|PLAYER|[5300300]1000001,,x",
        "2016-13-01 00:00:00|INFO|PLAYER|[5300300]1000001,,x",
    ]
    chain = chain_from_lines(spark, lines, LOOKUP, LITERAL_PROFILE)
    got = sorted(r.ts_ms for r in chain.events.collect())
    assert got == [1456826400000, 1462060800000, 1483228800000]


def test_padding_and_tabs_are_trimmed(spark):
    lines = [f"\t  {T}|INFO|PLAYER|[5300300]1000001,,x \r", "   ", ""]
    chain = chain_from_lines(spark, lines, LOOKUP, DEFAULT)
    trimmed = {r.line_id: r.line for r in chain.parsed.collect()}
    assert trimmed == {0: f"{T}|INFO|PLAYER|[5300300]1000001,,x", 1: "", 2: ""}
    assert chain.events.count() == 1
    assert chain.records.filter(F.col("role_err") == 106).count() == 2


def test_payload_rules(spark):
    lines = [
        f"{T}|INFO|CHAT|[5300300]1000001,,said ] hi]]",
        f"{T}|INFO|PLAYER|[5300300]",
    ]
    chain = chain_from_lines(spark, lines, LOOKUP, DEFAULT)
    payloads = {r.line_id: r.payload for r in chain.parsed.collect()}
    # A header with nothing after it yields the header text itself.
    assert payloads == {0: "hi", 1: "INFO|PLAYER|[5300300"}
