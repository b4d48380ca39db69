"""Column rules against plain-Python versions of the same rules, on generated input."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from playtrace.functions.text import epoch_millis, split_fields, trim_control


def java_split(s: str, sep: str) -> list[str]:
    """Split as log fields are split: trailing empty parts dropped; '' is one empty field."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


texts = st.text(alphabet=st.sampled_from(["a", ",", "b", " ", "[", "é"]), max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=30))
def test_split_fields_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(split_fields("s", ",,").alias("a"), split_fields("s", "[").alias("b"), split_fields("s", " ").alias("c")).collect()
    for v, r in zip(values, got):
        assert list(r.a) == java_split(v, ",,")
        assert list(r.b) == java_split(v, "[")
        assert list(r.c) == java_split(v, " ")


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(["\t", " ", "\r", "\x01", "a", "é", "　"]), max_size=8), min_size=1, max_size=20))
def test_trim_control_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(trim_control("s")).collect()]
    assert got == [re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", v) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99), st.integers(0, 99), st.integers(0, 99), st.integers(0, 99)),
                min_size=1, max_size=20))
def test_lenient_epoch_matches_calendar_arithmetic(spark, parts):
    import datetime as dt

    texts = [f"2016-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}" for mo, d, h, mi, s in parts]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(epoch_millis("t")).collect()]
    for (mo, d, h, mi, s), value in zip(parts, got):
        year, month = 2016 + (mo - 1) // 12, (mo - 1) % 12 + 1
        base = dt.datetime(year, month, 1, tzinfo=dt.timezone.utc)
        expected = base + dt.timedelta(days=d - 1, hours=h, minutes=mi, seconds=s)
        assert value == int(expected.timestamp()) * 1000
