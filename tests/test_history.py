"""Merging runs into a segment store and auditing the store against a fresh run."""

from __future__ import annotations

import json

from playtrace.operators.history import reconcile_segments
from playtrace.plans.pipeline import reconcile_store, update_history
from playtrace.sources.store import read_segment_history, whole_segments

from .helpers import rows

SEGMENTS = "stream string, role string, mark string, seqs array<string>"


def line(role, seqs, **mark):
    return json.dumps({"role": role, "seqs": seqs, **mark})


def test_merge_keeps_each_segment_once(spark, scratch):
    # Made-up store lines: a repeat, a missing and an empty mark, another order of events, and two broken lines.
    store = spark.createDataFrame([
        ("personal/a", line("1", ["1@x@p", "2@y@"], mark="3")), ("personal/b", line("1", ["1@x@p", "2@y@"], mark="3")),
        ("personal/a", line("1", ["2@y@", "1@x@p"], mark="3")), ("team/a", line("1", ["1@x@p", "2@y@"], mark="3")),
        ("personal/a", line("2", ["5@x@"])), ("personal/a", line("2", ["5@x@"], mark="")), ("personal/a", line("2", ["5@x@"], mark=None)),
        ("team/a", '{"role": "1", "se'), ("team/b", '{"mark": "1"}'),
    ], "store_file string, json string")
    new = spark.createDataFrame([
        ("personal", "1", "3", ["1@x@p", "2@y@"]), ("personal", "2", None, ["5@x@"]), ("team", "9", "m", [f"{i}@x@é" for i in range(5000)]),
    ], SEGMENTS)
    merged = update_history(store, new, f"{scratch}/one")
    got = {(r.stream, r.role, r.mark, tuple(r.seqs[:2])): r.source for r in merged.collect()}
    assert got == {
        ("personal", "1", "3", ("1@x@p", "2@y@")): "both", ("personal", "1", "3", ("2@y@", "1@x@p")): "stored",
        ("team", "1", "3", ("1@x@p", "2@y@")): "stored", ("personal", "2", None, ("5@x@",)): "both",
        ("personal", "2", "", ("5@x@",)): "stored", ("team", "9", "m", ("0@x@é", "1@x@é")): "new",
    }
    assert merged.count() == len(got)
    assert rows(spark.read.parquet(f"{scratch}/one/quarantine")) == rows(store.filter("json LIKE '%\"se' OR json NOT LIKE '%role%'"))

    written = read_segment_history(spark, f"{scratch}/one/segments")
    assert rows(whole_segments(written).rows) == rows(merged.drop("source"))
    again = update_history(written, new, f"{scratch}/two")
    assert rows(again.drop("source")) == rows(merged.drop("source"))


def test_reconciliation(spark, scratch):
    # Made-up segments for each status; the repeated ones must change nothing.
    stored = [
        ("personal/a", line("1", ["100@a@", "200@b@"], mark="3")), ("personal/a", line("2", ["100@a@", "200@b@"], mark="3")),
        ("team/a", line("3", ["86400000@a@"])), ("personal/a", line("4", ["soon@a@"])), ("personal/a", line("4", [])), ("team/a", "{"),
    ]
    fresh = spark.createDataFrame([
        ("personal", "1", "3", ["100@a@", "200@b@"]), ("personal", "2", "3", ["100@a@", "200@c@", "200@c@"]), ("personal", "5", "1", ["100@a@"]),
    ], SEGMENTS)
    store = spark.createDataFrame(stored, "store_file string, json string")
    result = reconcile_store(store, fresh, scratch + "/out")
    got = {r.role: (r.stream, r.start_ms, str(r.day), *r[4:]) for r in result.collect()}
    assert got == {
        "1": ("personal", 100, "1970-01-01", 1, 1, 2, 2, 2, "same"),
        "2": ("personal", 100, "1970-01-01", 1, 1, 2, 2, 1, "changed"),
        "3": ("team", 86400000, "1970-01-02", 1, 0, 1, 0, 0, "only_stored"),
        "5": ("personal", 100, "1970-01-01", 0, 1, 0, 1, 0, "only_fresh"),
    }
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == 3
    twice = whole_segments(store.unionByName(store)).rows
    assert rows(reconcile_segments(twice, fresh)) == rows(result)
