from __future__ import annotations

from playtrace.plans.chain import SegmentChain
from playtrace.profile import DEFAULT
from playtrace.sources.lookup import validate_lookup
from playtrace.sources.sinks import path_exists
from playtrace.streaming import jobs

from .helpers import chain_from_lines, rows
from .test_golden_timelines import LOOKUP, log_lines, render


def test_history_is_worked_out_with_adaptive_execution(spark, scratch, monkeypatch):
    """The timelines, made up for the test, arrive in two parts; the later one changes which instances are team ones."""
    adaptive, from_events = [], SegmentChain.from_events

    def watched(events, *others):
        adaptive.append(events.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        return from_events(events, *others)

    monkeypatch.setattr(SegmentChain, "from_events", watched)
    lines = list(enumerate(log_lines()))
    lookup = validate_lookup(spark.createDataFrame(LOOKUP, "code string, field_index int"), DEFAULT)
    paths = jobs.StreamPaths(f"{scratch}/sink", f"{scratch}/progress")
    for part in (lines[:9], lines[9:]):
        spark.createDataFrame(part, "line_id long, line string").write.mode("append").parquet(f"{scratch}/incoming")
        jobs.run_to_end(jobs.stream_segments(jobs.log_stream(spark, f"{scratch}/incoming"), lookup, paths))
    assert adaptive == ["true", "true"]
    whole = chain_from_lines(spark, [line for _, line in lines], LOOKUP, DEFAULT).all_segments()
    assert rows(jobs.current_segments(spark, paths.sink).select(whole.columns)) == rows(whole)


def test_team_instances_are_counted_over_batches_without_state(spark, scratch):
    """Entries made up for the test: M1 gets its second one, and M2 its seventh, after a restart."""
    parts = [["M1"] + ["M2"] * 6, ["M1", "M2", "M3"]]
    lookup = validate_lookup(spark.createDataFrame(LOOKUP, "code string, field_index int"), DEFAULT)
    paths = jobs.StreamPaths(f"{scratch}/sink", f"{scratch}/progress")
    found = []
    for part in parts:
        lines = [(i, render("1000001", i, f"enter({instance})")) for i, instance in enumerate(part)]
        spark.createDataFrame(lines, "line_id long, line string").write.mode("append").parquet(f"{scratch}/incoming")
        jobs.run_to_end(jobs.stream_instance_entries(jobs.log_stream(spark, f"{scratch}/incoming"), lookup, paths))
        found.append(rows(jobs.current_team_instances(spark, paths.sink)))
    assert found == [{("M2", 6): 1}, {("M1", 2): 1}]
    assert not path_exists(spark, f"{paths.checkpoint}/state")
