from __future__ import annotations

from collections import defaultdict

from pyspark.sql.functions import coalesce, lit

from playtrace.operators.reports import file_hour
from playtrace.operators.sessions import event_spans, join_spans
from playtrace.plans.queries import load_chain, table_path
from playtrace.sources.lookup import read_lookup_table
from playtrace.streaming import jobs

from .helpers import rows

MINUTE, HOUR = 60_000, 3_600_000


def plain_sessions(events):
    times = defaultdict(list)
    for role, ts in events:
        times[role].append(ts)
    found = []
    for role, all_times in times.items():
        for ts in sorted(all_times):
            if found and found[-1][0] == role and ts - found[-1][2] <= 30 * MINUTE:
                found[-1][2:] = [ts, found[-1][3] + 1]
            else:
                found.append([role, ts, ts, 1])
    return {tuple(s): 1 for s in found}


def test_exactly_half_an_hour_does_not_cut(spark):
    events = [("a", 0), ("a", 30 * MINUTE), ("a", 60 * MINUTE + 1), ("a", 60 * MINUTE + 1), ("b", 29 * MINUTE), ("b", 31 * MINUTE), ("b", -5)]
    got = rows(join_spans(event_spans(spark.createDataFrame(events, "role string, ts_ms long"))))
    assert got == plain_sessions(events)
    assert ("a", 0, 30 * MINUTE, 2) in got


def test_stream_equals_a_plain_version(spark, tables_small, scratch):
    log = spark.read.parquet(table_path(tables_small, "game_log"))
    lookup = read_lookup_table(spark, table_path(tables_small, "motion_lookup"))
    hours = {r[0]: r[1] for r in log.select("line_id", file_hour(log.log_file)).collect()}
    middle = sorted(h for h in hours.values() if h is not None)[len(hours) // 2]
    paths = jobs.StreamPaths(f"{scratch}/sink", f"{scratch}/progress")
    early = coalesce(file_hour(log.log_file) <= middle, lit(True))
    for part in (log.filter(early), log.filter(~early)):
        part.write.mode("append").parquet(f"{scratch}/incoming")
        jobs.run_to_end(jobs.stream_play_sessions(jobs.log_stream(spark, f"{scratch}/incoming", keep=("log_file",)), lookup, paths))

    events = load_chain(spark, tables_small).events.select("role", "ts_ms", "line_id").collect()
    timely = [(r.role, r.ts_ms) for r in events if hours[r.line_id] is not None and -4 * HOUR <= r.ts_ms - hours[r.line_id] < HOUR]
    assert rows(jobs.play_sessions(spark, paths.sink)) == plain_sessions(timely)
    assert 0 < len(timely) < len(events)
    assert spark.read.parquet(f"{paths.sink}/set-aside").count() == len(events) - len(timely)
    assert spark.read.parquet(f"{paths.sink}/closed").count() > 0
