"""Laws that hold on any input: records split into events and rejects, streams
partition the events, boundaries give segments, results ignore partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from playtrace.plans.chain import SegmentChain
from playtrace.plans.queries import load_chain, table_path
from playtrace.sources.logs import read_log_table
from playtrace.sources.lookup import read_lookup_table

from .helpers import rows


def test_records_are_events_plus_rejects(spark, tables_odd):
    chain = load_chain(spark, tables_odd)
    records, events, rejects = chain.records.count(), chain.events.count(), chain.rejects.count()
    assert records == events + rejects
    keys = chain.events.select("line_id", "slot").union(chain.rejects.select("line_id", "slot"))
    assert keys.distinct().count() == records


def test_every_line_gives_a_record(spark, tables_odd):
    chain = load_chain(spark, tables_odd)
    assert chain.records.select("line_id").distinct().count() == chain.lines.count()


def test_streams_partition_events(spark, tables_odd):
    chain = load_chain(spark, tables_odd)
    assert chain.personal.count() + chain.team.count() == chain.events.count()


def test_boundaries_give_segments(spark, tables_odd):
    chain = load_chain(spark, tables_odd)
    profile = chain.profile
    boundary = (F.col("code") == profile.level_up_code) | (
        (F.col("code") == profile.enter_code) & (F.trim(F.substring_index("payload", "@", 1)) == "1"))
    per_actor = chain.personal.groupBy("role").agg(F.count_if(boundary).alias("k"))
    expected = per_actor.select(F.sum(F.greatest(F.col("k") - 1, F.lit(0)))).first()[0]
    assert chain.grade_segments.count() == expected


def test_segments_start_at_a_boundary_and_are_ordered(spark, tables_odd):
    chain = load_chain(spark, tables_odd)
    for seg in chain.grade_segments.collect():
        times = [int(s.split("@")[0]) for s in seg.seqs]
        assert times == sorted(times)
        assert seg.seqs[0].split("@")[1] in (chain.profile.level_up_code, chain.profile.enter_code)


def test_flags_laws(spark, tables_odd):
    f = load_chain(spark, tables_odd).flagged
    assert f.filter(F.col("is_valid") != ~(F.col("bad_ts") | F.col("bad_code") | F.col("bad_payload") | F.col("bad_actor"))).count() == 0
    assert f.filter((F.col("bad_code") | F.col("bad_payload")) & ~F.col("actor_dependent")).count() == 0


def test_results_ignore_partitioning(spark, tables_small):
    lookup = read_lookup_table(spark, table_path(tables_small, "motion_lookup"))
    lines = read_log_table(spark, table_path(tables_small, "game_log"))
    shuffled = lines.repartition(7, F.xxhash64("line")).sortWithinPartitions(F.desc("line_id"))
    a = SegmentChain(lines, lookup).all_segments()
    b = SegmentChain(shuffled, lookup).all_segments()
    assert rows(a) == rows(b)


def test_time_slice_width_does_not_change_results(spark, tables_small):
    from playtrace.profile import Profile

    lookup = read_lookup_table(spark, table_path(tables_small, "motion_lookup"))
    lines = read_log_table(spark, table_path(tables_small, "game_log"))
    coarse = SegmentChain(lines, lookup, Profile(slice_rows=10**9)).all_segments()
    fine = SegmentChain(lines, lookup, Profile(slice_rows=5)).all_segments()
    assert rows(coarse) == rows(fine)
