"""Sources and sinks: text logs, the lookup, stored segments and atomic outputs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from playtrace.plans import pipeline
from playtrace.plans.queries import table_path
from playtrace.sources.logs import read_log_lines, read_log_table
from playtrace.sources.lookup import InvalidLookupError, read_actor_lookup, read_lookup_table, validate_lookup
from playtrace.sources.sinks import Publisher, write_segments
from playtrace.sources.store import read_segment_files, read_segments


def test_text_log_round_trip(spark, tables_small, scratch):
    # A carriage return inside a line would end that line in a text file.
    raw = spark.read.parquet(table_path(tables_small, "game_log")).filter(~F.col("line").rlike("[\\r\\n]"))
    table = read_log_table(spark, table_path(tables_small, "game_log")).join(raw.select("line_id"), "line_id", "left_semi")
    raw = raw.select("line")
    folder = os.path.join(scratch, "log")
    raw.repartition(3).write.text(folder)
    lines = read_log_lines(spark, folder)
    assert lines.count() == table.count()
    assert sorted(r.line for r in lines.collect()) == sorted(r.line for r in table.collect())
    assert lines.select("line_id").distinct().count() == lines.count()


def test_lookup_csv_keeps_duplicates_and_ignores_extra_columns(spark, scratch):
    path = os.path.join(scratch, "lookup.csv")
    with open(path, "w") as f:
        f.write("5300401,0\n5300401,1\n5300310,0\n5300310,0\n5300055,2,extra\n")
    lookup = read_actor_lookup(spark, path)
    assert sorted((r.code, r.field_index) for r in lookup.collect()) == [
        ("5300055", 2), ("5300310", 0), ("5300310", 0), ("5300401", 0), ("5300401", 1)]


@pytest.mark.parametrize("bad", ["5300401,x\n", "5300401,-1\n", ",3\n"])
def test_lookup_rejects_bad_rows(spark, scratch, bad):
    path = os.path.join(scratch, "lookup.csv")
    with open(path, "w") as f:
        f.write("5300055,2\n" + bad)
    with pytest.raises(InvalidLookupError):
        read_actor_lookup(spark, path)


def test_lookup_table_is_broadcast_hinted(spark, tables_small):
    plan = read_lookup_table(spark, table_path(tables_small, "motion_lookup"))._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" in plan or "broadcast" in plan.lower()


def test_lookup_without_hint_when_too_large(spark):
    from playtrace.profile import Profile

    df = spark.createDataFrame([("1", 0), ("2", 0)], "code string, field_index int")
    plan = validate_lookup(df, Profile(lookup_broadcast_max_rows=1))._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in plan.lower()


def test_read_segments_quarantines_bad_json(spark):
    # Made-up stored segments, including a cut-off line and one without seqs.
    store = spark.createDataFrame(
        [
            ("personal/a.json", '{"role":"1000001","mark":"3","seqs":["1@5300125@1000001,,3","2@5300300@x@y"]}'),
            ("personal/a.json", '{"role":"1000001","mark":"3","seqs":["1@5300125@1000001,,3","2@53003'),
            ("team/b.json", '{"role":"1000002","mark":""}'),
            ("team/b.json", '{"role":"1000002","mark":"","seqs":["5@5300055@ünï@código"]}'),
        ],
        "store_file string, json string",
    )
    out = read_segments(store)
    got = sorted(tuple(r) for r in out.rows.collect())
    assert got == [
        ("personal/a.json", "1000001", "3", 0, 1, "5300125", "1000001,,3"),
        ("personal/a.json", "1000001", "3", 1, 2, "5300300", "x@y"),
        ("team/b.json", "1000002", "", 0, 5, "5300055", "ünï@código"),
    ]
    assert out.quarantine.count() == 2


def test_segments_json_round_trip(spark, scratch):
    segs = spark.createDataFrame(
        [("1000001", "2", ["1000@5300125@1000001,,2", "2000@5300300@a@b"]), ("1000002", None, ["3000@5300055@x"])],
        "role string, mark string, seqs array<string>",
    )
    folder = os.path.join(scratch, "personal")
    write_segments(segs, folder)
    stored = {r.value for r in spark.read.text(folder).collect()}
    assert '{"role":"1000002","mark":null,"seqs":["3000@5300055@x"]}' in stored
    back = read_segment_files(spark, folder).rows
    assert back.count() == 3
    assert sorted(r.payload for r in back.collect()) == ["1000001,,2", "a@b", "x"]


def test_publish_keeps_existing_output(spark, scratch):
    pub = Publisher(spark, scratch)
    df = spark.range(3)
    assert pub.publish("out", lambda p: df.write.parquet(p)) is True
    assert pub.publish("out", lambda p: spark.range(10).write.parquet(p)) is False
    pub.close()
    assert spark.read.parquet(pub.path("out")).count() == 3
    assert not os.path.exists(os.path.join(scratch, "_staging", pub.run_id))


def test_segment_log_outputs_and_rerun(spark, tables_small, scratch):
    lines = read_log_table(spark, table_path(tables_small, "game_log"))
    lookup = read_lookup_table(spark, table_path(tables_small, "motion_lookup"))
    first = pipeline.segment_log(lines, lookup, scratch, outputs=(pipeline.CODE_COUNTS,))
    assert first.report.written == [pipeline.CODE_COUNTS]
    counts_before = spark.read.text(os.path.join(scratch, pipeline.CODE_COUNTS)).collect()
    second = pipeline.segment_log(lines, lookup, scratch)
    assert second.report.kept == [pipeline.CODE_COUNTS]
    assert set(second.report.written) == set(pipeline.ALL_OUTPUTS) - {pipeline.CODE_COUNTS}
    assert spark.read.text(os.path.join(scratch, pipeline.CODE_COUNTS)).collect() == counts_before
    personal = spark.read.json(os.path.join(scratch, pipeline.PERSONAL))
    assert personal.columns == ["mark", "role", "seqs"]
    assert personal.count() == second.segments.filter(F.col("stream") == "personal").count()
    code_lines = [r.value for r in counts_before]
    counts = [int(v.strip("()").split(",")[1]) for v in code_lines]
    assert counts == sorted(counts, reverse=True)
    third = pipeline.segment_log(lines, lookup, scratch)
    assert third.report.written == []
    parts = [f for f in os.listdir(os.path.join(scratch, pipeline.ROLE_DEP)) if f.startswith("part-")]
    assert 1 <= len(parts) <= 10


def test_text_lines_keep_their_order_however_files_are_split(spark, scratch):
    for name in ("a/2", "b/1", "a/1"):
        os.makedirs(os.path.join(scratch, os.path.dirname(name)), exist_ok=True)
        with open(os.path.join(scratch, name), "w") as f:
            f.writelines(f"{name} line {i}\n" for i in range(300))
    expected = [f"{name} line {i}" for name in ("a/1", "a/2", "b/1") for i in range(300)]
    for size in ("1000", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            rows = read_log_lines(spark, scratch).orderBy("line_id").collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert [r.line for r in rows] == expected
        assert [r.line_id for r in rows] == list(range(900))


def test_text_lines_are_numbered_where_they_are_read(spark, scratch):
    spark.range(1000).selectExpr("concat('line ', id) AS value").repartition(4).write.text(scratch + "/log")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        lines = read_log_lines(spark, scratch + "/log")
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
        assert sorted(r.line_id for r in lines.collect()) == list(range(1000))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
