"""Physical plans stay on the JVM, avoid cartesian products and read only what they need."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playtrace.plans import queries
from playtrace.profile import DEFAULT
from playtrace.sources.logs import read_log_table

from .helpers import chain_from_lines

CHECKED = ["validate_actors", "code_counts", "tag_team_scope", "grade_segments", "team_segments",
           "team_rosters", "busiest_actors", "actor_timelines", "read_segments"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_no_python_or_cartesian(spark, tables_small, name):
    plan = plan_text(getattr(queries, name)(spark, tables_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


@pytest.mark.parametrize("name", ["tagged", "intervals"])
def test_windows_are_partitioned(spark, tables_small, name):
    chain = queries.load_chain(spark, tables_small)
    chain.cut = lambda df: df  # keep the windows in the final plan
    windows, nodes = 0, [getattr(chain, name)._jdf.queryExecution().sparkPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Window":
            windows += 1
            assert node.partitionSpec().size() > 0, node.toString()
    assert windows


def test_scan_reads_only_needed_columns(spark, tables_small):
    plan = plan_text(queries.load_chain(spark, tables_small).code_counts())
    scans = [l for l in plan.splitlines() if "game_log" in l and "ReadSchema" in l]
    assert scans and all("log_file" not in s.split("ReadSchema")[1] for s in scans)


def test_dealt_lines_are_parsed_behind_the_shuffle(spark, tables_small):
    lines = read_log_table(spark, queries.table_path(tables_small, "game_log"), partitions=5)
    parsed = lines.filter(F.regexp_extract("line", r"\[([0-9]{7})\]", 1) == "5300055")
    above, below = plan_text(parsed).split("Exchange")
    assert "regexp_extract" in above and "regexp_extract" not in below
    assert lines.rdd.getNumPartitions() == 5


def test_lookup_join_is_broadcast(spark, tables_small):
    # Without Spark's own size threshold, only the checked hint can make it a broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan_text(queries.validate_actors(spark, tables_small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_stages_compile_without_fallback(spark, tables_small):
    # When a stage's generated code exceeds the JVM method limit, Spark quietly
    # runs it interpreted; with the fallback off that becomes an error.
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        for name in ("validate_actors", "valid_events", "tag_team_scope", "grade_segments"):
            getattr(queries, name)(spark, tables_small).write.format("noop").mode("overwrite").save()
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")


def test_filters_on_parsed_fields_do_not_parse_lines_again(spark, tables_small):
    plan = queries.load_chain(spark, tables_small).events._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter " in line]
    assert filters and not [line for line in filters if "regexp_extract" in line]


def test_materialised_events_are_not_derived_again(spark):
    """The log line is made up for the test."""
    line = "2016-03-01 10:00:00 INFO|PLAYER|[5300300]1000001,,x"
    chain = chain_from_lines(spark, [line, ""], [("5300300", 0)], DEFAULT).materialize()
    plan = chain.events._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" not in plan and "Project" not in plan
    assert [(e.role, e.payload) for e in chain.events.collect()] == [("1000001", "1000001,,x")]
