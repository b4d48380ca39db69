"""Reports checked against brute-force versions: components, approximations, samples."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from playtrace.operators import graph, reports
from playtrace.plans import queries
from playtrace.plans.queries import load_chain
from playtrace.plans.workspace import cut_lineage


def union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_instance = defaultdict(list)
    for role, inst in pairs:
        by_instance[inst].append(role)
        find(role)
    for members in by_instance.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b, key=int)] = min(a, b, key=int)
    groups = defaultdict(list)
    for r in parent:
        groups[find(r)].append(r)
    return {r: (min(g, key=int), len(g)) for g in groups.values() for r in g}


def test_components_on_a_chain_of_instances(spark):
    # Made-up players linked in a long chain plus an isolated pair and a loner.
    pairs = [(str(1000000 + i), f"I{i}") for i in range(40)] + [(str(1000000 + i + 1), f"I{i}") for i in range(40)]
    pairs += [("2000001", "J"), ("2000002", "J"), ("3000001", "K")]
    transitions = spark.createDataFrame(
        [(r, "enter", 0, inst, i, 0) for i, (r, inst) in enumerate(pairs)],
        "role string, kind string, ts_ms long, instance_id string, line_id long, slot int",
    )
    got = {r.role: (r.component, r.size) for r in graph.companion_components(transitions).collect()}
    assert got == union_find_components(pairs)


def test_components_match_union_find_on_log(spark, tables_odd):
    chain = load_chain(spark, tables_odd)
    pairs = [(r.role, r.instance_id) for r in chain.transitions.filter(F.col("kind") == "enter").collect()]
    got = {r.role: (r.component, r.size) for r in queries.team_companion_components(spark, tables_odd).collect()}
    assert got == union_find_components(pairs)


def test_approx_counts_within_five_percent(spark, tables_odd):
    events = load_chain(spark, tables_odd).events
    exact = events.select(F.count_distinct("role")).first()[0]
    approx = reports.approx_actor_count(events).first()
    assert abs(approx.actors - exact) <= 0.05 * exact
    assert approx.events == events.count()
    per_code = {r.code: r for r in reports.approx_actors_per_code(events).collect()}
    for r in events.groupBy("code").agg(F.count_distinct("role").alias("a"), F.count("*").alias("n")).collect():
        assert abs(per_code[r.code].actors - r.a) <= 0.05 * r.a
        assert per_code[r.code].events == r.n


def test_quantiles_within_one_percent_rank(spark, tables_odd):
    sizes = load_chain(spark, tables_odd).segment_sizes()
    result = {r.stream: r for r in reports.approx_size_quantiles(sizes).collect()}
    for stream, r in result.items():
        values = sorted(x.events for x in sizes.filter(F.col("stream") == stream).collect())
        assert r.segments == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rank - q * len(values)) <= 0.01 * len(values) + 1 for rank in ranks)


def test_sample_is_repeatable_and_bounded(spark, tables_odd):
    chain = load_chain(spark, tables_odd)
    a = reports.sample_rejects(chain.records).collect()
    b = reports.sample_rejects(chain.records.repartition(5)).collect()
    assert len(a) == min(100, chain.records.filter(F.col("role_err") == 113).count())
    assert sorted(a) == sorted(b)
    assert len({(r.line_id, r.slot) for r in a}) == len(a)


def test_busiest_actors_shares(spark, tables_odd):
    events = load_chain(spark, tables_odd).events
    top = reports.busiest_actors(events).collect()
    counts = sorted(((r["count"], r.role) for r in events.groupBy("role").count().collect()), key=lambda t: (-t[0], t[1]))
    total = events.count()
    assert [(r.role, r.events) for r in top] == [(role, n) for n, role in counts[:10]]
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert all(abs(r.share - r.events / total) < 1e-12 for r in top)


def test_late_lines_per_hour(spark):
    from playtrace.operators.reports import late_line_report

    rows = [("gs1/2016-03-01/10.log", f"2016-03-01 {t},1 <t> INFO|X|[5300055]a") for t in ("10:00:00", "09:59:59", "09:59:00", "11:00:00")]
    rows += [("gs2/2016-03-01/10.log", "no time"), ("gs2/2016-02-30/10.log", rows[0][1]), ("other", "")]
    got = {r.hour_ms: tuple(r)[1:] for r in late_line_report(spark.createDataFrame(rows, "log_file string, line string")).collect()}
    assert got == {1456826400000: (5, 4, 2, 1000, 60000, 60000), None: (2, 1, 0, None, None, None)}


def test_newcomers(spark):
    from playtrace.operators.reports import newcomer_retention

    day = 86_400_000
    events = [("1", 0, "5300055", "1@z,,i"), ("1", 2 * day, "1", "x"), ("2", 5, "5300055", "1@z,,i"), ("3", day, "5300055", "0@z,,i"), ("2", 5, "1", "x")]
    df = spark.createDataFrame(events, "role string, ts_ms long, code string, payload string")
    got = sorted((r.day_no, r.newcomers, r.active, r.share) for r in newcomer_retention(df).collect())
    assert got == [(0, 2, 2, 1.0), (1, 2, 0, 0.0), (2, 2, 1, 0.5)]


def test_days_and_hours_are_utc_in_any_session(spark, tables_small):
    def reports_now():
        return [sorted(map(str, getattr(queries, name)(spark, tables_small).collect())) for name in ("late_line_report", "newcomer_retention")]

    expected = reports_now()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert reports_now() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_late_lines(spark):
    lines = spark.createDataFrame([
        ("gs/2016-03-01/10.log", "2016-03-01 10:00:00,000 on time"), ("gs/2016-03-01/10.log", "2016-03-01 09:59:00,000 late"),
        ("2016-03-01/10.log", "2016-03-01 09:00:00,000 names no hour"), ("gs/2016-02-30/10.log", ""),
    ], "log_file string, line string")
    got = {r.hour_ms: tuple(r)[1:] for r in reports.late_line_report(lines).collect()}
    assert got == {1456826400000: (2, 2, 1, 60000, 60000, 60000), None: (2, 1, 0, None, None, None)}
