"""Counts, histograms, samples and profiles over records, events and segments.

Every report is a grouped aggregate with map-side partial aggregation, so hot
keys (a farming account, a hub instance, a frequent code) cost one partial
value per task. The only collected lists are bounded: team rosters (at most the
team size) and the top-k of :func:`busiest_actors`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..profile import DEFAULT, Profile
from ..functions.text import epoch_millis, is_calendar_time, utc_day
from ..plans.workspace import cut_lineage
from .ordered import Running, running_aggregates
from .parse import ERR_DEPENDENT, ERR_UNEXPECTED, events_with_code, timestamp_text
from .segments import ORDER, is_grade_boundary, mark_at

DUMP_DEPENDENT = "role-dep"
DUMP_UNEXPECTED = "role-unexp"


def code_counts(events: DataFrame) -> DataFrame:
    """``code, n``: valid records per code, most frequent first, then by code."""
    return events.groupBy("code").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc("code"))


def reject_summary(records: DataFrame) -> DataFrame:
    """One row: records with any actor error, with error 106, and with error 113."""
    return records.agg(
        F.count_if(F.col("role_err").isNotNull()).alias("role_invalid"),
        F.count_if(F.col("role_err") == ERR_DEPENDENT).alias("role_dependent"),
        F.count_if(F.col("role_err") == ERR_UNEXPECTED).alias("role_unexpected"),
    )


def reject_dump_lines(records: DataFrame) -> DataFrame:
    """``dump, line_id, slot, text`` for records of error 106 (``role-dep``) and 113 (``role-unexp``).

    ``text`` is the error codes of the failing fields in the order actor,
    timestamp, code, payload, then the trimmed line, joined by ``@``.
    """
    dumped = records.filter(F.col("role_err").isin(ERR_DEPENDENT, ERR_UNEXPECTED))
    return dumped.select(
        F.when(F.col("role_err") == ERR_DEPENDENT, F.lit(DUMP_DEPENDENT)).otherwise(F.lit(DUMP_UNEXPECTED)).alias("dump"),
        "line_id",
        "slot",
        F.concat_ws("@", "role_err", "ts_err", "code_err", "payload_err", "line").alias("text"),
    )


def sample_rejects(records: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """A repeatable sample of up to n records of error 113, drawn without replacement.

    Records are ranked by a seeded hash of their identity and the first n kept:
    a distributed top-k (each task keeps its own n best), so the same inputs and
    seed give the same rows however the input is partitioned.
    """
    unexpected = records.filter(F.col("role_err") == ERR_UNEXPECTED)
    ranked = unexpected.orderBy(
        F.xxhash64(F.lit(profile.reject_sample_seed), "line_id", "slot"), "line_id", "slot"
    ).limit(profile.reject_sample_size)
    return ranked.select("line_id", "slot", "line", "code")


def reject_counts_by_error(records: DataFrame) -> DataFrame:
    """``field, err, n``: records per failing field and error code."""
    checks = F.array(
        *[
            F.struct(F.lit(name).alias("field"), F.col(col).alias("err"))
            for name, col in (("actor", "role_err"), ("timestamp", "ts_err"), ("code", "code_err"), ("payload", "payload_err"))
        ]
    )
    failing = records.select(F.inline(F.filter(checks, lambda x: x["err"].isNotNull())))
    return failing.groupBy("field", "err").agg(F.count(F.lit(1)).alias("n"))


def unexpected_code_counts(records: DataFrame) -> DataFrame:
    """``code, n``: codes that neither the lookup nor a rule covers."""
    return records.filter(F.col("role_err") == ERR_UNEXPECTED).groupBy("code").agg(F.count(F.lit(1)).alias("n"))


def actor_event_counts(tagged: DataFrame) -> DataFrame:
    """Per actor: events, personal and team events, first and last event time."""
    return tagged.groupBy("role").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(~F.col("is_team")).alias("personal_events"),
        F.count_if(F.col("is_team")).alias("team_events"),
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
    )


def instance_entry_counts(entries: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Per instance: enter events, distinct actors, and whether it is a team instance."""
    return entries.groupBy("instance_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("role").alias("actors"),
    ).withColumn("is_team", F.col("entries").between(profile.team_min_entries, profile.team_max_entries))


def team_rosters(entries: DataFrame, instances: DataFrame) -> DataFrame:
    """Per team instance: entries, members (sorted), first and last entry time.

    The enters are first reduced to team instances (a semi join), so each
    collected member list holds at most the team size.
    """
    team_entries = entries.join(instances.select("instance_id"), "instance_id", "left_semi")
    members = team_entries.groupBy("instance_id").agg(
        F.array_sort(F.collect_set("role")).alias("members"),
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
    )
    return instances.join(members, "instance_id").select("instance_id", "entries", "members", "first_ms", "last_ms")


def grade_code_mix(grade_events: DataFrame) -> DataFrame:
    """Per (grade mark, code): events, distinct actors and distinct segments."""
    return grade_events.groupBy("mark", "code").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("role").alias("actors"),
        F.count_distinct("role", "segment_no").alias("segments"),
    )


def team_interval_counts(intervals: DataFrame) -> DataFrame:
    """Per actor with intervals: how many, how many backwards, and their summed length."""
    forward = F.col("start_ms") <= F.col("end_ms")
    return intervals.groupBy("role").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.count_if(~forward).alias("backwards"),
        F.coalesce(F.sum(F.when(forward, F.col("end_ms") - F.col("start_ms"))), F.lit(0)).cast("long").alias("team_ms"),
    )


def busiest_actors(events: DataFrame, k: int = 10) -> DataFrame:
    """The k actors with the most valid events, ranked 1..k, with their share of all events.

    A distributed top-k over per-actor counts; the total is a scalar subquery.
    """
    per_actor = events.groupBy("role").agg(F.count(F.lit(1)).alias("events"))
    top = per_actor.orderBy(F.desc("events"), F.asc("role")).limit(k)
    total = events.select(F.count(F.lit(1))).scalar()
    ranked = top.agg(F.array_sort(F.collect_list(F.struct((-F.col("events")).alias("neg"), "role", "events"))).alias("a"))
    return ranked.select(F.posexplode("a").alias("pos", "e")).select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("e.role").alias("role"),
        F.col("e.events").alias("events"),
        (F.col("e.events") / total).cast("double").alias("share"),
    )


def approx_actor_count(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: an estimate of distinct actors (HyperLogLog++) and the exact event count."""
    return events.agg(
        F.approx_count_distinct("role", rsd).cast("double").alias("actors"),
        F.count(F.lit(1)).cast("double").alias("events"),
    )


def approx_actors_per_code(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per code: an estimate of distinct actors and the exact event count."""
    return events.groupBy("code").agg(
        F.approx_count_distinct("role", rsd).cast("double").alias("actors"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_size_quantiles(sizes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per stream: segment count and approximate p50/p90/p99 of events per segment."""
    q = F.percentile_approx("events", [0.5, 0.9, 0.99], accuracy)
    return sizes.groupBy("stream").agg(F.count(F.lit(1)).alias("segments"), q.alias("_q")).select(
        "stream",
        "segments",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def newcomer_retention(events: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """``cohort, day_no, newcomers, active, share`` for every day since each starting day.

    A newcomer starts on the UTC date of the first map entry marked as a first
    one. Days run up to the latest event of any actor, quiet ones included.
    """
    day = utc_day("ts_ms")
    starts = (
        events_with_code(events, profile.enter_code, profile).filter("is_first")
        .groupBy("role").agg(F.min(day).alias("cohort"))
    )
    seen = (
        events.select("role", day.alias("day")).distinct().join(starts, "role")
        .select("cohort", F.date_diff("day", "cohort").alias("day_no")).filter("day_no >= 0")
        .groupBy("cohort", "day_no").agg(F.count(F.lit(1)).alias("active"))
    )
    last = events.agg(F.max(day).alias("last"))
    days = starts.groupBy("cohort").agg(F.count(F.lit(1)).alias("newcomers")).crossJoin(F.broadcast(last)).select(
        "cohort", "newcomers", F.explode(F.sequence(F.lit(0), F.date_diff("last", "cohort"))).alias("day_no")
    )
    active = F.coalesce("active", F.lit(0))
    return days.join(seen, ["cohort", "day_no"], "left").select(
        "cohort", "day_no", "newcomers", active.alias("active"), (active / F.col("newcomers")).alias("share")
    )


def file_hour(log_file: Column) -> Column:
    """Start, in epoch milliseconds, of the UTC hour that a path ending in ``/YYYY-MM-DD/HH.log`` names; else null."""
    named = F.regexp_extract(log_file, r"/([0-9]{4}-[0-9]{2}-[0-9]{2}/(?:[01][0-9]|2[0-3]))\.log\z", 1)
    text = F.concat(F.replace(named, F.lit("/"), F.lit(" ")), F.lit(":00:00"))
    return F.when((named != "") & is_calendar_time(text), epoch_millis(text))


def late_line_report(lines: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """How late lines arrive, for each hour of log files.

    ``lines`` has ``log_file`` and the trimmed ``line``. A line is late when its
    own time lies before the hour that its file names, by the time between them.
    Files that name no hour share one row with a null hour.
    """
    timed = lines.select(file_hour(F.col("log_file")).alias("hour_ms"), timestamp_text(F.col("line"), profile).alias("ts_text")).select(
        "hour_ms", F.col("ts_text").isNotNull().alias("timed"), (F.col("hour_ms") - epoch_millis("ts_text")).alias("delay")
    )
    # Delays are whole seconds and repeat, so counting them first leaves few rows for each hour to order.
    counted = timed.groupBy("hour_ms", F.when(F.col("delay") > 0, F.col("delay")).alias("late_by")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("timed").alias("timed")
    )
    late = F.col("late_by").isNotNull()
    up_to = Window.partitionBy("hour_ms").orderBy("late_by")
    ranked = counted.select(
        "*", F.sum(F.when(late, F.col("n"))).over(up_to).alias("reached"),
        F.sum(F.when(late, F.col("n"))).over(Window.partitionBy("hour_ms")).alias("all_late"),
    )

    def reaching(percent: int):
        return F.min(F.when(late & (100 * F.col("reached") >= percent * F.col("all_late")), F.col("late_by")))

    return ranked.groupBy("hour_ms").agg(
        F.sum("n").alias("lines"), F.sum("timed").alias("timed_lines"),
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("late_lines"),
        reaching(50).alias("median_late_ms"), reaching(99).alias("p99_late_ms"), F.max("late_by").alias("max_late_ms"),
    )


def instance_team_history(entries: DataFrame, arrivals: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """When each instance became a team instance and when a later entry ended that, in order of arrival.

    ``entries`` are enter events (see :func:`events_with_code`), ``arrivals`` has the
    ``line_id`` and ``log_file`` of every line. Each task keeps only the first few
    entries of an instance before they are put in order together, so a hub with
    millions of entries is never sorted in one place.
    """
    joins, leaves = profile.team_min_entries, profile.team_max_entries + 1
    entries = cut_lineage(entries.select("instance_id", "line_id", "slot", "ts_ms"))
    arrival = Window.partitionBy("instance_id").orderBy("line_id", "slot")
    turns = (
        entries.withColumn("n", F.row_number().over(arrival)).filter(F.col("n") <= leaves)
        .filter(F.col("n").isin(joins, leaves)).join(arrivals.select("line_id", "log_file"), "line_id")
    )

    def at(n: int, column: str) -> Column:
        return F.max(F.when(F.col("n") == n, F.col(column)))

    history = turns.groupBy("instance_id").agg(
        at(joins, "line_id").alias("joined_line_id"), at(joins, "log_file").alias("joined_file"), at(joins, "ts_ms").alias("joined_ms"),
        at(leaves, "line_id").alias("left_line_id"), at(leaves, "log_file").alias("left_file"), at(leaves, "ts_ms").alias("left_ms"),
    )
    return history.join(entries.groupBy("instance_id").agg(F.count(F.lit(1)).alias("entries")), "instance_id")


def grade_stays(personal: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """``role, segment_no, mark, stay_ms``: the time from each grade boundary to the actor's next one."""
    mark = mark_at(F.col("payload"), profile, profile.grade_mark_index)
    boundaries = personal.filter(is_grade_boundary(profile)).select("role", *ORDER, mark.alias("mark"))
    numbered = running_aggregates(boundaries, ["role"], ORDER, [Running("n", "sum", F.lit(1))], profile.slice_rows)
    # A boundary opens one segment and ends the one before.
    ends = F.array(
        F.struct(F.col("n").alias("segment_no"), F.col("ts_ms").alias("opened"), F.lit(None).cast("long").alias("ended"), F.col("mark").alias("mark")),
        F.struct((F.col("n") - 1).alias("segment_no"), F.lit(None).cast("long").alias("opened"), F.col("ts_ms").alias("ended"), F.lit(None).cast("string").alias("mark")),
    )
    return numbered.select("role", F.inline(ends)).groupBy("role", "segment_no").agg(
        F.max("mark").alias("mark"), (F.max("ended") - F.max("opened")).alias("stay_ms")
    ).filter("stay_ms IS NOT NULL")


def grade_pacing(stays: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Per grade mark: segments, actors, and the median, 90th percentile and longest stay, all exact.

    Equal stays are counted first, and the counts are summed along the stays slice
    by slice, so a grade that everyone passes is not ordered in one task.
    """
    key = ["unmarked", "known_mark"]
    stays = cut_lineage(stays.select(
        F.col("mark").isNull().alias("unmarked"), F.coalesce("mark", F.lit("")).alias("known_mark"), "role", "stay_ms"
    ))
    counted = stays.groupBy(*key, "stay_ms").agg(F.count(F.lit(1)).alias("n"))
    ranked = running_aggregates(
        counted, key, ["stay_ms"], [Running("reached", "sum", F.col("n"), total="all")], profile.slice_rows, ts_col="stay_ms"
    )

    def reaching(percent: int) -> Column:
        return F.min(F.when(100 * F.col("reached") >= percent * F.col("all"), F.col("stay_ms")))

    spread = ranked.groupBy(*key).agg(
        F.sum("n").alias("segments"), reaching(50).alias("median_ms"), reaching(90).alias("p90_ms"), F.max("stay_ms").alias("max_ms")
    )
    actors = stays.groupBy(*key).agg(F.count_distinct("role").alias("actors"))
    return spread.join(actors, key).select(
        F.when(~F.col("unmarked"), F.col("known_mark")).alias("mark"), "segments", "actors", "median_ms", "p90_ms", "max_ms"
    )
