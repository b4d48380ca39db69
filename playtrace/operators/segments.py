"""Cut actor timelines into labelled segments and pack them.

A segment runs from one boundary event up to, not including, the next boundary
of the same actor. Events before the first boundary and from the last boundary
on belong to no segment, so k boundaries give max(k - 1, 0) segments. The mark
of a segment is read from the payload of its opening boundary.

Segment numbers and opening marks are running aggregates along the timeline (a
running count of boundaries and a running maximum of the latest boundary), so
they are computed per time slice in parallel; see
:mod:`playtrace.operators.ordered`. Only packing a segment into one array groups
its events in one place, as the output format requires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import split_fields, trim_control
from ..profile import DEFAULT, Profile
from .ordered import Running, running_aggregates

ORDER = ["ts_ms", "line_id", "slot"]


def actor_timelines(events: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Add ``position``: the 1-based rank of each event within its actor's timeline."""
    out = running_aggregates(
        events, keys=["role"], order=ORDER, specs=[Running("position", "sum", F.lit(1))], slice_rows=profile.slice_rows
    )
    return out.withColumn("position", F.col("position").cast("int"))


def mark_at(payload: Column, profile: Profile, index: int) -> Column:
    """Element ``index`` of the payload split on the mark separator, or null."""
    return F.get(split_fields(payload, profile.mark_separator), F.lit(index))


def segment_by_marker(events: DataFrame, is_boundary: Column, mark: Column, profile: Profile = DEFAULT) -> DataFrame:
    """Label events with ``segment_no`` (1..k-1) and the ``mark`` of their opening boundary.

    Events outside every segment are dropped. Other columns pass through.
    """
    opener = F.when(is_boundary, F.struct(*[F.col(c) for c in ORDER], mark.alias("mark")))
    labelled = running_aggregates(
        events,
        keys=["role"],
        order=ORDER,
        specs=[
            Running("segment_no", "sum", is_boundary.cast("int"), total="_boundaries"),
            Running("_opener", "max", opener),
        ],
        slice_rows=profile.slice_rows,
    )
    kept = labelled.filter((F.col("segment_no") >= 1) & (F.col("segment_no") < F.col("_boundaries")))
    cols = [c for c in events.columns]
    return kept.select(*cols, F.col("segment_no").cast("int").alias("segment_no"), F.col("_opener.mark").alias("mark"))


def is_first_entry(profile: Profile) -> Column:
    return (F.col("code") == profile.enter_code) & (trim_control(F.substring_index("payload", "@", 1)) == "1")


def is_grade_boundary(profile: Profile) -> Column:
    return (F.col("code") == profile.level_up_code) | is_first_entry(profile)


def is_team_boundary(profile: Profile) -> Column:
    return F.col("code") == profile.enter_code


def grade_segment_events(personal: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Cut personal play at level-ups and first entries; mark = the grade field."""
    return segment_by_marker(personal, is_grade_boundary(profile), mark_at(F.col("payload"), profile, profile.grade_mark_index), profile)


def team_segment_events(team: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Cut team play at every map entry; mark = the instance field."""
    return segment_by_marker(team, is_team_boundary(profile), mark_at(F.col("payload"), profile, profile.instance_mark_index), profile)


def render_event(ts_ms: str = "ts_ms", code: str = "code", payload: str = "payload") -> Column:
    """``<ts_ms>@<code>@<payload>``, the stored form of one event."""
    return F.concat_ws("@", F.col(ts_ms).cast("string"), F.col(code), F.col(payload))


def pack_segments(segmented: DataFrame) -> DataFrame:
    """One row per (role, segment_no): its mark and its events rendered in time order.

    Equal marks of different segments stay separate rows. Nothing is truncated:
    a segment's events are one array, as the stored format requires.
    """
    packed = segmented.groupBy("role", "segment_no").agg(
        F.max("mark").alias("mark"),
        F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in ORDER], render_event().alias("text")))).alias("_evs"),
    )
    return packed.select("role", "segment_no", "mark", F.transform("_evs", lambda e: e["text"]).alias("seqs"))


def segment_stats(segmented: DataFrame) -> DataFrame:
    """Size and time span of each segment, aggregated without building its array."""
    return segmented.groupBy("role", "segment_no").agg(
        F.max("mark").alias("mark"),
        F.count(F.lit(1)).alias("events"),
        F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("end_ms"),
    ).withColumn("span_ms", F.col("end_ms") - F.col("start_ms"))
