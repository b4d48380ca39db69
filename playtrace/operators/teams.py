"""Team detection: which instances are team ones, when each actor was in a team,
and which events were team play.

An instance is a team instance when it was entered between 2 and 6 times in the
whole log. An actor's n-th team enter is paired with its n-th (or, when the log
starts inside an instance, (n+1)-th) team leave; every valid event inside such
an interval is team play, every other event personal play.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import last_field
from ..profile import DEFAULT, Profile
from .ordered import BUCKET, Running, running_aggregates
from .parse import events_with_code

ENTER, LEAVE = "enter", "leave"


def instance_entries(events: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Enter events with their instance id (see :func:`events_with_code`)."""
    return events_with_code(events, profile.enter_code, profile)


def team_instances(events: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """``instance_id, entries`` of instances entered 2 to 6 times (events, not actors).

    A grouped count with map-side partial aggregation: a hub instance entered
    millions of times costs one partial count per task, not one hot task.
    """
    counts = instance_entries(events, profile).groupBy("instance_id").agg(F.count(F.lit(1)).alias("entries"))
    return counts.filter(F.col("entries").between(profile.team_min_entries, profile.team_max_entries))


def team_transitions(events: DataFrame, instances: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Enter and leave events whose instance (last payload field) is a team instance.

    A left-semi join on the instance id; the planner (with adaptive execution)
    broadcasts the team instances when they turn out small and otherwise
    shuffles both sides, splitting a skewed hub instance.
    """
    moves = events.filter(F.col("code").isin(profile.enter_code, profile.leave_code)).select(
        "role",
        F.when(F.col("code") == profile.enter_code, F.lit(ENTER)).otherwise(F.lit(LEAVE)).alias("kind"),
        "ts_ms",
        last_field("payload", profile.field_separator).alias("instance_id"),
        "line_id",
        "slot",
    )
    return moves.join(instances.select("instance_id"), "instance_id", "left_semi").select(
        "role", "kind", "ts_ms", "instance_id", "line_id", "slot"
    )


def team_intervals(transitions: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Pair each actor's team enters and leaves by position into ``(start_ms, end_ms)``.

    Enters E1..En and leaves L1..Lm are numbered in time order. Intended
    semantics skip L1 when it is strictly earlier than E1; literal semantics do
    the opposite, as the original job does. Pair i is (Ei, L(i+offset)) for i up
    to min(n, m - offset); an actor lacking enters or leaves has no pair.
    Backwards intervals are kept.
    """
    numbered = running_aggregates(
        transitions,
        keys=["role", "kind"],
        order=["ts_ms", "line_id", "slot"],
        specs=[Running("n", "sum", F.lit(1))],
        slice_rows=profile.slice_rows,
    )
    firsts = (
        numbered.filter(F.col("n") == 1)
        .groupBy("role")
        .agg(
            F.max(F.when(F.col("kind") == ENTER, F.col("ts_ms"))).alias("e1"),
            F.max(F.when(F.col("kind") == LEAVE, F.col("ts_ms"))).alias("l1"),
        )
        .filter(F.col("e1").isNotNull() & F.col("l1").isNotNull())
    )
    leave_first = F.col("l1") < F.col("e1")
    offset = F.when(leave_first, F.lit(0 if profile.literal else 1)).otherwise(F.lit(1 if profile.literal else 0))
    enters = numbered.filter(F.col("kind") == ENTER).select("role", F.col("n").alias("pair_no"), F.col("ts_ms").alias("start_ms"))
    leaves = numbered.filter(F.col("kind") == LEAVE).select("role", F.col("n").alias("leave_no"), F.col("ts_ms").alias("end_ms"))
    paired = enters.join(firsts.select("role", offset.alias("offset")), "role").withColumn(
        "leave_no", F.col("pair_no") + F.col("offset")
    )
    return paired.join(leaves, ["role", "leave_no"]).select(
        "role", F.col("pair_no").cast("int").alias("pair_no"), "start_ms", "end_ms"
    )


def tag_team_scope(events: DataFrame, intervals: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Add ``is_team``: the event's actor has an interval with start <= ts <= end.

    A sweep line instead of a range join: interval starts (+1), events (0) and
    interval ends (-1) are merged per actor in time order, starts before events
    before ends at equal times, and an event is team play when the running sum is
    positive. Cost is one sort of events plus two edges per interval, whatever
    the number of intervals per actor; overlapping intervals never duplicate an
    event, and backwards intervals are dropped up front. The running sum is
    spread over time slices, which later stages reuse (see
    :mod:`playtrace.operators.ordered`).
    """
    # Both edges of an interval from one pass over the intervals.
    edge_list = F.array(
        F.struct(F.col("start_ms").alias("ts"), F.lit(0).alias("rank"), F.lit(1).alias("delta")),
        F.struct(F.col("end_ms").alias("ts"), F.lit(2).alias("rank"), F.lit(-1).alias("delta")),
    )
    raw_edges = intervals.filter(F.col("start_ms") <= F.col("end_ms")).select("role", F.inline(edge_list))
    edge_cols = []
    for c in events.columns:
        if c == "role":
            edge_cols.append(F.col("role"))
        elif c == "ts_ms":
            edge_cols.append(F.col("ts").alias("ts_ms"))
        else:
            edge_cols.append(F.lit(None).cast(events.schema[c].dataType).alias(c))
    edges = raw_edges.select(*edge_cols, F.col("rank").alias("_rank"), F.col("delta").alias("_delta"))
    merged = events.select("*", F.lit(1).alias("_rank"), F.lit(0).alias("_delta")).unionByName(edges)
    swept = running_aggregates(
        merged,
        keys=["role"],
        order=["ts_ms", "_rank", "line_id", "slot"],
        specs=[Running("_open", "sum", F.col("_delta"))],
        slice_rows=profile.slice_rows,
    )
    return swept.filter(F.col("_rank") == 1).select(*events.columns, BUCKET, (F.col("_open") > 0).alias("is_team"))


def split_streams(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(personal, team)``: the events outside and inside their actor's team intervals."""
    cols = [c for c in tagged.columns if c != "is_team"]
    return tagged.filter(~F.col("is_team")).select(*cols), tagged.filter(F.col("is_team")).select(*cols)


def instance_stays(transitions: DataFrame) -> DataFrame:
    """``instance_id, role, start_ms, end_ms``: from an actor's enter to the next leave of the same instance.

    Further enters during a stay and leaves outside one have no effect; an enter
    without a later leave gives no stay.
    """
    earlier = Window.partitionBy("instance_id", "role").orderBy("ts_ms", "line_id", "slot").rowsBetween(Window.unboundedPreceding, -1)
    # Events up to and including a leave share the number of leaves before them.
    visit = F.coalesce(F.count_if(F.col("kind") == LEAVE).over(earlier), F.lit(0))
    return transitions.withColumn("visit", visit).groupBy("instance_id", "role", "visit").agg(
        F.min(F.when(F.col("kind") == ENTER, F.col("ts_ms"))).alias("start_ms"),
        F.max(F.when(F.col("kind") == LEAVE, F.col("ts_ms"))).alias("end_ms"),
    ).filter("start_ms IS NOT NULL AND end_ms IS NOT NULL").drop("visit")


def time_played_together(stays: DataFrame) -> DataFrame:
    """``role_a, role_b, instances, together_ms`` for actors who were inside a team instance at the same time.

    Team instances have few enters, and a stay needs one of its own, so joining
    the stays of each instance with one another gives few rows for each.
    """
    a = stays.select("instance_id", F.col("role").alias("role_a"), F.col("start_ms").alias("start_a"), F.col("end_ms").alias("end_a"))
    b = stays.select("instance_id", F.col("role").alias("role_b"), F.col("start_ms").alias("start_b"), F.col("end_ms").alias("end_b"))
    shared = F.least("end_a", "end_b") - F.greatest("start_a", "start_b")
    met = a.join(b, "instance_id").filter(F.col("role_a").cast("long") < F.col("role_b").cast("long")).withColumn("shared_ms", shared)
    return (
        met.filter("shared_ms > 0").groupBy("role_a", "role_b", "instance_id").agg(F.sum("shared_ms").alias("shared_ms"))
        .groupBy("role_a", "role_b").agg(F.count(F.lit(1)).alias("instances"), F.sum("shared_ms").alias("together_ms"))
    )
