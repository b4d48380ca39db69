"""Play sessions: runs of an actor's events without a long pause between them.

Sessions are built from spans ``role, start_ms, end_ms, events``. An event is a
span of its own, and sessions are spans too, so those of one part of a log can be
joined with the next part's events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE_MS = 30 * 60 * 1000
SPAN_SCHEMA = "role string, start_ms bigint, end_ms bigint, events bigint"


def event_spans(events: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """One span for all events of an actor within the same ``pause_ms`` of the clock.

    Such events always share a session, so even the busiest actor gives few spans.
    """
    return events.groupBy("role", F.floor(F.col("ts_ms") / pause_ms).alias("part")).agg(
        F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"), F.count(F.lit(1)).alias("events")
    ).drop("part")


def join_spans(spans: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """Sessions: spans joined wherever one starts no more than ``pause_ms`` after the end of all before it."""
    ordered = Window.partitionBy("role").orderBy("start_ms", "end_ms")
    before = F.max("end_ms").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    cut = F.coalesce((F.col("start_ms") - before > pause_ms).cast("int"), F.lit(0))
    return (
        spans.withColumn("cut", cut)
        .withColumn("session", F.sum("cut").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("role", "session")
        .agg(F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("events").alias("events"))
        .drop("session")
    )
