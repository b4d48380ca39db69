"""A lasting store of segments: merging runs into it, and auditing it against a fresh run.

Segments can hold many thousands of events, so they are matched by a digest of
their full content; the arrays themselves are moved once and never sorted by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import utc_day
from ..plans.workspace import cut_lineage

SEGMENT = ["stream", "role", "mark", "seqs"]
STORED, NEW, BOTH = "stored", "new", "both"
SAME, CHANGED, ONLY_STORED, ONLY_FRESH = "same", "changed", "only_stored", "only_fresh"


def segment_digest(*columns: str) -> Column:
    """SHA-256 of the columns' JSON form, in which null, the empty text and every order of events differ."""
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def _sides(stored: DataFrame, fresh: DataFrame, *columns: str) -> DataFrame:
    return stored.select(*columns, F.lit(True).alias("is_stored")).unionByName(
        fresh.select(*columns, F.lit(False).alias("is_stored"))
    )


def merge_segments(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Every distinct segment of both sides once, with ``source``: ``stored``, ``new`` or ``both``.

    Both inputs have ``stream, role, mark, seqs``. Segments are the same only if
    all four agree exactly. Merging the same segments again adds no row.
    """
    merged = _sides(stored, new, *SEGMENT).groupBy(segment_digest(*SEGMENT).alias("digest")).agg(
        F.any_value(F.struct(*SEGMENT)).alias("segment"),
        F.bool_or("is_stored").alias("was_stored"), F.bool_and("is_stored").alias("only_stored"),
    )
    source = F.when(F.col("only_stored"), STORED).when(F.col("was_stored"), BOTH).otherwise(NEW)
    return merged.select("segment.*", source.alias("source"))


def first_event_ms(seqs: Column) -> Column:
    """The time of a segment's first event, or null if there is none that can be read."""
    return F.split_part(F.get(seqs, F.lit(0)), F.lit("@"), F.lit(1)).try_cast("long")


def reconcile_segments(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Compare two sets of segments for each stream, role and start.

    Both inputs have ``stream, role, mark, seqs``; segments without a readable
    start are left out. Counts are of distinct segments and of distinct events, so
    repeated rows change nothing. ``status`` is ``same`` if both sides hold the same
    segments, ``changed`` if both hold some, else it names the only side that does.
    """
    key = ["stream", "role", "start_ms"]
    sides = _sides(stored, fresh, *SEGMENT).withColumn("start_ms", first_event_ms(F.col("seqs"))).filter("start_ms IS NOT NULL")
    in_stored, in_fresh = F.bool_or("is_stored").alias("in_stored"), F.bool_or(~F.col("is_stored")).alias("in_fresh")
    distinct = cut_lineage(
        sides.groupBy(*key, segment_digest("mark", "seqs").alias("digest")).agg(F.any_value("seqs").alias("seqs"), in_stored, in_fresh)
    )
    segments = distinct.groupBy(*key).agg(
        F.count_if("in_stored").alias("stored_segments"), F.count_if("in_fresh").alias("fresh_segments"),
        F.bool_and(F.col("in_stored") & F.col("in_fresh")).alias("all_common"),
    )
    events = (
        distinct.select(*key, "in_stored", "in_fresh", F.explode("seqs").alias("event"))
        .groupBy(*key, "event").agg(F.bool_or("in_stored").alias("in_stored"), F.bool_or("in_fresh").alias("in_fresh"))
        .groupBy(*key).agg(
            F.count_if("in_stored").alias("stored_events"), F.count_if("in_fresh").alias("fresh_events"),
            F.count_if(F.col("in_stored") & F.col("in_fresh")).alias("common_events"),
        )
    )
    status = (
        F.when(F.col("all_common"), SAME).when(F.col("fresh_segments") == 0, ONLY_STORED)
        .when(F.col("stored_segments") == 0, ONLY_FRESH).otherwise(CHANGED)
    )
    return segments.join(events, key).select(
        "stream", "role", "start_ms", utc_day(F.col("start_ms")).alias("day"), "stored_segments", "fresh_segments",
        "stored_events", "fresh_events", "common_events", status.alias("status"),
    )
