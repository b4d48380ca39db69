"""Stored segments: JSON lines ``{"role", "mark", "seqs"}`` and their events.

Each ``seqs`` element is ``<epoch ms>@<code>@<payload>``; payloads may contain
``@`` themselves, so only the first two separate fields.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_JSON_SCHEMA = "role string, mark string, seqs array<string>, _corrupt_record string"


@dataclass(frozen=True)
class StoredSegments:
    """``rows``: one row per stored event. ``quarantine``: the JSON values that were unusable."""

    rows: DataFrame
    quarantine: DataFrame


def parse_segment_json(store: DataFrame, json_col: str = "json") -> DataFrame:
    """Parse JSON values into ``role, mark, seqs`` plus ``ok``; other columns pass through."""
    parsed = F.from_json(F.col(json_col), SEGMENT_JSON_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record"})
    keep = [c for c in store.columns]
    out = store.select(*keep, parsed.alias("_seg"))
    ok = (
        F.col("_seg").isNotNull()
        & F.col("_seg._corrupt_record").isNull()
        & F.col("_seg.role").isNotNull()
        & F.col("_seg.seqs").isNotNull()
    )
    return out.select(*keep, F.col("_seg.role").alias("role"), F.col("_seg.mark").alias("mark"),
                      F.col("_seg.seqs").alias("seqs"), ok.alias("ok"))


def read_segments(store: DataFrame, json_col: str = "json") -> StoredSegments:
    """Explode stored segments into one row per event.

    Output rows: ``store_file, role, mark, seq_no, ts_ms, code, payload``, where
    ``seq_no`` is the 0-based position in ``seqs``. A value that is not a
    complete JSON object, or lacks ``role`` or ``seqs``, goes to ``quarantine``
    and gives no rows. Nothing is deduplicated.
    """
    parsed = parse_segment_json(store, json_col)
    good = parsed.filter(F.col("ok"))
    exploded = good.select("store_file", "role", "mark", F.posexplode("seqs").alias("seq_no", "seq"))
    parts = F.split(F.col("seq"), "@", 3)
    rows = exploded.select(
        "store_file",
        "role",
        "mark",
        F.col("seq_no").cast("int").alias("seq_no"),
        F.try_element_at(parts, F.lit(1)).try_cast("long").alias("ts_ms"),
        F.try_element_at(parts, F.lit(2)).alias("code"),
        F.try_element_at(parts, F.lit(3)).alias("payload"),
    )
    quarantine = parsed.filter(~F.col("ok")).select(*[c for c in store.columns])
    return StoredSegments(rows, quarantine)


def whole_segments(store: DataFrame, json_col: str = "json") -> StoredSegments:
    """Like :func:`read_segments`, but with one row per segment: ``stream, role, mark, seqs``.

    The stream is the first folder of ``store_file``.
    """
    parsed = parse_segment_json(store, json_col)
    stream = F.substring_index("store_file", "/", 1)
    rows = parsed.filter("ok").select(stream.alias("stream"), "role", "mark", "seqs")
    return StoredSegments(rows, parsed.filter("NOT ok").select(*store.columns))


def read_segment_history(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a store written by :func:`playtrace.sources.sinks.write_segment_history`: ``store_file, json``."""
    lines = spark.read.schema("json string, stream string").text(path)
    return lines.select(F.concat("stream", F.lit("/")).alias("store_file"), "json")


def read_segment_files(spark: SparkSession, path: str) -> StoredSegments:
    """Read a folder of stored segment JSON lines (as written by :func:`write_segments`)."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    store = lines.select(F.col("_metadata.file_path").alias("store_file"), F.col("value").alias("json"))
    return read_segments(store)
