"""The actor lookup: which payload fields of each event code hold actor ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..profile import DEFAULT, Profile

LOOKUP_SCHEMA = "code string, field_index int"


class InvalidLookupError(ValueError):
    """The actor lookup has a row the job cannot use."""


def validate_lookup(lookup: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Check the lookup and return it, broadcast-hinted when it is small enough.

    Fails when a code is null or a position is null or negative. One small
    aggregate both validates and measures the table; the broadcast hint is only
    given when the measured row count is within ``profile.lookup_broadcast_max_rows``,
    otherwise joins against it fall back to a shuffle.
    """
    lookup = lookup.select(F.col("code").cast("string").alias("code"), F.col("field_index").cast("int").alias("field_index"))
    stats = lookup.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("code").isNull()).alias("null_codes"),
        F.count_if(F.col("field_index").isNull()).alias("null_positions"),
        F.count_if(F.col("field_index") < 0).alias("negative_positions"),
    ).first()
    problems = {k: stats[k] for k in ("null_codes", "null_positions", "negative_positions") if stats[k]}
    if problems:
        detail = ", ".join(f"{v} {k.replace('_', ' ')}" for k, v in problems.items())
        raise InvalidLookupError(f"actor lookup has unusable rows: {detail}")
    if stats["rows"] <= profile.lookup_broadcast_max_rows:
        return F.broadcast(lookup)
    return lookup


def read_actor_lookup(spark: SparkSession, path: str, profile: Profile = DEFAULT) -> DataFrame:
    """Read a headerless ``code,position`` CSV (extra columns ignored) and validate it."""
    raw = spark.read.schema(LOOKUP_SCHEMA).option("header", "false").option("mode", "PERMISSIVE").csv(path)
    return validate_lookup(raw, profile)


def read_lookup_table(spark: SparkSession, path: str, profile: Profile = DEFAULT) -> DataFrame:
    """Read the lookup from a Parquet table with ``code`` and ``field_index`` columns and validate it."""
    return validate_lookup(spark.read.parquet(path).select("code", "field_index"), profile)
