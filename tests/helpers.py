from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from playtrace.plans.chain import SegmentChain
from playtrace.profile import Profile
from playtrace.sources.logs import log_lines
from playtrace.sources.lookup import validate_lookup


def rows(df: DataFrame) -> Counter:
    def norm(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v

    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def chain_from_lines(spark: SparkSession, lines: list[str], lookup: list[tuple[str, int]], profile: Profile) -> SegmentChain:
    raw = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")
    lk = validate_lookup(spark.createDataFrame(lookup, "code string, field_index int"), profile)
    return SegmentChain(log_lines(raw), lk, profile)
