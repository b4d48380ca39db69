"""Courses of play: sequences of event codes that many segments share.

Spark's PrefixSpan does the search. It grows patterns from frequent codes and
follows each only through the segments that contain it, so patterns of any
length are found without listing candidates.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import cut_lineage
from .segments import ORDER

_ANY_LENGTH = 2**31 - 1


def segment_codes(segmented: DataFrame) -> DataFrame:
    """``role, segment_no, codes``: the event codes of each segment in time order, without their payloads."""
    events = F.array_sort(F.collect_list(F.struct(*ORDER, "code")))
    return segmented.groupBy("role", "segment_no").agg(events.alias("_events")).select(
        "role", "segment_no", F.transform("_events", lambda e: e["code"]).alias("codes")
    )


def frequent_patterns(courses: DataFrame, percent: int = 10) -> DataFrame:
    """``pattern, length, segments, support`` for every pattern that at least ``percent`` of the rows of ``courses`` contain.

    ``courses`` has one array ``codes`` a row. A row contains a pattern when the
    pattern's codes occur in it in that order, with or without others between;
    it counts once for each pattern. Equal rows count separately. No rows give no
    patterns.
    """
    sequences = cut_lineage(courses.select(F.transform("codes", lambda code: F.array(code)).alias("sequence")))
    total = sequences.count()
    # A share is a rounded number, so ask for slightly less and compare whole numbers afterwards.
    miner = PrefixSpan(minSupport=max(percent / 100 - 1e-9, 0.0), maxPatternLength=_ANY_LENGTH)
    found = miner.findFrequentSequentialPatterns(sequences).filter(100 * F.col("freq") >= percent * total)
    codes = F.flatten("sequence")
    return found.filter(F.size(codes) > 0).select(
        F.array_join(codes, ">").alias("pattern"), F.size(codes).alias("length"), F.col("freq").alias("segments"),
        (F.col("freq") / F.lit(max(total, 1))).alias("support"),
    )
