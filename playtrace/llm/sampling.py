"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` of ``rows``, never more than a tenth above it; all rows if there are no more.

    Rows are chosen by a hash of ``key``, so the same table gives the same sample
    however it is partitioned.
    """
    n = rows.count()
    if n <= most:
        return rows
    cut = int(most / n * 2**32)
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(2**32)) < cut).limit(most + most // 10)


def sample_of_each(rows: DataFrame, by: str, most: int, least: int = 100, key: str = "doc_id") -> DataFrame:
    """Like :func:`bounded_sample`, but with about ``least`` rows or more of each value of ``by``, or all that there are.

    With so many values that these would fill half of the sample, each gets an equal part of that half.
    """
    counts = {row[by]: row["n"] for row in rows.groupBy(by).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    if n <= most:
        return rows
    first = {value: min(count, least, most // (2 * len(counts))) for value, count in counts.items()}
    rest = (most - sum(first.values())) / (n - sum(first.values()))
    cuts = [
        F.lit(x) for value, count in counts.items()
        for x in (value, int((first[value] + (count - first[value]) * rest) / count * 2**32))
    ]
    chosen = F.pmod(F.xxhash64(key), F.lit(2**32)) < F.create_map(*cuts)[F.col(by)].cast("long")
    return rows.filter(chosen).limit(most + most // 10)
