"""Sets of query vectors against every vector of a table, in blocks.

The table stays where it is: each task reads its own part once, in blocks of a
fixed number of rows, and keeps the best rows for each query. The queries come
to the tasks by broadcast, a portion of bounded size at a time, so a larger
query set costs more scans and not more memory. Only the best rows of each task
are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a table that are scored together.
BLOCK_ROWS = 2048


def padded(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix: cut after ``width`` components or filled up with zeros, nulls as NaN."""
    offsets = column.offsets.to_numpy()
    lengths = np.diff(offsets)
    values = column.values[offsets[0] : offsets[-1]].cast(pa.float64()).to_numpy(zero_copy_only=False)
    whole = np.zeros((len(lengths), max(width, int(lengths.max(initial=0)))))
    whole[np.arange(whole.shape[1]) < lengths[:, None]] = values
    whole[~np.isfinite(whole).all(axis=1), :width] = np.nan
    return whole[:, :width]


def whole_numbers(column: pa.Array, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """``(usable, components)``: which vectors have only finite components, and these times ``scale``, rounded down."""
    rows = padded(column, width)
    usable = np.isfinite(rows).all(axis=1) & column.is_valid().to_numpy(zero_copy_only=False)
    return usable, np.floor(scale * rows[usable]).astype(np.int64)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of :data:`BLOCK_ROWS` at most."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.slice(start, BLOCK_ROWS)


class Leaders:
    """The ``k`` items with the highest scores for each query; of equal scores the smaller items."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query = self.item = self.score = np.empty(0, np.int64)
        #: What a further item must score at least to matter, for each query.
        self.floor = np.full(queries, np.iinfo(np.int64).min)

    def add(self, query: np.ndarray, item: np.ndarray, score: np.ndarray) -> None:
        query, item, score = (
            np.concatenate(pair) for pair in ((self.query, query), (self.item, item), (self.score, score))
        )
        order = np.lexsort((item, -score, query))
        query, item, score = query[order], item[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        stays = place < self.k
        self.query, self.item, self.score = query[stays], item[stays], score[stays]
        last = place == self.k - 1
        self.floor[query[last]] = score[last]

    def add_best(self, first: int, scores: np.ndarray, allowed: np.ndarray, items: np.ndarray) -> None:
        """Add the allowed entries of a matrix of scores, whose rows are the queries from ``first`` on."""
        floor = self.floor[first : first + len(scores), None]
        hopeful = allowed & (scores >= floor)
        if hopeful.sum() > 4 * self.k * len(scores) and self.k < scores.shape[1]:
            ranked = np.where(hopeful, scores, np.iinfo(scores.dtype).min)
            hopeful &= scores >= np.partition(ranked, -self.k, axis=1)[:, -self.k, None]
        query, row = np.nonzero(hopeful)
        self.add(query + first, items[row], scores[query, row].astype(np.int64))


def scan_in_portions(
    vectors: DataFrame,
    queries: DataFrame,
    scan: Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    most_queries: int,
) -> DataFrame:
    """Run ``scan(portion, batches)`` in every task of ``vectors``, for one portion of ``queries`` after another.

    ``queries`` has a column ``id`` without repeats. A portion holds about
    ``most_queries`` of them, chosen by a hash of ``id``.
    """
    context = vectors.sparkSession.sparkContext
    parts = max(1, math.ceil(queries.count() / most_queries))

    def results(part: int) -> DataFrame:
        portion = context.broadcast(queries.filter(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow())
        return vectors.mapInArrow(lambda batches: scan(portion.value, batches), schema)

    return reduce(DataFrame.unionAll, [results(part) for part in range(parts)])


def ranked(found: DataFrame, by: list[str], k: int, score: str, item: str) -> DataFrame:
    """The ``k`` best rows of all tasks for each query, with their ``rank`` from 1 on."""
    best_first = Window.partitionBy(*by).orderBy(F.desc(score), item)
    return found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
