"""The vectors with the highest inner products, found without random access.

The components of the vectors form sorted lists, one for each component. They
are read in step, from the end that suits the sign of the query's component. A
component that was read is known; one that was not cannot be better than the
last value read from its list, nor worse than the list's far end. This gives
every candidate an upper and a lower bound of its score. Once few candidates
have an upper bound that reaches the k-th best lower bound, no other one can
qualify: reading stops, and the final scores of these few are worked out.

Each task holds the lists of a block of candidates at a time. The k best scores
of earlier blocks serve as lower bounds for later ones. Bounds of many queries
come from one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .vector_scan import Leaders, blocks, ranked, scan_in_portions, whole_numbers

#: Queries whose bounds are worked out together.
_TOGETHER = 512
#: Share of each list that is still unread after each round.
_UNREAD = (1 / 2, 1 / 4, 1 / 8, 0)
_PAIRS_AT_ONCE = 65_536


def _candidates(rows: np.ndarray, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int):
    """``(query, row)`` of all pairs that may be among the ``k`` best of their query.

    ``own`` marks pairs that do not count; ``floor`` has a score that ``k`` other
    rows are known to reach, for each query.
    """
    lists = np.sort(rows, axis=0)
    n = len(rows)
    upward, downward = np.maximum(queries, 0), np.minimum(queries, 0)
    pending = np.arange(len(queries))
    found = []
    for share in _UNREAD:
        unread = int(n * share)
        top, bottom = lists[unread], lists[n - 1 - unread]
        plus, minus = upward[pending], downward[pending]
        upper = plus @ np.maximum(rows, top).T + minus @ np.minimum(rows, bottom).T
        lower = plus @ np.where(rows >= top, rows, lists[0]).T + minus @ np.where(rows <= bottom, rows, lists[-1]).T
        upper[own[pending]] = lower[own[pending]] = -np.inf
        reached = floor[pending]
        if k <= n:
            reached = np.maximum(reached, np.partition(lower, n - k, axis=1)[:, n - k])
        # Sums beyond 2**53 are rounded; the margin covers that.
        hopeful = upper >= (reached - 1e-12 * np.abs(reached))[:, None]
        hopeful &= ~own[pending]
        done = (hopeful.sum(axis=1) <= 4 * k) | (unread == 0)
        query, row = np.nonzero(hopeful & done[:, None])
        found.append((pending[query], row))
        pending = pending[~done]
        if not len(pending):
            break
    return tuple(np.concatenate(side) for side in zip(*found))


def _search(portion: pa.Table, batches: Iterator[pa.RecordBatch], k: int, scale: int) -> Iterator[pa.RecordBatch]:
    vectors = portion["vector"].combine_chunks()
    width = int(np.diff(vectors.offsets.to_numpy()).max(initial=0))
    usable, queries = whole_numbers(vectors, width, scale)
    query_ids = portion["id"].to_numpy()[usable]
    best = Leaders(len(queries), k)
    for block in blocks(batches) if len(queries) else ():
        usable, rows = whole_numbers(block["vector"], width, scale)
        ids = block["id"].to_numpy()[usable]
        for start in range(0, len(queries), _TOGETHER) if len(rows) else ():
            some = queries[start : start + _TOGETHER]
            own = query_ids[start : start + _TOGETHER, None] == ids
            floor = best.floor[start : start + _TOGETHER].astype(float)
            query, row = _candidates(rows.astype(float), some.astype(float), own, floor, k)
            for at in range(0, len(query), _PAIRS_AT_ONCE):
                q, r = query[at : at + _PAIRS_AT_ONCE], row[at : at + _PAIRS_AT_ONCE]
                best.add(q + start, ids[r], np.einsum("ij,ij->i", some[q], rows[r]))
    yield pa.RecordBatch.from_arrays(
        [pa.array(query_ids[best.query]), pa.array(best.item), pa.array(best.score)], ["query_id", "vec_id", "score"]
    )


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    most_queries: int = 16_384,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``vectors`` with the highest scores for each query.

    The score is the inner product after each component has been multiplied by
    ``scale`` and rounded down; it must fit into 64 bits. Equal scores are ranked
    by the smaller id. Rows with the query's own id are no results. Rows whose id
    or vector is null, or that have a null or non-finite component, take no part;
    a shorter vector counts as ending in zeros. Of query rows that repeat an id,
    the one with the smallest vector counts; repeated rows of ``vectors`` count
    each time. Other columns are ignored. ``most_queries`` queries are broadcast at once.
    """
    asked = queries.filter(F.col(vector_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(
        F.col(id_col).cast("long").alias("id")).agg(F.min(vector_col).alias("vector"))
    rows = vectors.filter(F.col(vector_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    found = scan_in_portions(
        rows, asked, lambda portion, batches: _search(portion, batches, k, scale),
        "query_id long, vec_id long, score long", most_queries)
    return ranked(found, ["query_id"], k, "score", "vec_id").select("query_id", "rank", "vec_id", "score")
