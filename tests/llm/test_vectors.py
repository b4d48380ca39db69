"""Top-k search and hard negatives against all scores worked out one by one, on vectors made up for the tests."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from playtrace.llm import hard_negatives, top_k_search, vector_scan

SCHEMA = "vec_id long, embedding array<float>, label int, score string, id string"


def vectors(spark, n=700, width=10, copies=0, seed=5):
    """Random vectors in a few clusters, many equal ones, and odd rows."""
    r = random.Random(seed)
    centres = [[r.uniform(-0.3, 0.3) for _ in range(width)] for _ in range(4)]
    rows = []
    for i in range(n):
        c = r.randrange(4)
        rows.append((i, [x + r.gauss(0, 0.1) for x in centres[c]], c))
    rows += [(n + i, [0.25] * width, i % 4) for i in range(copies)]
    odd = [None, [], [0.5] * (width - 3), [0.5] * (width + 2), [math.nan] + [0.1] * (width - 1), [math.inf] * width, [None] * width]
    rows += [(10 * (n + copies + i) // 10 * 10, v, 1) for i, v in enumerate(odd)]
    rows += [(-30, [0.2] * width, None), (None, [0.2] * width, 2), (-10, [0.0] * width, 3)]
    return spark.createDataFrame([(i, v, c, "clash", "clash") for i, v, c in rows], SCHEMA).repartition(3)


def usable(df, scale):
    found = []
    for r in df.collect():
        if r.vec_id is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            found.append((r.vec_id, [math.floor(scale * x) for x in r.embedding], r.label))
    return found


def dot(a, b):
    return sum(x * y for x, y in zip(a, b))


def best(rows, k):
    return sorted(rows, key=lambda pair: (-pair[1], pair[0]))[:k]


@pytest.mark.parametrize("copies, most", [(0, 16_384), (400, 9)])
def test_top_k_equals_all_scores(spark, monkeypatch, copies, most):
    monkeypatch.setattr(vector_scan, "BLOCK_ROWS", 128)
    df = vectors(spark, copies=copies)
    queries = df.filter("vec_id % 10 = 0")
    got = defaultdict(list)
    for r in top_k_search.top_k(df, queries, k=7, most_queries=most).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.rank, r.vec_id, r.score))
    rows = usable(df, 1024)
    expected = {
        q: [(n, *pair) for n, pair in enumerate(best([(i, dot(a, b)) for i, b, _ in rows if i != q], 7), 1)]
        for q, a, _ in rows if q % 10 == 0
    }
    assert got == expected


def brute_negatives(rows, positives, negatives):
    out = set()
    for anchor, a, label in rows:
        if anchor % 10:
            continue
        for positive, p in best([(i, dot(a, b)) for i, b, c in rows if c == label and i != anchor], positives):
            near = [(i, dot(a, b)) for i, b, c in rows if c != label]
            near = best([(i, s) for i, s in near if 30 * p <= 100 * s <= 90 * p], negatives)
            out |= {(anchor, positive, n, i, p, s) for n, (i, s) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("copies, most", [(0, 16_384), (400, 9)])
def test_hard_negatives_equal_all_scores(spark, copies, most):
    df = vectors(spark, copies=copies, seed=6)
    got = hard_negatives.mine_hard_negatives(df, df.filter("vec_id % 10 = 0"), positives=3, negatives=4, most_anchors=most)
    rows = [row for row in usable(df, 256) if row[2] is not None]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_negatives(rows, 3, 4)


def test_no_vectors_no_queries(spark):
    df = vectors(spark, n=40)
    none = df.filter("vec_id is null")
    assert top_k_search.top_k(none, df).count() == top_k_search.top_k(df, none).count() == 0
    assert hard_negatives.mine_hard_negatives(none, none).count() == hard_negatives.mine_hard_negatives(df, none).count() == 0


def test_few_rows_give_few_results(spark):
    df = spark.createDataFrame([(0, [1.0], 1), (1, [-1.0], 1), (2, [0.5], 2)], "vec_id long, embedding array<double>, label int")
    got = [tuple(r) for r in top_k_search.top_k(df, df.filter("vec_id = 0"), scale=2).orderBy("rank").collect()]
    assert got == [(0, 1, 2, 2), (0, 2, 1, -4)]
