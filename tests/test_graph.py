from __future__ import annotations

import random

from playtrace.operators.graph import connected_components


def components(spark, links):
    df = spark.createDataFrame(links, "a long, b long")
    return {r.node: r.component for r in connected_components(df).collect()}


def test_long_paths_settle_whatever_the_order_of_ids(spark):
    n = 300
    shuffled = list(range(n))
    random.Random(7).shuffle(shuffled)
    inward = [x for pair in zip(range(n // 2), reversed(range(n // 2, n))) for x in pair]
    for ids in (list(range(n)), shuffled, inward):
        got = components(spark, list(zip(ids, ids[1:])))
        assert got == {i: 0 for i in range(n)}


def test_stars_pairs_repeats_and_nulls(spark):
    links = [(9, i) for i in range(10, 40)] + [(1, 2), (2, 1), (2, 1), (5, 5), (None, 3), (4, None), (-7, 8)]
    expected = {i: 9 for i in range(9, 40)} | {1: 1, 2: 1, -7: -7, 8: -7}
    assert components(spark, links) == expected


def test_no_links(spark):
    assert components(spark, []) == {}
