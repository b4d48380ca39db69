from __future__ import annotations

import random

from playtrace.operators.trade import strongly_connected_components, trade_rings

from .helpers import rows


def reached(links, start):
    seen, open_nodes = set(), [start]
    while open_nodes:
        node = open_nodes.pop()
        for a, b in links:
            if a == node and b not in seen:
                seen.add(b)
                open_nodes.append(b)
    return seen


def plain_components(links):
    links = {(a, b) for a, b in links if a is not None and b is not None and a != b}
    reach = {n: reached(links, n) for pair in links for n in pair}
    shared = {n: {m for m in reach[n] if n in reach[m]} for n in reach}
    return {n: min(group) for n, group in shared.items() if len(group) > 1}


def components(spark, links):
    return {r.node: r.component for r in strongly_connected_components(spark.createDataFrame(links, "a long, b long")).collect()}


def test_random_links_equal_a_plain_search(spark):
    draw = random.Random(3)
    links = [(draw.randrange(60), draw.randrange(60)) for _ in range(75)] + [(100, 101), (101, 100), (5, 5), (None, 3), (4, None)]
    expected = plain_components(links)
    assert len(set(expected.values())) > 1
    assert components(spark, links) == expected


def test_a_long_circle_and_a_long_chain(spark):
    circle = [(i, (i + 1) % 50) for i in range(50)]
    chain = [(i, i + 1) for i in range(1000, 1050)]
    assert components(spark, circle + chain + [(7, 1000)]) == {i: 0 for i in range(50)}


def test_no_circle(spark):
    assert components(spark, []) == {}
    assert components(spark, [(1, 2), (2, 3), (1, 3), (4, 4)]) == {}


def test_rings_count_sales_within_them(spark):
    # Made-up sales: a ring of three, one of two, a sale between them, one to oneself and one to an outsider.
    sales = [(10, 9, 2), (9, 300, 1), (300, 10, 4), (10, 300, 1), (1, 2, 5), (2, 1, 1), (2, 9, 7), (9, 9, 8), (300, 77, 3)]
    df = spark.createDataFrame(sales, "seller long, buyer long, sales long")
    assert rows(trade_rings(df)) == {
        ("9", "9", 3, 1, 2): 1, ("10", "9", 3, 3, 4): 1, ("300", "9", 3, 4, 2): 1, ("1", "1", 2, 5, 1): 1, ("2", "1", 2, 1, 5): 1}
    turned = df.selectExpr("buyer AS seller", "seller AS buyer", "sales")
    assert rows(trade_rings(turned).select("role", "ring", "ring_size", "purchases", "sales")) == rows(trade_rings(df))


def test_rings_are_found_without_broadcasts(spark):
    found = strongly_connected_components(spark.createDataFrame([(1, 2), (2, 1), (2, 3)], "a long, b long"))
    assert rows(found) == {(1, 1): 1, (2, 1): 1}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
