"""Rings of players whose sales lead in a circle back to the seller.

A ring is a strongly connected component of the table of sales. To find them,
every player learns the least player whose sales lead to them and the least one
that theirs lead to. Where both are the same, the player is in that player's
ring. All others can only share a ring with players who have the same two, so
links between different pairs are dropped and the rest is searched again.

Players are compared in a scrambled order, and what a player's own least one has
learned is taken over at once, so that long chains of sales need few passes.
Neighbours are never gathered: each pass is joins and grouped minimums. There are
many passes, so their joins shuffle both sides: broadcasts would send every
pass's tables through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import Staging, cut_lineage
from ..profile import DEFAULT, Profile


def _joined(left: DataFrame, right: DataFrame, on: Column | str | list[str], how: str = "inner") -> DataFrame:
    """A join that broadcasts neither side."""
    return left.join(right.hint("merge"), on, how)


def _scrambled(number: Column) -> Column:
    """Another long for each long, in no recognisable order; no two get the same one.

    Each step swaps the halves of the number and mixes a hash of one into the other, which can be undone.
    """
    half = F.lit(0xFFFFFFFF)
    for _ in range(2):
        low = number.bitwiseAND(half)
        mixed = F.shiftrightunsigned(number, 32).bitwiseXOR(F.hash(low).cast("long").bitwiseAND(half))
        number = F.shiftleft(low, 32).bitwiseOR(mixed)
    return number


def _extremes(links: DataFrame, staging: Staging) -> DataFrame:
    """``node, before, after``: the least node that leads to each node and the least that it leads to, itself included."""
    ends = F.array(
        F.struct(F.col("a").alias("node"), F.col("a").alias("before"), F.least("a", "b").alias("after")),
        F.struct(F.col("b").alias("node"), F.least("a", "b").alias("before"), F.col("b").alias("after")),
    )
    least = [F.min("before").alias("before"), F.min("after").alias("after")]
    known = staging.keep(links.select(F.inline(ends)).groupBy("node").agg(*least))
    unknown = F.lit(None).cast("long")
    while True:
        forward = _joined(links, known, F.col("a") == F.col("node")).select(F.col("b").alias("node"), "before", unknown.alias("after"))
        backward = _joined(links, known, F.col("b") == F.col("node")).select(F.col("a").alias("node"), unknown.alias("before"), "after")
        told = known.unionByName(forward).unionByName(backward).groupBy("node").agg(*least)
        leaders = known.select(F.col("node").alias("leader"), F.col("before").alias("older"), F.col("after").alias("later"))
        told = _joined(told, leaders.select(F.col("leader").alias("before"), "older"), "before")
        told = _joined(told, leaders.select(F.col("leader").alias("after"), "later"), "after")
        new = staging.keep(told.select("node", F.least("before", "older").alias("before"), F.least("after", "later").alias("after")))
        if not _joined(new, known, ["node", "before", "after"], "left_anti").head(1):
            return new
        known = new


def strongly_connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node on a circle of at least two nodes.

    ``links`` holds pairs of long ids that lead from column ``a`` to column ``b``;
    repeats, self-links and nulls do not matter. ``component`` is the smallest id
    of the nodes that can be reached from the node and lead back to it.
    """
    staging = Staging(links.sparkSession, "circles")
    pairs = links.filter(F.col(a) != F.col(b)).select(F.col(a).alias("a"), F.col(b).alias("b")).distinct()
    left = staging.keep(pairs.select(_scrambled(F.col("a")).alias("a"), _scrambled(F.col("b")).alias("b")))
    names = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().select("id", _scrambled(F.col("id")).alias("node")))
    found = None
    while left.head(1):
        ends = _extremes(left, staging)
        inner = _joined(left, ends.select(F.col("node").alias("a"), "before", "after"), "a")
        inner = _joined(inner, ends.select(F.col("node").alias("b"), "before", "after"), ["b", "before", "after"])
        settled = F.col("before") == F.col("after")
        inner = staging.keep(inner.select("a", "b", "before", settled.alias("settled")))
        circles = cut_lineage(inner.filter("settled").select(F.col("a").alias("node"), F.col("before").alias("leader")).distinct())
        found = circles if found is None else found.unionByName(circles)
        left = staging.keep(inner.filter("NOT settled").select("a", "b"))
        staging.drop_before(last=1)
    staging.drop_before()
    if found is None:
        return names.select(F.col("id").alias("node"), F.col("id").alias("component")).limit(0)
    members = _joined(found, names, "node").select("id", "leader")
    smallest = members.groupBy("leader").agg(F.min("id").alias("component"))
    return _joined(members, smallest, "leader").select(F.col("id").alias("node"), "component")


def trade_sales(events: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """``seller, buyer, sales``: how often one player sold to another; both ids are longs.

    ``events`` as from :func:`playtrace.operators.parse.valid_events`. A line counts only where
    both players are valid.
    """
    role = F.col("role").cast("long")
    lines = events.filter(F.col("code") == profile.trade_sale_code).groupBy("line_id", "ts_ms", "payload").agg(
        F.max(F.when(F.col("slot") == 0, role)).alias("seller"), F.max(F.when(F.col("slot") == 1, role)).alias("buyer"),
        F.count_if(F.col("slot") == 0).alias("copies"),
    )
    return lines.filter("seller IS NOT NULL AND buyer IS NOT NULL").groupBy("seller", "buyer").agg(F.sum("copies").alias("sales"))


def trade_rings(sales: DataFrame) -> DataFrame:
    """``role, ring, ring_size, sales, purchases`` for every player in a ring with another.

    ``sales`` as from :func:`trade_sales`. A ring is named by its smallest player
    id. ``sales`` and ``purchases`` count those within the ring, without sales to oneself.
    """
    sales = cut_lineage(sales)
    rings = cut_lineage(strongly_connected_components(sales, "seller", "buyer"))
    inside = _joined(sales.filter("seller != buyer"), rings.select(F.col("node").alias("seller"), "component"), "seller")
    inside = _joined(inside, rings.select(F.col("node").alias("buyer"), "component"), ["buyer", "component"])
    none = F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.col("seller").alias("node"), F.col("sales").alias("sold"), none.alias("bought")),
        F.struct(F.col("buyer").alias("node"), none.alias("sold"), F.col("sales").alias("bought")),
    )
    traded = inside.select("component", F.inline(sides)).groupBy("component", "node").agg(
        F.sum("sold").alias("sales"), F.sum("bought").alias("purchases"))
    sizes = rings.groupBy("component").agg(F.count(F.lit(1)).alias("ring_size"))
    return _joined(traded, sizes, "component").select(
        F.col("node").cast("string").alias("role"), F.col("component").cast("string").alias("ring"), "ring_size", "sales", "purchases")
