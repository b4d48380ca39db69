"""Connected components of a link table, and companion clusters of players.

Components are found by alternating two steps on the link table: each node
hands its larger neighbours to its smallest one, then its smaller neighbours
likewise. Every component shrinks to a star around its smallest node in a number
of rounds that grows with the logarithm of its size, whatever the order of its
ids, so no round limit is needed. A node's neighbours are never gathered: each
step is a grouped minimum and a join, which adaptive execution splits when one
node has a large share of the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import Staging, cut_lineage
from .teams import ENTER


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    nearest = both.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
    return (
        both.join(nearest, "high")
        .filter(F.col("low") > F.col("high"))
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    nearest = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(nearest, "high").filter(F.col("low") != F.col("least"))
    return (
        moved.select(F.col("low").alias("high"), F.col("least").alias("low"))
        .unionByName(nearest.select("high", F.col("least").alias("low")))
        .distinct()
    )


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node that has a link to another one.

    ``links`` holds pairs of long ids in columns ``a`` and ``b``; direction,
    repeats, self-links and nulls do not matter. ``component`` is the smallest id
    that can be reached. Nodes without links do not appear.
    """
    staging = Staging(links.sparkSession, "components")
    current = staging.keep(
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))")).first()
        if state == seen:
            break
        seen = state
        current = staging.keep(_small_star(staging.keep(_large_star(current))))
        staging.drop_before(last=1)
    stars = cut_lineage(current)
    staging.drop_before()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def companion_components(transitions: DataFrame) -> DataFrame:
    """``role, component, size`` for every player with a team enter.

    Players are linked when they entered the same team instance. Each is linked
    to the smallest player id of the instance, not to every other player, so a
    busy instance costs its member count. ``transitions`` as from
    :func:`playtrace.operators.teams.team_transitions`.
    """
    members = cut_lineage(
        transitions.filter(F.col("kind") == ENTER)
        .select("instance_id", F.col("role").cast("long").alias("node"))
        .distinct()
    )
    first = members.groupBy("instance_id").agg(F.min("node").alias("first"))
    components = connected_components(members.join(first, "instance_id"), "node", "first")
    labels = (
        members.select("node").distinct().join(components, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        F.col("node").cast("string").alias("role"),
        F.col("component").cast("string").alias("component"),
        F.col("size").cast("long").alias("size"),
    )
