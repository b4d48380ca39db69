"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into equal cells. Every shard owns many virtual nodes on it, and
a cell belongs to the next node clockwise. Rows hash to cells by id. Each shard
has a fixed capacity: it first takes rows of its own cells, and what it has no
room for goes on clockwise to the next shard with room. Capacities add up to the
number of rows and differ by one at most, so the balance is exact, and a changed
shard count moves little beyond what the balance asks for.

Only the number of rows in each cell reaches the driver, which decides how many
rows of a cell go where. Spark numbers the rows of each cell and so finds every
row's shard and its place there, without ever gathering a shard.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ring_owners(shards: int, nodes: int, cells: int) -> list[int]:
    """The shard that owns each cell. Nodes that fall on one cell leave it to the lowest shard."""
    placed: dict[int, int] = {}
    for shard in range(shards):
        for node in range(nodes):
            placed.setdefault(zlib.crc32(f"shard {shard} node {node}".encode()) % cells, shard)
    at = sorted(placed)
    return [placed[at[bisect_left(at, cell) % len(at)]] for cell in range(cells)]


def allot(loads: dict[int, int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each cell go: ``cell, first, last, shard, slot`` (ranks from 0; slot of the first)."""
    total = sum(loads.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    pieces, waiting = [], []

    def take(cell: int, first: int, rows: int, shard: int) -> int:
        n = min(rows, room[shard] - used[shard])
        if n:
            pieces.append((cell, first, first + n - 1, shard, used[shard]))
            used[shard] += n
        return n

    for cell in sorted(loads):
        taken = take(cell, 0, loads[cell], owners[cell])
        if taken < loads[cell]:
            waiting.append((cell, taken))
    for cell, first in waiting:
        at = cell
        while first < loads[cell]:
            at = (at + 1) % len(owners)
            first += take(cell, first, loads[cell] - first, owners[at])
    return pieces


def assign_shards(
    docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text", nodes: int = 128, cells: int = 4096
) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1 (null: 1); ``slot`` numbers the rows
    of a shard from 0 without gaps. Row counts of shards differ by one at most.
    Repeated rows are placed one by one; rows without an id share one cell. Other
    columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.col(text_col).cast("binary")
    cell = F.pmod(F.xxhash64(F.col(id_col)), F.lit(cells)).cast("int")
    loads = {r["cell"]: r["count"] for r in docs.select(cell.alias("cell")).groupBy("cell").count().collect()}
    pieces = spark.createDataFrame(
        allot(loads, ring_owners(shards, nodes, cells), shards), "cell int, first long, last long, shard int, slot long"
    )
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.octet_length(text) + 1, F.lit(1)).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
        cell.alias("cell"),
    )
    in_cell = Window.partitionBy("cell").orderBy("doc_id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(in_cell).cast("long") - 1)
    return ranked.join(
        F.broadcast(pieces),
        (ranked["cell"] == pieces["cell"]) & F.col("rank").between(F.col("first"), F.col("last")),
    ).select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot"))
