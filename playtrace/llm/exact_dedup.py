"""Exact duplicates by sorting the texts themselves.

Spark samples splitters and range-partitions the documents by content, sorts
each partition outside memory if need be, and so brings equal texts next to one
another, where whole texts are compared. The range key is the text's opening
followed by a 64-bit mark of the whole: it sorts by content, stays short in the
sample, and keeps documents that merely open alike apart.

A text with more copies than an average partition has rows is dealt over as many
slices of its own as it fills; there are fewer such texts than partitions, so
the list of them, and the merging of their slices, stays small at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.workspace import cut_lineage
from .text import sha256_hex


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Of rows with identical texts the one with the largest (or, with
    ``keep="smallest"``, the smallest) id stays; of rows that repeat that id as
    well, one. A null text counts as empty; a null id loses to any other id.
    Other columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).withColumn("mark", F.xxhash64("text"))

    share = max(1.0, rows.count() / parts)
    crowded = (
        rows.groupBy("mark").agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > share)
        .select("mark", F.ceil(F.col("copies") / share).alias("slices"))
    )
    dealt = rows.join(F.broadcast(crowded), "mark", "left").select(
        "doc_id", "text", "mark",
        F.substring("text", 1, 32).alias("opening"),
        F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("slices")), F.lit(0)).alias("slice"),
        F.col("slices").isNotNull().alias("sliced"),
    )

    order = F.col("doc_id").desc_nulls_last() if keep == "largest" else F.col("doc_id").asc_nulls_last()
    copies = Window.partitionBy("opening", "mark", "slice", "text")
    runs = dealt.repartitionByRange("opening", "mark", "slice").select(
        "doc_id", "sliced",
        F.first("doc_id").over(copies.orderBy(order)).alias("keep_id"),
        F.row_number().over(copies.orderBy(order)).alias("place"),
        F.count(F.lit(1)).over(copies).alias("group_size"),
        sha256_hex(F.col("text")).alias("text_sha256"),
    )
    runs = cut_lineage(runs)

    best = F.max("keep_id") if keep == "largest" else F.min("keep_id")
    merged = (
        runs.filter("sliced AND place = 1").groupBy("text_sha256")
        .agg(best.alias("first_id"), F.sum("group_size").alias("all_copies"))
    )
    return runs.join(F.broadcast(merged), "text_sha256", "left").select(
        "doc_id",
        F.coalesce("first_id", "keep_id").alias("keep_id"),
        F.coalesce("all_copies", "group_size").alias("group_size"),
        ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(F.coalesce("first_id", "keep_id"))).alias("kept"),
        "text_sha256",
    )
