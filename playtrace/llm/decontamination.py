"""Benchmark passages in training text.

A window is thirteen consecutive words of a benchmark item, or the whole of a
shorter item. Looking up every window of every document would cost a hash for
each word of the corpus. But a window of ``n`` words that occurs in a document
must cover one of the document's consecutive ``(n + 1) // 2``-word pieces, so
only those pieces are looked up among the benchmark's; around each
match all windows of the document are compared word for word. Documents are cut
into parts for that, which overlap so that no window is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import cut_lineage
from .text import sha256_hex, word_count, word_line


def _words(line: Column) -> Column:
    return F.filter(F.split(line, " ", -1), lambda word: word != "")


#: The windows that start at so many words are built in one row.
PART_WORDS = 4096


def _runs(words: Column, length: Column) -> Column:
    """Every ``length`` consecutive words as ``(start, stop, words)``; none if there are fewer."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(
        starts,
        lambda i: F.struct(
            i.alias("start"), (i + length).alias("stop"), F.array_join(F.slice(words, i + 1, length), " ").alias("words")
        ),
    )


def _small(df: DataFrame, most: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most`` rows; else Spark shuffles both sides."""
    return F.broadcast(df) if df.count() <= most else df


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    most_broadcast_rows: int = 500_000,
) -> DataFrame:
    """``doc_id, spans, items`` for every document in which a window occurs.

    ``spans`` holds the word ranges ``[start, stop)`` of all occurrences, ``items``
    the items they come from, sorted as strings. Null texts have no words; null
    ids on either side are left out. Rows that repeat an id are one document with
    the spans of each. An empty table on either side gives an empty result.
    """
    items = benchmark.select(
        F.col(item_col).cast("string").alias("item"), _words(word_line(F.col(item_text_col))).alias("words")
    ).filter("item IS NOT NULL AND size(words) > 0").withColumn("length", F.least(F.size("words"), F.lit(window)))
    lengths = [r["length"] for r in items.select("length").distinct().collect()]
    lines = docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), word_line(F.col(text_col)).alias("line")
    )
    if not lengths:
        return lines.limit(0).select(
            "doc_id", F.expr("cast(array() AS array<struct<start:int,stop:int>>) AS spans"),
            F.expr("cast(array() AS array<string>) AS items"),
        )

    suspects = None
    for size in sorted({(n + 1) // 2 for n in lengths}):
        known = cut_lineage(
            items.filter(F.floor((F.col("length") + 1) / 2) == size)
            .select(F.explode(_runs(F.col("words"), F.lit(size))).alias("run"))
            .select(F.xxhash64("run.words").alias("piece")).distinct()
        )
        pieces = F.regexp_extract_all(F.ltrim("line"), F.lit(f"(?:[^ ]+ ){{{size}}}"), F.lit(0))
        found = lines.select(
            "doc_id", F.posexplode(F.transform(pieces, lambda piece: F.xxhash64(F.rtrim(piece)))).alias("n", "piece")
        ).join(_small(known, most_broadcast_rows), "piece").select("doc_id", (F.col("n") * size).alias("word"))
        suspects = found if suspects is None else suspects.unionByName(found)

    windows = cut_lineage(
        items.select("item", F.explode(_runs(F.col("words"), F.col("length"))).alias("run"))
        .groupBy(F.col("run.words").alias("words")).agg(F.collect_set("item").alias("items"))
    )
    # A window that covers a piece starts at the piece's first word or a few words before it.
    reach = max(lengths) - 1
    first, last = (F.floor(word / PART_WORDS).cast("int") for word in (F.greatest(F.col("word") - reach, F.lit(0)), F.col("word")))
    suspects = suspects.groupBy("doc_id").agg(F.array_union(F.collect_set(first), F.collect_set(last)).alias("parts"))
    texts = lines.join(suspects, "doc_id").select("doc_id", "parts", _words(F.col("line")).alias("words"))
    parts = F.transform("parts", lambda n: F.struct(
        (n * PART_WORDS).alias("at"), F.slice("words", n * PART_WORDS + 1, PART_WORDS + reach).alias("words")))
    runs = F.flatten(F.array(*[_runs(F.col("words"), F.lit(n)) for n in lengths]))
    return (
        texts.select("doc_id", F.inline(parts)).select("doc_id", "at", F.inline(runs))
        .select("doc_id", (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("stop")).alias("stop"), "words")
        .join(_small(windows, most_broadcast_rows), "words")
        .groupBy("doc_id").agg(
            F.collect_set(F.struct("start", "stop")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )


def covered_words(spans: Column) -> Column:
    """Number of words inside at least one span."""
    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, span: F.struct(
            F.greatest(seen["end"], span["stop"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), span["stop"] - F.greatest(span["start"], seen["end"]))).alias("n"),
        ),
        lambda seen: seen["n"],
    )


def contamination(docs: DataFrame, benchmark: DataFrame, one_in: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` for every row of ``docs``.

    A document is contaminated when at least one word in ``one_in`` lies inside an
    occurrence of a benchmark window. ``items_sha256`` is taken of the found item
    ids, sorted as strings and joined by commas.
    """
    found = find_benchmark_passages(docs, benchmark, id_col, text_col).select(
        F.col("doc_id").alias("found_id"), covered_words(F.col("spans")).alias("hit"), "items"
    )
    rows = docs.select(F.col(id_col).alias("doc_id"), word_count(word_line(F.col(text_col))).alias("n_words"))
    hit = F.coalesce("hit", F.lit(0)).cast("long")
    return rows.join(found, F.col("doc_id") == F.col("found_id"), "left").select(
        "doc_id", "n_words", hit.alias("n_hit"),
        F.when(F.col("items").isNotNull(), F.size("items")).otherwise(0).cast("long").alias("n_items"),
        sha256_hex(F.coalesce(F.array_join("items", ","), F.lit(""))).alias("items_sha256"),
        ((hit > 0) & (hit * one_in >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without its contaminated documents; all columns stay. Rows without an id stay."""
    bad = contamination(docs, benchmark, id_col=id_col, text_col=text_col).filter("contaminated AND doc_id IS NOT NULL").select("doc_id")
    return docs.join(bad, docs[id_col] == bad["doc_id"], "left_anti")
