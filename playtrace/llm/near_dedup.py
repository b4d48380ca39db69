"""Near-duplicate documents by tensored MinHash banding.

A document is the set of its word shingles. Ordinary banding needs new minhashes
for every table. Here two small collections of minhash groups are made, and each
pair of one group from either forms a table key: ``n`` groups on each side give
``n * n`` keys, for ``2 * n`` groups' worth of minhashes.

Documents that share a key are candidates. In each bucket all members are first
compared with one of them, and with another one in other buckets. That joins the
bulk of every family of copies without comparing all its pairs. What remains are
pairs within a bucket but in different families. Most of these are settled by a
parity sketch, in which each shingle flips one bit: sets whose sketches differ in
``d`` bits differ in ``d`` shingles at least. All others are compared, so no
candidate pair is left undecided. Each comparison uses the full sets. A pair that
shares several keys is looked at under the first of them only: as keys are pairs
of groups, that is the first group shared on either side.

Documents with equal sets count as one from the start, so exact copies, however
many, cost one row each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..plans.workspace import Staging, cut_lineage

#: Minhashes in a group, and groups on each side of a key.
GROUP, GROUPS = 2, 8
_MINHASHES = 2 * GROUP * GROUPS
#: 64-bit words in a parity sketch.
SKETCH = 32
#: How many orders of the ids choose the members that speak for buckets.
ORDERS = 16

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SCALE = _RANDOM.integers(0, 2**63, _MINHASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(size - 1, base, np.uint64))))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``words`` words; a shorter text is one shingle.

    Words are split at ASCII white space after A-Z were lower-cased.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    words = min(words, len(found))
    data = np.frombuffer(b" ".join(found) + b" ", np.uint8)
    size = 1 << int(len(data)).bit_length()
    # Hash of bytes i..j: the difference of running sums, scaled back to position 0.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _powers(_BASE, size)[: len(data)])))
    stops = np.flatnonzero(data == 32) + 1
    starts = np.concatenate((np.zeros(1, np.int64), stops[:-1]))[: len(stops) - words + 1]
    back = _powers(pow(_BASE, -1, 2**64), size)[starts]
    return np.unique(_mix((sums[stops[words - 1 :]] - sums[starts]) * back))


def minhashes(shingles: np.ndarray, block: int = 1 << 14) -> np.ndarray:
    """The smallest value of every hash function, taken block by block so that long texts need no more memory."""
    least = [
        (_SCALE[:, None] * shingles[None, at : at + block]).min(axis=1) for at in range(0, len(shingles), block)
    ]
    return _mix(np.min(least, axis=0))


def group_marks(signature: np.ndarray) -> np.ndarray:
    """One number for each of the ``2 * GROUPS`` groups of minhashes."""
    groups = signature.reshape(2 * GROUPS, GROUP)
    mixed = groups[:, 0]
    for k in range(1, GROUP):
        mixed = _mix(mixed * np.uint64(_BASE) + groups[:, k])
    return _mix(mixed + np.arange(2 * GROUPS, dtype=np.uint64))


def table_keys(marks: np.ndarray) -> np.ndarray:
    """The ``GROUPS * GROUPS`` table keys: each group of the first half with each of the second."""
    return _mix(marks[:GROUPS, None] * np.uint64(_BASE) + marks[None, GROUPS:]).ravel()


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    odd = np.bincount((shingles % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signatures(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for node, text in zip(batch["node"], batch["text"]):
                found = shingle_set(text, words)
                if not len(found):
                    rows.append((node, 0, 0, 0, None, None, None))
                    continue
                marks = group_marks(minhashes(found))
                rows.append((
                    node, len(found), _signed(int(found.sum())), _signed(int(np.bitwise_xor.reduce(_mix(found)))),
                    parity_sketch(found), marks.view(np.int64), table_keys(marks).view(np.int64),
                ))
            yield pd.DataFrame(rows, columns=["node", "n", "sum", "xor", "sketch", "marks", "keys"])

    return run


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def _sets(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "id": batch["node"], "set": [shingle_set(text, words).view(np.int64) for text in batch["text"]],
            })

    return run


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked when their shingle sets share at least ``percent`` per
    cent of their union. ``component_id`` is the smallest id reachable over any
    number of links, and ``kept`` marks the document that bears it. A text of
    fewer words than a shingle is one shingle; a null text, or one without words,
    has none and is linked with nothing. Rows that repeat an id are one document
    for linking; each gets its row. A row without an id is kept and unlinked.
    """
    staging = Staging(docs.sparkSession, "near-dedup")
    texts = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).alias("text"))
    signed = cut_lineage(
        texts.mapInPandas(
            _signatures(words), "node long, n long, sum long, xor long, sketch array<long>, marks array<long>, keys array<long>"
        )
    )
    linkable = signed.filter("n > 0 AND node IS NOT NULL")

    # The smallest id stands for all documents with the same set.
    same_set = ["n", "sum", "xor"]
    heads = staging.keep(linkable.groupBy(*same_set).agg(F.min("node").alias("head")))
    measured = staging.keep(
        linkable.join(heads.select(F.col("head").alias("node")), "node", "left_semi").dropDuplicates(["node"])
    )
    keyed = measured.select("node", F.posexplode("keys").alias("place", "key"))
    facts = measured.select("node", "n", "sketch")

    # One member speaks for its bucket: the first in one of a few orders of the ids, which the key selects.
    order = F.xxhash64(F.pmod("key", F.lit(ORDERS)))
    buckets = keyed.groupBy("key").agg(
        F.min(F.col("node").bitwiseXOR(order)).alias("first"), F.count(F.lit(1)).alias("size")
    ).filter("size > 1").select("key", "size", F.col("first").bitwiseXOR(order).alias("first"))
    marks = [f"mark{i}" for i in range(2 * GROUPS)]
    shared = staging.keep(keyed.join(buckets, "key"))
    sets = staging.keep(
        texts.join(shared.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])
        .mapInPandas(_sets(words), "id long, set array<long>")
    )
    other_facts = facts.toDF("other", "other_n", "other_sketch")
    # One loop over the words: spelled out for every word, the generated method is too long for the JVM to compile.
    differ = F.aggregate(
        F.zip_with("sketch", "other_sketch", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, bits: total + bits
    )
    close = (
        (100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n"))
        & ((100 + percent) * differ <= (100 - percent) * (F.col("n") + F.col("other_n")))
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        common = F.size(F.array_intersect("set", "other_set"))
        return staging.keep(
            pairs.join(sets.toDF("node", "set"), "node").join(sets.toDF("other", "other_set"), "other")
            .filter(100 * common >= percent * (F.size("set") + F.size("other_set") - common)).select("node", "other")
        )

    to_first = shared.filter("node != first").select("node", F.col("first").alias("other")).distinct()
    stars = confirmed(
        to_first.join(facts, "node").join(other_facts, "other").filter(close).select("node", "other")
    )
    families = connected_components(stars, "node", "other")

    # Buckets of two are decided. In larger ones, members of different families are left to compare.
    members = shared.filter("size > 2").select("key", "place", "node").join(families, "node", "left").select(
        "key", "place", "node", F.coalesce("component", "node").alias("family")
    )
    members = staging.keep(members)
    divided = members.groupBy("key").agg(F.min("family").alias("low"), F.max("family").alias("high")).filter("low < high")
    members = staging.keep(
        members.join(divided.select("key"), "key", "left_semi")
        .join(measured.select("node", "n", "sketch", *[F.col("marks")[i].alias(mark) for i, mark in enumerate(marks)]), "node")
    )
    others = members.drop("place").select(*[F.col(c).alias(c if c == "key" else f"other_{c}") for c in members.columns if c != "place"])
    # Which groups the key is made of; an earlier one in common means that the pair has an earlier key in common.
    at = [F.floor(F.col("place") / GROUPS), F.col("place") % GROUPS + GROUPS]
    seen_before = reduce(
        Column.__or__, [(at[i // GROUPS] > i) & (F.col(mark) == F.col(f"other_{mark}")) for i, mark in enumerate(marks)]
    )
    rest = confirmed(
        members.join(others, "key").filter((F.col("family") < F.col("other_family")) & ~seen_before & close)
        .select("node", F.col("other_node").alias("other"))
    )

    found = connected_components(stars.unionByName(rest), "node", "other").withColumnRenamed("node", "head")
    components = cut_lineage(
        heads.join(found, "head", "left").select(*same_set, F.coalesce("component", "head").alias("component"))
    )
    staging.drop_before()
    linked = signed.drop("keys", "marks", "sketch").join(components, same_set, "left")
    component = F.when(F.col("node").isNotNull(), F.coalesce("component", "node"))
    return linked.select(
        F.col("node").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.col("node").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each family of near copies; all columns stay."""
    dropped = near_duplicates(docs, id_col, text_col, words, percent).filter("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, docs[id_col] == dropped["doc_id"], "left_anti")
