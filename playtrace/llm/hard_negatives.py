"""Hard negatives for contrastive training: rows of another class that score close to a positive.

Scores are inner products of whole numbers, worked out by the method of the Four
Russians. For each group of eight components, an anchor gets a table of the sums
of all 256 subsets of its components. A candidate's components are cut into bit
planes, and eight bits of a plane, one from each component of a group, make a
byte. The byte looks up its subset's sum, and adding the sums of all groups
while shifting from plane to plane gives the full, exact score.

Every anchor meets every row twice: once to find its positives, and once, when
their scores are known, to find the negatives within reach of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import cut_lineage
from .vector_scan import Leaders, blocks, ranked, scan_in_portions, whole_numbers

_GROUP = 8
#: Anchors whose tables are used together.
_TOGETHER = 256


class SubsetSums:
    """Tables of subset sums for a set of anchors."""

    def __init__(self, anchors: np.ndarray):
        spare = -anchors.shape[1] % _GROUP
        groups = np.pad(anchors, ((0, 0), (0, spare))).reshape(len(anchors), -1, _GROUP)
        subsets = np.arange(2**_GROUP)[:, None] >> np.arange(_GROUP) & 1
        self.tables = np.einsum("sc,agc->gsa", subsets, groups)
        self.totals = anchors.sum(axis=1)
        self.reach = int(np.abs(anchors).sum(axis=1).max(initial=0))

    def scores(self, lowest: int, planes: np.ndarray) -> np.ndarray:
        """Inner products of all anchors with the rows that :func:`bit_planes` has cut."""
        # Sums that surely fit into 32 bits are added up in these, at twice the speed.
        small = self.reach << len(planes) < 2**31
        tables = self.tables.astype(np.int32) if small else self.tables
        total = np.zeros((planes.shape[2], tables.shape[2]), tables.dtype)
        for plane in planes[::-1]:
            total <<= 1
            for table, subsets in zip(tables, plane):
                total += table[subsets]
        return total.T + lowest * self.totals[:, None]


def bit_planes(rows: np.ndarray) -> tuple[int, np.ndarray]:
    """``(lowest, planes)``: ``planes[b, g, r]`` holds bit ``b`` of the eight components in group ``g`` of row ``r``.

    ``lowest`` is taken off all components first, so that none is negative.
    """
    lowest = int(rows.min(initial=0))
    spare = -rows.shape[1] % _GROUP
    groups = np.pad(rows - lowest, ((0, 0), (0, spare))).reshape(len(rows), -1, _GROUP)
    depth = max(1, int(groups.max(initial=0)).bit_length())
    bits = [np.packbits((groups >> b & 1).astype(np.uint8), axis=2, bitorder="little")[:, :, 0].T for b in range(depth)]
    return lowest, np.stack(bits)


def _scored(anchors: np.ndarray, width: int, scale: int, batches: Iterator[pa.RecordBatch]):
    """``(first, scores, ids, labels)`` for each block of rows and each set of anchors from ``first`` on."""
    sets = [(at, SubsetSums(anchors[at : at + _TOGETHER])) for at in range(0, len(anchors), _TOGETHER)]
    for block in blocks(batches) if sets else ():
        usable, rows = whole_numbers(block["vector"], width, scale)
        if len(rows):
            lowest, planes = bit_planes(rows)
            ids, labels = block["id"].to_numpy()[usable], block["label"].to_numpy()[usable]
            for first, sums in sets:
                yield first, sums.scores(lowest, planes), ids, labels


def _anchors(portion: pa.Table, scale: int):
    vectors = portion["vector"].combine_chunks()
    width = int(np.diff(vectors.offsets.to_numpy()).max(initial=0))
    usable, anchors = whole_numbers(vectors, width, scale)
    return width, anchors, portion.filter(pa.array(usable))


def _positives(portion: pa.Table, batches: Iterator[pa.RecordBatch], k: int, scale: int) -> Iterator[pa.RecordBatch]:
    width, anchors, portion = _anchors(portion, scale)
    anchor_ids, anchor_labels = portion["id"].to_numpy(), portion["label"].to_numpy()
    best = Leaders(len(anchors), k)
    for first, scores, ids, labels in _scored(anchors, width, scale, batches):
        some = slice(first, first + len(scores))
        allowed = (anchor_labels[some, None] == labels) & (anchor_ids[some, None] != ids)
        best.add_best(first, scores, allowed, ids)
    yield pa.RecordBatch.from_arrays(
        [pa.array(anchor_ids[best.query]), pa.array(best.item), pa.array(best.score)],
        ["anchor_id", "positive_id", "positive_score"])


def _negatives(
    portion: pa.Table, batches: Iterator[pa.RecordBatch], k: int, scale: int, percent: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    width, anchors, portion = _anchors(portion, scale)
    labels_of = portion["label"].to_numpy()
    positives = portion["positives"].combine_chunks()
    owner = np.repeat(np.arange(len(anchors)), np.diff(positives.offsets.to_numpy()))
    pairs = positives.flatten()
    positive_ids, positive_scores = pairs.field("positive_id").to_numpy(), pairs.field("positive_score").to_numpy()
    # The n-th positive of every anchor, for all n.
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    best = Leaders(len(owner), k)
    low, high = percent
    for first, scores, ids, labels in _scored(anchors, width, scale, batches):
        other = labels_of[first : first + len(scores), None] != labels
        for n in range(int(place.max(initial=-1)) + 1):
            pair = np.flatnonzero((place == n) & (owner >= first) & (owner < first + len(scores)))
            limit, row = positive_scores[pair, None], owner[pair] - first
            near = scores[row]
            within = other[row] & (low * limit <= 100 * near) & (100 * near <= high * limit) & (near >= best.floor[pair, None])
            if within.any():
                hit, at = np.nonzero(within)
                best.add(pair[hit], ids[at], near[hit, at])
    yield pa.RecordBatch.from_arrays(
        [pa.array(portion["id"].to_numpy()[owner[best.query]]), pa.array(positive_ids[best.query]),
         pa.array(positive_scores[best.query]), pa.array(best.item), pa.array(best.score)],
        ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    most_anchors: int = 16_384,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    The positives of an anchor are the ``positives`` other rows of its label with
    the highest scores. Each is paired with the ``negatives`` best rows of other
    labels whose score is between the two percentages of the positive's. The score
    is the inner product after each component has been multiplied by ``scale`` and
    rounded down; it must fit into 57 bits. Equal scores are ranked by the smaller id.

    Labels are whole numbers. Rows without id, label or vector, or with a null or
    non-finite component, take no part; a shorter vector counts as ending in zeros.
    Of anchor rows that repeat an id, the one with the smallest label and vector
    counts. Repeated rows of ``vectors`` count each time. Other columns are
    ignored. ``most_anchors`` anchors are broadcast at once.
    """
    def usable(table: DataFrame) -> DataFrame:
        return table.select(
            F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector")
        ).dropna()

    rows = usable(vectors)
    asked = usable(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    found = scan_in_portions(
        rows, asked, lambda portion, batches: _positives(portion, batches, positives, scale),
        "anchor_id long, positive_id long, positive_score long", most_anchors)
    best = cut_lineage(ranked(found, ["anchor_id"], positives, "positive_score", "positive_id"))
    pairs = best.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    near = scan_in_portions(
        rows, asked.join(pairs, "id"), lambda portion, batches: _negatives(portion, batches, negatives, scale, percent),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long", most_anchors)
    return ranked(near, ["anchor_id", "positive_id"], negatives, "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
