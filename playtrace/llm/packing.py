"""Packing documents into training sequences of a fixed length.

How well documents pack depends only on how many there are of each length, and
lengths are bounded by the sequence. So Spark tokenises the documents and counts
lengths, the driver packs that short histogram, and Spark looks up every
document's place in the result.

The histogram is packed in patterns: all sets of two or three lengths that fill
a sequence exactly. Non-negative least squares fits how often each pattern should
repeat; the repeats are rounded to whole ones that the documents allow, and what
is left over is packed best-fit, longest first.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.workspace import cut_lineage


#: How a byte-level vocabulary writes a space.
_SPACE = "\u0120"
_PIECES = pa.schema({"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()})


class _Encoder:
    """Token ids of texts, as little-endian 32-bit integers.

    A word's ids do not depend on the words around it, so each word is tokenised
    once and then remembered, up to a number of words.
    """

    def __init__(self, path: str, most: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Texts with a special token, or with a space before more white space, are tokenised whole; in all others, every space begins a word.
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([r" [\x09-\x0D\x1C-\x1F\x{85}\p{Z}]", *special])
        vocabulary = self.tokenizer.get_vocab()
        self.begins_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.begins_word[[n for token, n in vocabulary.items() if token.startswith(_SPACE)]] = True
        self.most = most
        self.known: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, "<u4").tobytes() for one in encoded]

    def _ids_of_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it. Many words are tokenised as one text, which is cut where a word begins."""
        ids = self.ids([f" {' '.join(words)}"])[0]
        cuts = (4 * np.flatnonzero(self.begins_word[np.frombuffer(ids, "<u4")])).tolist()
        if len(cuts) != len(words) or "" in words:
            return self.ids([f" {word}" for word in words])
        return [ids[start:stop] for start, stop in zip(cuts, [*cuts[1:], len(ids)])]

    def __call__(self, texts: pa.Array) -> list[bytes]:
        # What stands before the first space, or a text to be taken whole, goes to the tokenizer as it is.
        whole = pc.match_substring_regex(texts, self.whole)
        words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        ends = np.cumsum(pc.list_value_length(words).to_numpy()).tolist()
        heads = self.ids(pc.if_else(whole, texts, pc.list_element(words, 0)).to_pylist())

        coded = words.flatten().dictionary_encode()
        different, places = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        if len(self.known) > self.most:
            self.known.clear()
        new = [word for word in different if word not in self.known]
        for at in range(0, len(new), 1000):
            some = new[at : at + 1000]
            self.known.update(zip(some, self._ids_of_words(some)))
        ids = [self.known[word] for word in different]
        return [
            head + b"".join(map(ids.__getitem__, places[start + 1 : stop].tolist()))
            for head, start, stop in zip(heads, [0, *ends], ends)
        ]


@lru_cache(maxsize=1)
def _encoder(path: str) -> _Encoder:
    return _Encoder(path)


def _parts(texts: pa.Array, size: int = 1 << 23) -> Iterator[pa.Array]:
    """``texts`` in parts that each end with the text that fills ``size`` bytes."""
    filled = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // size
    cuts = [0, *(np.flatnonzero(np.diff(filled, prepend=0)) + 1).tolist(), len(texts)]
    for start, stop in zip(cuts, cuts[1:]):
        if start < stop:
            yield texts.slice(start, stop - start)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int, length: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: one row per document, or per piece of a longer one.

    Of a document longer than a sequence, all pieces but the first fill one.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_path)
        for batch in batches:
            rows = []
            encoded = (ids for part in _parts(batch.column("text")) for ids in encode(part))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                ids += end
                total = len(ids) // 4
                piece, start, stop = 0, 0, (total - 1) % length + 1
                while start < total:
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(memoryview(ids)[4 * start : 4 * stop])))
                    piece, start, stop = piece + 1, stop, stop + length
            columns = zip(*rows) if rows else [()] * len(_PIECES)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _PIECES.types)], schema=_PIECES)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _patterns(lengths: np.ndarray, full: int) -> np.ndarray:
    """All pairs and triples of ``lengths`` with the sum ``full``; pairs have a 0 in front."""
    there = np.zeros(full + 1, bool)
    there[lengths] = True
    found = []
    for a in [0, *lengths[lengths <= full // 3]]:
        b = lengths[(lengths >= a) & (lengths <= (full - a) // 2)]
        b = b[there[full - a - b]]
        found.append(np.stack([np.full(len(b), a), b, full - a - b], axis=1))
    return np.concatenate(found).astype(np.int64)


def _fit(patterns: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative least squares for the repeats of each pattern, by multiplicative steps."""
    used = (patterns > 0).astype(float)

    def lengths_of(x: np.ndarray) -> np.ndarray:
        return np.bincount(patterns.ravel(), (used * x[:, None]).ravel(), len(counts))

    def patterns_of(y: np.ndarray) -> np.ndarray:
        return (y[patterns] * used).sum(axis=1)

    x = np.full(len(patterns), max(counts.sum(), 1) / (3 * len(patterns)))
    goal = patterns_of(counts.astype(float))
    for _ in range(rounds):
        x *= goal / np.maximum(patterns_of(lengths_of(x)), 1e-12)
    return x


def pack_histogram(counts: np.ndarray, shares: tuple[float, ...] = (1.0, 0.95, 0.8, 0.5)) -> list[tuple[int, tuple[int, ...]]]:
    """``(repeats, lengths)`` of sequences that together hold ``counts[n]`` documents of each length ``n``.

    ``len(counts) - 1`` is the length of a sequence. Patterns leave no gaps, but
    what they take is missing when the rest is packed; so each of ``shares`` of the
    fitted repeats is tried, and the packing with the fewest sequences is returned.
    """
    full = len(counts) - 1
    lengths = np.flatnonzero(counts[:full])
    patterns = _patterns(lengths, full) if len(lengths) else np.zeros((0, 3), np.int64)
    below = np.append(counts[:full], 0)
    repeats = _fit(patterns, below) if len(patterns) else np.zeros(0)
    tried = [_round_and_fill(below.copy(), patterns, share * repeats) for share in shares]
    whole = [(int(counts[full]), (full,))] if counts[full] else []
    return whole + min(tried, key=lambda packed: sum(n for n, _ in packed))


def _round_and_fill(left: np.ndarray, patterns: np.ndarray, repeats: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """Repeat patterns as often as rounding and the documents allow, then pack the rest best-fit, longest first."""
    full = len(left) - 1
    packed = []
    for i in np.argsort(-repeats, kind="stable"):
        pattern = tuple(int(n) for n in patterns[i] if n)
        n = min(min(int(left[n]) // pattern.count(n) for n in pattern), round(repeats[i]))
        if n:
            packed.append((n, pattern))
            for length in pattern:
                left[length] -= n

    # Sequences with the same content are one entry.
    open_by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    for length in np.flatnonzero(left)[::-1].tolist():
        waiting = int(left[length])
        for room in range(length, full):
            # A sequence that took a document is the fullest one with room for the next, so it takes as many as fit.
            while waiting and open_by_room.get(room):
                n, content = open_by_room[room].pop()
                copies = min(room // length, waiting)
                taken = min(n, waiting // copies)
                if taken < n:
                    open_by_room[room].append((n - taken, content))
                open_by_room.setdefault(room - copies * length, []).append((taken, (*content, *(length,) * copies)))
                waiting -= taken * copies
        each = full // length
        for n, copies in ((waiting // each, each), (1, waiting % each)):
            if n and copies:
                open_by_room.setdefault(full - copies * length, []).append((n, (length,) * copies))
    return packed + [entry for entries in open_by_room.values() for entry in entries]


def _places(packed: list[tuple[int, tuple[int, ...]]]) -> pd.DataFrame:
    """Which ranks among the documents of a length go to which sequences, at which offset."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for repeats, lengths in packed:
        offset = 0
        for length in lengths:
            first = taken.get(length, 0)
            rows.append((length, first, first + repeats - 1, sequence - first, offset))
            taken[length] = first + repeats
            offset += length
        sequence += repeats
    return pd.DataFrame(rows, columns=["length", "first", "last", "shift", "offset"], dtype="int64")


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    length: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` for every piece of ``docs``.

    Each document is its token ids and ``end_id``; a null text is empty and packs
    as ``end_id`` alone. Only documents longer than ``length`` are cut. ``start``
    counts the document's ids before the piece, ``offset`` the sequence's.
    Repeated rows are packed each; other columns are ignored; an empty table gives
    an empty result. ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the
    folder that ``TOKENIZER_DIR`` names; every executor needs the file.
    """
    spark = docs.sparkSession
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = cut_lineage(tokenize(docs, path, end_id, length, id_col, text_col)).withColumn(
        "lane", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(lanes))
    )

    # Documents of one length are numbered lane by lane, so that a length that many share fills no single task.
    in_lane = cut_lineage(pieces.groupBy("length", "lane").agg(F.count(F.lit(1)).alias("n")))
    counts = np.zeros(length + 1, np.int64)
    for row in in_lane.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    earlier = Window.partitionBy("length").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    before = in_lane.select("length", "lane", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "lane"]).withColumn(
        "rank",
        F.col("before") + F.row_number().over(Window.partitionBy("length", "lane").orderBy("doc_id", "piece")) - 1,
    )

    places = spark.createDataFrame(
        _places(pack_histogram(counts)), "length long, first long, last long, shift long, offset long"
    )
    return ranked.join(F.broadcast(places), "length").filter(F.col("rank").between(F.col("first"), F.col("last"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset"
    )
