"""Toxicity of texts, seen through disguised spelling.

Writers hide words from filters: ``1d10t``, ``s c u m``, ``stuuupid``. Such a
spelling is taken as a noisy copy of a plain word. Every character stands for
itself, for a letter it resembles, or for nothing, which gives a lattice of
readings; the Viterbi path under a character model of all the documents is the
word that was meant. Some marks are only decoration and some doubled letters are
plain spelling, so a token counts under each way to take them.

The restored words are looked up among terms learned from labelled documents.
A term is a word or a word's beginning, so inflected forms count too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import cut_lineage
from .sampling import bounded_sample

#: Letters that a character may stand for in disguised spelling.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou",
}
_COST_LOOKALIKE, _COST_DROP, _COST_REPEAT = 1.0, 2.5, 0.5

_SYMBOLS = 28  # word edge, a to z, any other letter
_OTHER = _SYMBOLS - 1
_CLASS = np.zeros(0x250, np.uint16)
_CLASS[[c for c in range(128, 0x250) if chr(c).isalpha()]] = _OTHER
_CLASS[97:123] = np.arange(1, 27)
_CLASSES = _CLASS.tolist()

_MARKS = "@$!|+*"
_SPACED_LETTERS = re.compile(r"(?<![^\W_])[a-z](?:[ .\-_*]{1,2}[a-z]){2,}(?![^\W_])")
# A star between two spaces stands for a letter; elsewhere it separates letters.
_SIGN = r"(?:[a-z0-9@$!|+]|(?<= )\*(?= ))"
_SPACED = re.compile(rf"(?<![^\W_]){_SIGN}(?:[ .\-_*]{{1,2}}{_SIGN}){{2,}}(?![^\W_])")
_DOUBLE = re.compile(r"([a-z])\1")
_LETTER = re.compile(r"[^\W\d_]")
_EDGES = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c not in _MARKS)


def _class(char: str) -> int:
    return _CLASSES[ord(char)] if ord(char) < len(_CLASSES) else _OTHER if char.isalpha() else 0


def _count_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(_SYMBOLS**3, np.int64)
    for batch in batches:
        for text in batch["text"]:
            for at in range(0, len(text or ""), 1 << 20):
                codes = np.frombuffer(f"  {text[at : at + (1 << 20)].lower()} ".encode("utf-32-le", "replace"), np.uint32)
                kinds = _CLASS[np.minimum(codes, len(_CLASS) - 1)].astype(np.int64)
                total += np.bincount((kinds[:-2] * _SYMBOLS + kinds[1:-1]) * _SYMBOLS + kinds[2:], minlength=_SYMBOLS**3)
    at = np.flatnonzero(total)
    yield pd.DataFrame({"run": at, "n": total[at]})


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Cost of each character after the two before it, from counts over all ``docs``."""
    runs = docs.select(F.col(text_col).alias("text")).mapInPandas(_count_runs, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    counts = np.zeros(_SYMBOLS**3)
    for row in runs.collect():
        counts[row["run"]] = row["n"]
    counts = counts.reshape(_SYMBOLS**2, _SYMBOLS) + 0.1
    return -np.log(counts / counts.sum(axis=1, keepdims=True))


def restore(spelling: str, costs: np.ndarray | list[list[float]], extras: bool = True) -> str:
    """The likeliest plain word behind ``spelling`` (lower case); white space and dashes may vanish.

    Without ``extras``, every letter and every lookalike stands for one letter of the word.
    """
    # The last two letters of a reading -> its cost so far, and the reading.
    best: dict[tuple[int, int, str], tuple[float, tuple]] = {(0, 0, ""): (0.0, ())}
    for char in spelling:
        plain = char if char.isalpha() else ""
        options = [(plain, _class(plain), 0.0)] if plain else [(c, _class(c), _COST_LOOKALIKE) for c in LOOKALIKES.get(char, "")]
        if not options:
            continue
        after: dict[tuple[int, int, str], tuple[float, tuple]] = {}
        for (a, b, last), (cost, reading) in best.items():
            row = costs[a * _SYMBOLS + b]
            steps = [((b, kind, c), cost + extra + row[kind], (reading, c)) for c, kind, extra in options]
            if extras and not plain:
                steps.append(((a, b, last), cost + _COST_DROP, reading))
            elif extras and plain == last:
                steps.append(((a, b, last), cost + _COST_REPEAT, reading))
            for state, total, path in steps:
                if state not in after or total < after[state][0]:
                    after[state] = (total, path)
        best = after
    _, reading = min(((cost + costs[a * _SYMBOLS + b][0], path) for (a, b, _), (cost, path) in best.items()), key=lambda x: x[0])
    letters = []
    while reading:
        reading, char = reading
        letters.append(char)
    return "".join(reversed(letters))


def _readings(token: str, costs: np.ndarray | list[list[float]]) -> set[str]:
    """The words that a token may stand for: with its outer marks as letters or as decoration, and with or without extra characters."""
    word = token.strip(_EDGES)
    found = set()
    for spelling in {word, word.strip(_MARKS)}:
        if spelling.isalpha():
            found.add(spelling)
            if _DOUBLE.search(spelling):
                found.add(restore(spelling, costs))
        elif _LETTER.search(spelling):  # digits alone hide nothing
            found |= {restore(spelling, costs), restore(spelling, costs, extras=False)}
    return found


def _terms(token: str, costs: np.ndarray | list[list[float]]) -> set[str]:
    """The words behind a token and their beginnings."""
    words = {word for word in _readings(token, costs) if len(word) > 2}
    return words | {f"{word[:n]}-" for word in words for n in (4, 5, 6) if len(word) > n}


class _Known(dict):
    """What is known about each token, remembered up to a number of tokens."""

    def __init__(self, find, most: int = 500_000):
        super().__init__()
        self.find, self.most = find, most

    def __missing__(self, token: str):
        if len(self) >= self.most:
            self.clear()
        self[token] = found = self.find(token)
        return found


def _tokens(text: str | None) -> set[str]:
    lower = (text or "").lower()
    tokens = set(lower.split())
    if sum(len(t) == 1 for t in tokens) > 1 or any(c in lower for c in ".-_*"):
        for run in (m.group() for m in _SPACED.finditer(lower)):
            if _LETTER.search(run):
                # A number or a single letter may stand before the hidden word.
                tokens.update((run, run[1:].lstrip(" .-_*")), (m.group() for m in _SPACED_LETTERS.finditer(run)))
    return tokens


def _count_terms(batches: Iterator[pd.DataFrame], costs: np.ndarray, most: int = 100_000) -> Iterator[pd.DataFrame]:
    """``term, clean, toxic``: counts of documents, given out whenever there are ``most`` terms, so a term may come again."""
    plain = costs.tolist()
    known = _Known(lambda token: tuple(_terms(token, plain)), most)
    counts: dict[str, list[int]] = {}

    def frame() -> pd.DataFrame:
        return pd.DataFrame([(t, a, b) for t, (a, b) in counts.items()], columns=["term", "clean", "toxic"])

    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            for term in {"", *(t for token in _tokens(text) for t in known[token])}:
                counts.setdefault(term, [0, 0])[int(toxic == 1)] += 1
            if len(counts) >= most:
                yield frame()
                counts.clear()
    yield frame()


@dataclass
class ToxicTerms:
    """Terms with their reliability, what a text without any gets, and from where on a text counts as toxic."""

    reliability: dict[str, float]
    floor: float
    cut: float = 0.5


def learn_from_labels(docs: DataFrame, labels: DataFrame, costs: np.ndarray, most: int = 20_000) -> ToxicTerms:
    """Learn from those of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, toxic``) names.

    About ``most`` labels are drawn first and sent to where the texts are, so no text is moved to find its label.
    """
    chosen = bounded_sample(labels.filter("toxic IS NOT NULL").select("doc_id", "toxic"), most)
    return learn_terms(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), costs, most)


def learn_terms(rows: DataFrame, costs: np.ndarray, most: int = 20_000, min_docs: int = 3) -> ToxicTerms:
    """Learn from ``rows`` with ``doc_id, text, toxic``, of which about ``most`` are read.

    A term's reliability is the share of toxic documents among those that have it,
    drawn towards the overall share when they are few. Repeated texts count once.
    A fifth of the rows is kept back to find the cut with the fewest errors.
    """
    labelled = rows.filter("toxic IS NOT NULL").select("doc_id", "text", "toxic")
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    sample = cut_lineage(bounded_sample(labelled, most).dropDuplicates(["text"]).repartition(tasks))
    kept_back = F.pmod(F.xxhash64(F.lit("cut"), "doc_id"), F.lit(5)) == 0

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _count_terms(batches, costs)

    totals = sample.filter(~kept_back).mapInPandas(count, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    found = totals.filter((F.col("term") == "") | ((F.col("toxic") >= min_docs) & (F.col("toxic") > F.col("clean")))).collect()
    share = next(((r["toxic"] + 0.1) / (r["toxic"] + r["clean"] + 1) for r in found if r["term"] == ""), 0.1)
    weight = 10.0
    terms = ToxicTerms(
        {r["term"]: (r["toxic"] + weight * share) / (r["toxic"] + r["clean"] + weight) for r in found if r["term"]},
        floor=min(share, 0.5) / 2,
    )
    test = _raw_scores(sample.filter(kept_back).select("doc_id", "text", "toxic"), costs, terms, "toxic int").toPandas()
    if test["toxic"].nunique() == 2:
        terms.cut = _best_cut(test["raw"].to_numpy(), test["toxic"].to_numpy() == 1)
    return terms


def _best_cut(raw: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the widest gap between scores at which a cut makes the fewest errors."""
    values = np.unique(np.concatenate((raw, [0.0, 1.0])))
    middles = (values[1:] + values[:-1]) / 2
    errors = [int((toxic != (raw >= cut)).sum()) for cut in middles]
    return float(max(zip(-np.array(errors), np.diff(values), middles))[2])


def _raw_scores(docs: DataFrame, costs: np.ndarray, terms: ToxicTerms, also: str = "") -> DataFrame:
    """``doc_id``, the column that ``also`` declares, and ``raw``: the most reliable toxic term's reliability."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plain = costs.tolist()
        known = _Known(lambda token: max((terms.reliability.get(t, 0.0) for t in _terms(token, plain)), default=0.0))
        for batch in batches:
            best = [max(map(known.__getitem__, _tokens(text)), default=0.0) for text in batch["text"]]
            yield batch.drop(columns="text").assign(raw=np.maximum(np.array(best, float), terms.floor))

    return docs.mapInPandas(run, ", ".join(filter(None, ["doc_id long", also, "raw double"])))


def score_toxicity(docs: DataFrame, costs: np.ndarray, terms: ToxicTerms, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``.

    A text without any toxic term, or a null one, gets the lowest score. Other
    columns are ignored.
    """
    rows = _raw_scores(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), costs, terms)
    raw, cut = F.col("raw"), F.lit(terms.cut)
    score = F.when(raw < cut, 0.5 * raw / cut).otherwise(0.5 + 0.5 * (raw - cut) / F.greatest(1 - cut, F.lit(1e-9)))
    return rows.select("doc_id", score.alias("score"), (raw >= cut).cast("int").alias("predicted"))


def detect_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the documents that ``labels`` (``doc_id, toxic``) names and score all of ``docs``."""
    costs = character_model(docs, text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return score_toxicity(docs, costs, learn_from_labels(rows, labels, costs), id_col, text_col)


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents predicted to be toxic; all columns stay. Rows without an id stay."""
    rejected = detect_toxicity(docs, labels, id_col, text_col).filter("predicted = 1 AND doc_id IS NOT NULL").select("doc_id")
    return docs.join(rejected, docs[id_col] == rejected["doc_id"], "left_anti")
