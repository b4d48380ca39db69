"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its hashed character runs, followed
by a linear softmax, both trained by stochastic gradient descent. For scoring,
the two layers fold into one score per run and language, so a text costs a count
of its hashes and one small matrix product.

Part of the training rows is kept back to calibrate: a temperature makes scores
match observed accuracy, and the lowest score at which predictions are still as
reliable as asked decides which ones are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sampling import sample_of_each

UNKNOWN = "und"
BUCKETS = 1 << 14
_RUNS = (1, 2, 3, 4)
_LETTER = regex.compile(r"\p{L}")
_BLOCK = 1 << 20


def run_counts(text: str) -> np.ndarray:
    """How often each hashed run of 1 to 4 characters occurs. Long texts are counted block by block."""
    counts = np.zeros(BUCKETS)
    for at in range(0, len(text), _BLOCK):
        part = " " + text[max(0, at - max(_RUNS) + 1) if at else 0 : at + _BLOCK].lower() + " "
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
        hashed = np.zeros(len(codes), np.uint32)
        for n in _RUNS:
            if len(codes) < n:
                break
            hashed = (hashed[: len(codes) - n + 1] + codes[n - 1 :]) * np.uint32(0x9E3779B1)
            hashed ^= hashed >> np.uint32(15)
            counts += np.bincount(hashed & np.uint32(BUCKETS - 1), minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # one row per bucket, one column per language
    bias: np.ndarray
    temperature: float
    min_score: float

    def scores(self, text: str) -> np.ndarray:
        counts = run_counts(text)
        return _softmax((counts @ self.weights / max(counts.sum(), 1) + self.bias) / self.temperature)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(
    runs: list[tuple[np.ndarray, np.ndarray]], labels: list[str], width: int = 16, epochs: int = 12, rate: float = 8.0, precision: float = 0.98
) -> LanguageModel:
    """Fit on four fifths of the rows and calibrate on the rest (on all, if there are fewer than 50).

    A row is the buckets that its text uses and the share of each.
    """
    languages = sorted(set(labels))
    target = np.array([languages.index(label) for label in labels])
    random = np.random.default_rng(11)
    order = random.permutation(len(runs))
    held = order[: len(order) // 5] if len(order) >= 50 else order
    fit = order[len(order) // 5 :] if len(order) >= 50 else order

    embed = random.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    out = np.zeros((width, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(fit):
            at, share = runs[i]
            mean = share @ embed[at]
            error = _softmax(mean @ out + bias)
            error[target[i]] -= 1
            back = out @ error
            out -= 0.1 * step * np.outer(mean, error)
            bias -= 0.01 * step * error
            embed[at] -= step * share[:, None] * back

    weights = embed @ out
    logits = np.array([runs[i][1] @ weights[runs[i][0]] + bias for i in held])
    truth = target[held]
    temperature = min(
        np.geomspace(0.05, 20, 60),
        key=lambda t: -np.log(np.maximum(_softmax(logits / t)[np.arange(len(truth)), truth], 1e-12)).mean(),
    )
    probability = _softmax(logits / temperature)
    best, right = probability.max(axis=1), probability.argmax(axis=1) == truth
    down = np.argsort(-best, kind="stable")
    reliable = np.flatnonzero(np.cumsum(right[down]) / np.arange(1, len(down) + 1) >= precision)
    min_score = float(best[down][reliable[-1]]) if len(reliable) else 1.0
    return LanguageModel(languages, weights, bias, float(temperature), min_score)


def train_on(rows: DataFrame, most: int = 6000) -> LanguageModel | None:
    """Fit on a sample of about ``most`` of ``rows`` (``doc_id, text, lang``), rare languages included; none without any label."""
    labelled = rows.filter("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    return fit_sample(sample_of_each(labelled, "lang", most))


def run_shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that a text uses and the share of each."""
    counts = run_counts(text)
    at = np.flatnonzero(counts).astype(np.uint16)
    return at, (counts[at] / counts.sum()).astype(np.float32)


def fit_sample(rows: DataFrame) -> LanguageModel | None:
    """Fit on all of ``rows``, a sample of bounded size.

    A text that is longer than the number of buckets is counted where it is, and
    only its shares are sent, so no row sends more than a bounded number of bytes.
    """

    def shorten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(text, None, None) if len(text) <= BUCKETS else (None, *(x.tobytes() for x in run_shares(text))) for text in batch["text"]]
            sent = pd.DataFrame(found, columns=["text", "at", "share"], index=batch.index, dtype=object)
            yield pd.concat([batch[["doc_id", "lang"]], sent], axis=1)

    sample = rows.filter("text IS NOT NULL").select("doc_id", "lang", "text").mapInPandas(
        shorten, "doc_id long, lang string, text string, at binary, share binary"
    ).toPandas().sort_values("doc_id")
    runs = [
        run_shares(text) if text is not None else (np.frombuffer(at, np.uint16), np.frombuffer(share, np.float32))
        for text, at, share in zip(sample["text"], sample["at"], sample["share"])
    ]
    return train(runs, list(sample["lang"])) if runs else None


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, confident`` for every row of ``docs``.

    ``lang_pred`` is the likeliest language, also where the score is too low for
    ``confident``. Texts that are null or have no letter, and all texts when there
    was nothing to learn from, are ``und`` with score 0. Other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                if model is None or text is None or not _LETTER.search(text):
                    rows.append((UNKNOWN, 0.0, False))
                    continue
                scores = model.scores(text)
                best = int(scores.argmax())
                rows.append((model.languages[best], float(scores[best]), bool(scores[best] >= model.min_score)))
            found = pd.DataFrame(rows, columns=["lang_pred", "score", "confident"])
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), found], axis=1)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        run, "doc_id long, lang_pred string, score double, confident boolean"
    )
