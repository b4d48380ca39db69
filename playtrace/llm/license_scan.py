"""Licence references in documents, by ordered signature rules.

Rules are regular expressions over a text's words. A text is scanned only if it
has one of a few gate words, and only by the rules whose own keyword it has.
Detections are then settled by position and priority: one that lies within
another of the same or a higher priority is dropped, so ``gnu lesser general
public license`` is not also reported as the licence whose name it contains.

Everything is one projection of built-in functions; no rows move.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .license_rules import GATES, RULES, SPDX_EXPRESSION, SPDX_MARKED, Rule
from .text import word_count, word_line

#: Phrases that by themselves prove a licence.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
_CERTAINTY = {0: 0.0, 1: 0.4, 2: 0.7, 3: 0.95, 4: 1.0}


def _rule_table(rules: list[Rule]) -> Column:
    return F.array(*[
        F.struct(
            F.lit(r.label).alias("label"), F.lit(r.priority).alias("priority"), F.lit(r.keyword).alias("keyword"),
            F.lit(f" (?:{r.pattern})(?= )").alias("pattern"),
        )
        for r in rules
    ])


def _detections(line: Column, rule: Column) -> Column:
    """Every match of a rule as ``(start, after, priority, label)``; ``after`` is minus the end, to sort by."""
    found = F.regexp_extract_all(line, rule["pattern"], F.lit(0))
    gaps = F.split(line, rule["pattern"], -1)
    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() AS array<struct<start:int,after:int,rank:int,label:string>>)").alias("out"))

    def add(seen: Column, pair: Column) -> Column:
        start = seen["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        hit = F.struct(start.alias("start"), (-end).alias("after"), (-rule["priority"]).alias("rank"), rule["label"].alias("label"))
        return F.struct(end.alias("at"), F.array_append(seen["out"], hit).alias("out"))

    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda hit, gap: F.struct(hit.alias("hit"), gap.alias("gap")))
    return F.aggregate(pairs, empty, add, lambda seen: seen["out"])


def _settle(detections: Column) -> Column:
    """Labels and highest priority of the detections that do not lie within one of at least their priority.

    In order of start, and longest first, a detection is contained in an earlier
    one just if that one ends no sooner. So it is enough to remember how far the
    detections of each priority have reached.
    """
    levels = range(1, 5)
    start = F.struct(
        *[F.lit(0).alias(f"reach{p}") for p in levels], F.lit(0).alias("top"), F.lit(0).cast("long").alias("n"),
        F.array().cast("array<string>").alias("labels"),
    )

    def visit(seen: Column, hit: Column) -> Column:
        end, priority = -hit["after"], -hit["rank"]
        reach = F.greatest(*[F.when(priority <= p, seen[f"reach{p}"]).otherwise(0) for p in levels])
        stays = end > reach
        return F.struct(
            *[F.when(stays & (priority == p), F.greatest(end, seen[f"reach{p}"])).otherwise(seen[f"reach{p}"]).alias(f"reach{p}") for p in levels],
            F.when(stays, F.greatest(seen["top"], priority)).otherwise(seen["top"]).alias("top"),
            F.when(stays, seen["n"] + 1).otherwise(seen["n"]).alias("n"),
            F.when(stays, F.array_union(seen["labels"], F.array(hit["label"]))).otherwise(seen["labels"]).alias("labels"),
        )

    return F.aggregate(F.array_sort(detections), start, visit)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """Licences that each row's text refers to.

    ``n_base``, ``first_word`` and ``last_word`` count and place the phrases of
    ``PHRASES``, by word from 0; ``base_labels`` are their labels, ``labels`` these
    and the rules', each sorted and joined by commas. ``score`` is the certainty of
    the strongest detection, ``n_detections`` the number of them that count. A null
    text has no words and no labels. Repeated rows are scanned each; other columns
    are ignored.
    """
    lines = docs.select(F.col(id_col).alias("doc_id"), word_line(F.col(text_col)).alias("line"))
    line = F.col("line")

    places = {}
    for phrase in PHRASES:
        has = F.contains(line, F.lit(f" {phrase} "))
        before = F.substring_index(line, f" {phrase} ", 1)
        after = F.substring_index(line, f" {phrase} ", -1)
        words = phrase.count(" ") + 1
        places[phrase] = (
            F.when(has, F.regexp_count(line, F.lit(f" {phrase}(?= )"))).otherwise(0).cast("long"),
            F.when(has, word_count(F.concat(before, F.lit(" ")))),
            F.when(has, word_count(line) - word_count(F.concat(F.lit(" "), after)) - words),
        )
    base_labels = F.array_compact(F.array(*[F.when(places[p][0] > 0, F.lit(label)) for p, label in PHRASES.items()]))

    gated = reduce(Column.__or__, [F.contains(line, F.lit(gate)) for gate in GATES])
    table = _rule_table(RULES if rules is None else rules)
    marked = F.when(F.contains(line, F.lit(" spdx ")), F.regexp_replace(line, SPDX_EXPRESSION, SPDX_MARKED)).otherwise(line)
    lines = lines.withColumn("marked", F.when(gated, marked))
    scanned = F.col("marked")
    hits = F.flatten(F.transform(F.filter(table, lambda r: F.contains(scanned, r["keyword"])), lambda r: _detections(scanned, r)))
    settled = lines.select(
        "doc_id", word_count(line).alias("n_words"),
        reduce(Column.__add__, [n for n, _, _ in places.values()]).alias("n_base"),
        F.least(*[first for _, first, _ in places.values()]).alias("first_word"),
        F.greatest(*[last for _, _, last in places.values()]).alias("last_word"),
        F.array_sort(base_labels).alias("base"),
        F.when(scanned.isNotNull(), _settle(hits)).alias("found"),
    )
    certainty = F.coalesce(*[F.when(F.col("found.top") == p, F.lit(c)) for p, c in _CERTAINTY.items()], F.lit(0.0))
    return settled.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("found.labels", F.array().cast("array<string>")))), ",").alias("labels"),
        F.greatest(certainty, F.when(F.size("base") > 0, F.lit(0.95)).otherwise(0.0)).alias("score"),
        F.coalesce("found.n", F.lit(0)).cast("long").alias("n_detections"),
    )
