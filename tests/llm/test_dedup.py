"""Duplicates, shared lines and shards against plain Python on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from playtrace.llm.exact_dedup import exact_copies
from playtrace.llm.line_dedup import drop_shared_lines
from playtrace.llm.near_dedup import drop_near_duplicates, near_duplicates
from playtrace.llm.sharding import allot, assign_shards, ring_owners

DOCS = "doc_id long, text string, kept string, node long"


def words(n: int, seed: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices("abcdefgh", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def family(spark):
    """A text with many slightly changed copies, far copies, exact copies, short, empty and null texts."""
    r, base = random.Random(3), words(120, 1)
    texts = []
    for i in range(60):
        copy = list(base)
        for _ in range(r.choice([0, 1, 2, 3, 6, 9])):
            copy[r.randrange(len(copy))] = f"new{r.random()}"
        texts.append(" ".join(copy))
    texts += [" ".join(words(50, s)) for s in range(20)] + ["One two", "one  TWO\n", "one", "", " \t", None, None, "É a b c", "é a b c"]
    texts += [texts[0]] * 40
    return [(i, t) for i, t in enumerate(texts)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "clash", 7) for i, t in rows], DOCS)


def shingles(text, k):
    found = [bytes(w) for w in (text or "").encode().lower().split()]
    k = min(k, len(found))
    return {tuple(found[i : i + k]) for i in range(len(found) - k + 1)} if found else set()


def brute_components(rows, k, percent):
    sets = {i: shingles(t, k) for i, t in rows}
    label = {i: i for i in sets}
    changed = True
    links = [
        (i, j) for i in sets for j in sets
        if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    while changed:
        changed = False
        for i, j in links:
            low = min(label[i], label[j])
            if label[i] != low or label[j] != low:
                label[i] = label[j] = low
                changed = True
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


@pytest.mark.parametrize("k", [4, 5])
def test_near_duplicates_equal_brute_force(spark, family, k):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame(spark, family), words=k).collect()}
    assert got == brute_components(family, k, 80)


def test_one_document_of_each_family_stays(spark, family):
    expected = {i for i, (_, _, kept) in brute_components(family, 5, 80).items() if kept}
    left = drop_near_duplicates(frame(spark, family))
    assert {r.doc_id for r in left.collect()} == expected
    assert left.columns == ["doc_id", "text", "kept", "node"]


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_exact_copies(spark, family, keep):
    groups = defaultdict(list)
    for i, t in family:
        groups[t or ""].append(i)
    best = max if keep == "largest" else min
    got = {r.doc_id: tuple(r)[1:] for r in exact_copies(frame(spark, family), keep=keep).collect()}
    assert got == {
        i: (best(g := groups[t or ""]), len(g), i == best(g), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in family
    }


def test_of_repeated_rows_one_stays(spark):
    rows = exact_copies(frame(spark, [(1, "a"), (1, "a"), (2, "b"), (None, "b")])).collect()
    assert sorted(r.doc_id for r in rows if r.kept) == [1, 2]


def test_shared_lines(spark):
    long, rare = "This line is long enough to count, and shared", "This line is long enough to count, but rare here"
    rows = [(i, f"start {i}\n  {long.upper()}\t\n{long}\n\nend") for i in range(1, 7)]
    rows += [(7, rare), (8, rare), (9, None), (10, ""), (11, long), (12, "É" * 39 + "x"), (13, "\n")]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_shared_lines(frame(spark, rows)).collect()}
    assert got[1] == ("start 1\n\nend", 5, 2)
    assert got[11] == (long, 1, 0)  # the largest id that holds the line
    assert got[7] == (rare, 1, 0) and got[9] == ("", 1, 0) and got[10] == ("", 1, 0) and got[13] == ("\n", 2, 0)


def test_shards_are_even_and_gapless(spark, family):
    rows = assign_shards(frame(spark, family + family[:5]), shards=8).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    counts = [len(slots[s]) for s in range(8)]
    assert sum(counts) == len(family) + 5 and max(counts) - min(counts) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_one_more_shard_moves_little():
    loads = {cell: 10 for cell in range(4096)}

    def homes(shards):
        return {(cell, rank): shard for cell, first, last, shard, _ in allot(loads, ring_owners(shards, 128, 4096), shards) for rank in range(first, last + 1)}

    before, after = homes(8), homes(9)
    assert sum(before[row] != after[row] for row in before) < len(before) / 3  # a plain modulo moves eight ninths


def test_empty_tables(spark):
    none = frame(spark, [])
    for result in (near_duplicates(none), exact_copies(none), drop_shared_lines(none), assign_shards(none)):
        assert result.count() == 0
