"""Shared lines: a plain version over random documents, and very long documents."""

from __future__ import annotations

import random
from collections import defaultdict

from playtrace.llm.line_dedup import drop_shared_lines


def plain(docs: list[tuple[int, str | None]]) -> dict[int, tuple[str, int, int]]:
    holders = defaultdict(set)

    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").lower()

    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == doc_id]
        out[doc_id] = ("\n".join(stay), len(lines), len(lines) - len(stay))
    return out


def test_equals_a_plain_version(spark):
    random.seed(5)
    # Made-up lines: some too short to count, some that differ only in case and outer blanks.
    pool = [f"made-up line {i} " + "x" * random.choice((5, 25, 26, 27, 60)) for i in range(12)]
    pool += [f"\t{line.upper()}\r" for line in pool[:6]] + ["", " "]
    docs = [(i, "\n".join(random.choices(pool, k=random.randint(1, 9)))) for i in range(40)] + [(40, None), (41, "")]
    result = drop_shared_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in result} == plain(docs)


def test_documents_of_many_shared_lines(spark):
    lines = [f"line {i} that six long made-up documents have in common" for i in range(20_000)]
    docs = [(i, "\n".join([f"own {i}", *lines, "end"])) for i in range(6)]
    got = {r.doc_id: r for r in drop_shared_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert all((got[i].text, got[i].n_dropped) == (f"own {i}\nend", 20_000) for i in range(5))
    assert got[5].text == docs[5][1] and got[5].n_lines == 20_002
