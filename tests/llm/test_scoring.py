"""Licences, benchmark passages, URLs, toxicity and languages on texts made up for the tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
import pytest

from playtrace.llm import language_id, toxicity, url_filter
from playtrace.llm.decontamination import contamination, drop_contaminated, find_benchmark_passages
from playtrace.llm.license_rules import GATES, RULES
from playtrace.llm.license_scan import scan_licenses

DOCS = "doc_id long, text string, score string, item_id long"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], DOCS)


def test_licenses(spark):
    texts = [
        "Released under the MIT License.", "the GNU Lesser General Public License, version 3", None, "", "no words on terms",
        "Under the MIT license and under the MIT license; Apache License (Version 2.0)", "CC-BY-NC cc by nc",
        "All rights reserved.", "SPDX-License-Identifier: BSD 3-Clause", "mit licensees", "under the terms of the GNU General Public License v2",
    ]
    got = {r.doc_id: r for r in scan_licenses(frame(spark, texts)).collect()}
    assert [got[i].labels for i in range(len(texts))] == [
        "mit", "lgpl-3", "", "", "", "apache-2,mit", "cc-by-nc", "proprietary", "bsd-3", "", "gpl-2"
    ]
    assert (got[5].n_base, got[5].first_word, got[5].last_word, got[5].n_words) == (3, 0, 9, 14)
    assert (got[6].n_base, got[6].first_word, got[6].last_word) == (2, 0, 3)
    assert got[3].n_words == 0 and got[3].first_word is None and got[3].score == 0


def test_licence_identifiers(spark):
    # Made-up lines of source files and readmes.
    chain = "SPDX-License-Identifier: MIT OR Apache-2.0 OR BSD-2-Clause OR BSD-3-Clause OR (GPL-2.0-only WITH Classpath-exception-2.0) OR ISC OR Zlib"
    texts = {
        "SPDX-License-Identifier: MIT\nBindings for Python, Perl and Ruby": "mit",
        "SPDX-License-Identifier: MIT. Reads png and zlib files": "mit",
        chain: "apache-2,bsd-2,bsd-3,gpl-2,isc,mit,zlib",
        "or MIT and zlib under no license": "",
        "This work is licensed under MIT": "mit",
        "An MIT-licensed tool": "mit",
        "License: Apache-2.0": "apache-2",
        "see https://opensource.org/licenses/MIT": "mit",
        "http://www.apache.org/licenses/LICENSE-2.0": "apache-2",
        "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
    }
    got = {r.doc_id: r.labels for r in scan_licenses(frame(spark, list(texts))).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_standard_licence_notices(spark):
    published = "General Public License as published by the Free Software Foundation; either version"
    notices = {
        "// SPDX-License-Identifier: MIT": "mit", "# SPDX-License-Identifier: Apache-2.0": "apache-2", "SPDX-License-Identifier: MPL-2.0": "mpl-2",
        "SPDX-License-Identifier: ISC": "isc", "SPDX-License-Identifier: LGPL-2.1": "lgpl-2-1", "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2",
        "SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2,mit",
        f"under the terms of the GNU Lesser {published} 2.1 of the License": "lgpl-2-1",
        f"under the terms of the GNU Library {published} 2 of the License": "lgpl-2",
        f"under the terms of the GNU Affero {published} 3 of the License": "agpl-3",
        f"under the terms of the GNU {published} 2 of the License": "gpl-2",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.": "bsd-0",
    }
    notices |= {
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\")": "mit",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above": "isc",
        "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions are met:": "bsd",
        "may be used to endorse or promote products derived from this software without specific prior written permission.": "bsd-3",
        "without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.": "zlib",
        "This is free and unencumbered software released into the public domain.": "unlicense",
    }
    got = {r.doc_id: r for r in scan_licenses(frame(spark, list(notices))).collect()}
    assert {text: got[i].labels for i, text in enumerate(notices)} == notices
    assert all(r.score >= 0.7 for r in got.values())


def test_every_rule_has_its_keyword_and_a_gate():
    assert len(RULES) > 200
    for rule in RULES:
        assert any(gate in rule.pattern.replace("licen[cs]e", "license").replace("(?: ", " ") or gate in rule.keyword for gate in GATES), rule


WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_hits(text, items):
    found = WORD.findall((text or "").encode().lower().decode())
    hit, names = set(), set()
    for name, item in items:
        item = WORD.findall((item or "").encode().lower().decode())
        n = min(13, len(item))
        for window in {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else ():
            for i in range(len(found) - n + 1):
                if tuple(found[i : i + n]) == window:
                    hit.update(range(i, i + n))
                    names.add(str(name))
    return len(found), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(found)


def test_contamination_equals_brute_force(spark):
    item = "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12 w13 w14 w15 w16"
    items = [(10, item), (9, "Short one here"), (2, "lone"), (3, None), (4, ""), (None, "w1"), (10, item)]
    cut = item.split()
    texts = [f"{'x ' * k}{' '.join(cut[a:b])} tail" for k in range(8) for a, b in ((0, 13), (2, 15), (1, 13), (3, 16))]
    texts += [item.upper(), "a short, one HERE; short one", "lone", "Lone wolf " * 30, "x " * 400 + "lone", None, "", "É lone", "w1"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = frame(spark, texts)
    got = {r.doc_id: tuple(r)[1:] for r in contamination(docs, benchmark).collect()}
    known = [x for x in items if x[0] is not None]
    assert got == {i: brute_hits(t, known) for i, t in enumerate(texts)}
    left = {r.doc_id for r in drop_contaminated(docs, benchmark).collect()}
    assert left == {i for i in got if not got[i][-1]}
    assert not any(r.contaminated for r in contamination(docs, benchmark.limit(0)).collect())
    assert contamination(docs.limit(0), benchmark).count() == 0


def test_contamination_of_a_million_words(spark):
    lengths = range(1, 14)
    benchmark = spark.createDataFrame([(n, " ".join(f"item{n}word{i}" for i in range(n))) for n in lengths], "item_id long, text string")
    items = {r.item_id: r.text for r in benchmark.collect()}
    filler, places = [f"w{i % 977}" for i in range(1_000_000)], {n: 4096 * 13 * n - n // 2 for n in lengths}
    for n, at in places.items():
        filler[at : at + n] = items[n].split()
    spans = find_benchmark_passages(frame(spark, [" ".join(filler)]), benchmark).first().spans
    assert sorted(tuple(s) for s in spans) == sorted((at, at + n) for n, at in places.items())


def test_urls(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    urls = [
        "http://A.example.NET/en/1?x=/", "https://example.net/de/1", "http://net", "http://myexample.net/en/", "example.net/en/", None,
        "ftp://x.org/fr/a#b", "http://fr.org/FR/", "://", "a://b?c://net/",
    ]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.filter_urls(pages, rules).collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[1][2:] == ("net/", "block") and got[2][:3] == ("net", "", None) and got[3][2] == "net/"
    assert got[4][:3] == ("", "", None) == got[5][:3] and got[6][2:] == ("org/fr/", "allow") and got[7][2] is None
    assert got[8][:2] == ("", "") and got[9][:2] == ("b", "")
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0


def test_pages_beyond_kept_rules_are_judged_by_what_similar_pages_say(spark):
    # Made-up documents and pages; the unwanted ones are full of marks.
    good, junk = "the river runs by the old stone mill", "buy### now$$$ best*** deal%%%"
    docs = frame(spark, [f"{junk if i % 2 else good} {i}" for i in range(200)])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, quality int")
    urls = [("http://a.example.com/de/1", good)] * 20 + [("http://a.example.com/fr/1", good)] * 200
    urls += [("http://deals.shop.com/fr/1", junk)] * 18 + [("http://deals.shop.com/fr/1", good)] * 2
    rows = [(i, url, f"<html><script>var x = '$$$###'</script><p>{text}</p></html>") for i, (url, text) in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    judged = url_filter.judge_contents(pages, url_filter.learn_quality(docs, labels))
    found = url_filter.filter_urls(judged, {"example.com/de/": "block"}, judged_col="judged").collect()
    assert {(r.host, r.path, r.verdict) for r in found} == {
        ("a.example.com", "/de/1", "block"), ("a.example.com", "/fr/1", "allow"), ("deals.shop.com", "/fr/1", "block")
    }


def test_mined_rules_judge_like_a_plain_search(spark):
    rows = [(["a", "b"], "block")] * 9 + [(["a", "c"], "allow")] * 9 + [(["b", "c"], "allow")]
    labelled = spark.createDataFrame(rows, "tokens array<string>, verdict string")
    rules = url_filter.mine_url_rules(labelled, min_support=0.05, min_confidence=0.8)
    sets = spark.createDataFrame([(["a", "b"],), (["c"],), (["a"],), (["a", "b", "c"],), ([],)], "tokens array<string>")
    plain = [(set(r.tokens), (r.confidence, r.support, len(r.tokens), r.verdict)) for r in rules.collect()]
    for row in url_filter.judge_by_rules(sets, rules).collect():
        assert row.mined == max(strength for tokens, strength in plain if tokens <= set(row.tokens))[-1]


@pytest.fixture(scope="module")
def costs(spark):
    plain = ["the idiot and the clown are stupid losers", "a loser is a scum and the trash is still there", "what a moron he is"] * 5
    return toxicity.character_model(frame(spark, plain))


@pytest.mark.parametrize("spelling, word", [
    ("1d10t", "idiot"), ("$cum", "scum"), ("s t u p i d", "stupid"), ("m.o.r.o.n", "moron"), ("stuuuupid", "stupid"), ("l0ser", "loser"), ("cl*wn", "clown"),
])
def test_disguised_words_are_restored(costs, spelling, word):
    assert toxicity.restore(spelling, costs) == word


def test_toxicity(spark):
    # Made-up documents: insults make them toxic, also in disguise.
    fill = ["stone", "river", "cloud", "tree", "grass", "meadow", "lake"]
    texts, toxic = [], []
    for i in range(400):
        bad = i % 4 == 0
        body = [fill[(i * k) % 7] for k in range(1, 9)] + (["moron"] if bad else [f"word{i}"])
        texts.append(" ".join(body))
        toxic.append(int(bad))
    texts += ["river m0r0n tree", "river m o r o n tree", None, "", "river tree"]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.detect_toxicity(docs, labels).collect()}
    assert [got[i].predicted for i in range(405)] == [*toxic, 1, 1, 0, 0, 0]
    assert all((r.score >= 0.5) == (r.predicted == 1) and 0 <= r.score <= 1 for r in got.values())
    left = toxicity.drop_toxic(docs, labels)
    assert left.count() == 303 and left.columns == docs.columns
    assert toxicity.detect_toxicity(docs.limit(0), labels).count() == 0


def test_toxicity_sees_words_in_disguise(spark):
    # Made-up documents: one of four insults makes every fourth of them toxic.
    insults = ["moron", "idiot", "stupid", "ass"]
    texts = [f"river stone tree {insults[i // 4 % 4] if i % 4 == 0 else 'as'} word{i} cloud" for i in range(400)]
    hidden = ["idio+", "a$$", "a$s", "stuupid", "m 0 r 0 n", "a m 0 r 0 n", "2 m o r o n", "m * r o n", "a $ $", "m0r0n!!!", "idiot$$$", "!d!ot"]
    harmless = ["1 2 3 4 5", "as $5", "river!!!", "a 1 b 2", "tree$$$", "cloud+", "* * *"]
    docs = frame(spark, texts + [f"river {word} tree" for word in hidden + harmless])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.detect_toxicity(docs, labels).collect()}
    found = {word: got[400 + i] for i, word in enumerate(hidden + harmless)}
    assert found == dict.fromkeys(hidden, 1) | dict.fromkeys(harmless, 0)


def test_term_counts_are_given_out_in_parts(costs):
    texts = pd.DataFrame({"text": [f"common word{chr(97 + n // 26)}{chr(97 + n % 26)}" for n in range(200)], "toxic": [0, 1] * 100})
    parts = list(toxicity._count_terms(iter([texts]), costs, most=50))
    assert len(parts) > 1 and max(map(len, parts)) < 60
    whole = pd.concat(toxicity._count_terms(iter([texts]), costs)).set_index("term")
    assert pd.concat(parts).groupby("term").sum().to_dict("index") == whole.to_dict("index")


def test_languages(spark):
    # Made-up languages that differ in their syllables.
    r = np.random.default_rng(1)
    kinds = {"aa": ["ka", "ru", "mo"], "bb": ["sch", "eit", "ung"], "cc": ["eau", "ois", "ent"]}
    rows = [(i, " ".join("".join(r.choice(kinds[lang], 3)) for _ in range(20)), lang) for i, lang in enumerate(list(kinds) * 60)]
    known = spark.createDataFrame(rows[:150] + [(999, None, "aa"), (998, "ka", None)], "doc_id long, text string, lang string")
    model = language_id.train_on(known)
    texts = [t for _, t, _ in rows[150:]] + [None, "", "12 !?", "ka" * 700_000]
    got = {x.doc_id: x for x in language_id.identify_languages(frame(spark, texts), model).collect()}
    assert [got[i].lang_pred for i in range(34)] == [lang for _, _, lang in rows[150:]] + ["und", "und", "und", "aa"]
    assert language_id.train_on(known.limit(0)) is None
    assert language_id.identify_languages(frame(spark, texts[:1]), None).first().lang_pred == "und"


def test_rare_languages_are_learned_from_large_tables(spark):
    # Made-up languages that differ in their syllables; one has 30 of 6,030 rows.
    r = np.random.default_rng(3)
    kinds = {"aa": ["ka", "ru", "mo"], "bb": ["sch", "eit", "ung"], "cc": ["eau", "ois", "ent"]}
    say = lambda lang: " ".join("".join(r.choice(kinds[lang], 3)) for _ in range(10))
    rows = [(i, say(lang), lang) for i, lang in enumerate(["aa", "bb"] * 3000 + ["cc"] * 30)]
    model = language_id.train_on(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most=300)
    assert [model.languages[int(model.scores(say(lang)).argmax())] for lang in kinds] == list(kinds)


def test_long_texts_teach_as_short_ones_do(spark):
    # Made-up words; each text is over the length from which only its counts are sent.
    rows = [(i, ("der hund und die katze " if i % 2 else "the dog and the cat ") * 1000, "de" if i % 2 else "en") for i in range(20)]
    model = language_id.train_on(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    plain = language_id.train([language_id.run_shares(text) for _, text, _ in rows], [lang for _, _, lang in rows])
    assert model.languages == ["de", "en"] and (model.weights == plain.weights).all()
