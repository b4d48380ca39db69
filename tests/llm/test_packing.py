"""Packing: every document's tokens are found again, in few sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from playtrace.llm.packing import _Encoder, pack, pack_histogram


def test_documents_round_trip(spark):
    r = random.Random(5)
    texts = [" ".join(r.choices(["alpha", "beta,", "Gamma.\n", "1234", "naïve", "\n\nx", "<|endoftext|>"], k=r.choice([1, 5, 40, 200, 900]))) for _ in range(150)]
    texts += [None, "", " ", "two  spaces", "a \n b", "a\u00a0 b", " lead", "trail ", "\n", "one<|endoftext|>two", "a\n <|endoftext|> b"] + ["same text"] * 50
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in texts]

    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack(docs).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
        assert row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length].tobytes())
    for i, own in enumerate(ids):
        found = sorted(pieces[i], key=lambda p: p.piece)
        assert [p.piece for p in found] == list(range(len(found)))
        assert [p.start for p in found] == [0, *np.cumsum([p.length for p in found])[:-1]]
        assert sum(p.length for p in found) == len(own) and all(p.length == 1024 for p in found[1:])
        assert len(own) > 1024 or len(found) == 1
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 1024
    assert pack(docs.limit(0)).count() == 0


def test_new_words_are_tokenised_together():
    encode = _Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sent, ids = [], encode.ids
    encode.ids = lambda texts: sent.extend(texts) or ids(texts)
    texts = [" ".join(f"word{n},\n" for n in range(at, at + 100)) for at in range(0, 900, 100)]
    found = encode(pa.array(texts))
    assert len(sent) == len(texts) + 1
    assert found == ids(texts)


def test_histograms_pack_tightly():
    r = np.random.default_rng(2)
    for lengths in (r.integers(1, 257, 5000), r.geometric(0.02, 5000).clip(1, 256), np.full(1000, 100), np.array([256, 1])):
        counts = np.bincount(lengths, minlength=257)
        packed = pack_histogram(counts)
        again = np.zeros(257, int)
        for n, content in packed:
            assert sum(content) <= 256
            for length in content:
                again[length] += n
        assert (again == counts).all()
        bound = -(-int(lengths.sum()) // 256) if lengths[0] != 100 else 500
        assert sum(n for n, _ in packed) <= bound * 1.01 + 1


def test_many_short_documents_fill_the_open_sequences():
    counts = np.zeros(1025, np.int64)
    counts[600], counts[10] = 10_000, 420_000
    packed = pack_histogram(counts)
    assert sum(n for n, _ in packed) == 10_000
    for length in (600, 10):
        assert sum(n * content.count(length) for n, content in packed) == counts[length]
    assert all(sum(content) <= 1024 for _, content in packed)
