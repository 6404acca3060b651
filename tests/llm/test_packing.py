"""Packed sequences: token ids against the tokenizer itself, and every place filled once.

The texts are made up for the test.
"""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from ratingflow.llm.packing import default_tokenizer, pack, plan_bins
from ratingflow.llm.tokens import token_pieces


def test_ids_equal_the_tokenizers(documents):
    rng = random.Random(2)
    parts = ["Hello", "it's", "WE'LL", "naïve", "J̌a", "ÉTÉ", "x%%%y", "…,", "12ab", "日本語", "<|endoftext|>", "a b",
             "don''t", "'s", "\x1f", "ß", "ΑΣ", "c<d>", "≠", "😀!", "The", "the,"]
    texts = [None, "", " ", *parts] + [rng.choice([" ", "\n", "", "\t"]).join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)]
    texts += ["word <|endoftext|>" * 200_000]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    found = defaultdict(dict)
    for r in token_pieces(documents(texts), default_tokenizer(), 16, 1).collect():
        assert r.start == 16 * r.piece and len(r.ids) == 4 * r.length
        found[r.doc_id][r.piece] = np.frombuffer(r.ids, "<u4").tolist()
    for i, text in enumerate(texts):
        pieces = [found[i][k] for k in range(len(found[i]))]
        assert all(len(p) == 16 for p in pieces[:-1]) and 0 < len(pieces[-1]) <= 16
        assert sum(pieces, []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_every_piece_has_a_place(spark):
    rng = random.Random(4)
    rows = [(i, min(100, int(rng.expovariate(1 / 20)) + 1)) for i in range(3000)] + [(i, 7) for i in range(3000, 5000)]
    packed = pack(spark.createDataFrame(rows, "id long, length long"), "id", capacity=100).collect()
    assert sorted((r.id, r.length) for r in packed) == rows
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 100
    assert len(sequences) <= 1.002 * sum(n for _, n in rows) / 100 + 1


def test_two_documents_replace_the_smallest():
    counts = np.zeros(11, np.int64)
    counts[[6, 3, 2]] = [1, 1, 2]  # greedy: 6 + 3, one place left; then 3 gives way to 2 + 2
    assert {(r[0], r[3]) for r in plan_bins(counts, 10)} == {(6, 0), (2, 0), (3, 1)}


def test_no_rows(spark):
    assert pack(spark.createDataFrame([], "id long, length long"), "id").count() == 0


def test_columns_with_clashing_names(spark):
    names = ["id", "size", "begin", "until", "first", "number", "run", "bucket", "before", "Offset", "sequence_id"]
    pieces = spark.createDataFrame([tuple([i] + [i % 5 + 1] * 10) for i in range(50)], ", ".join(f"{n} long" for n in names))
    packed = pack(pieces, "id", capacity=10, length="size")
    assert packed.columns == names[:-2] + ["sequence_id", "offset"]
    rows = packed.collect()
    assert sorted(tuple(r)[:9] for r in rows) == sorted(tuple(r)[:9] for r in pieces.collect())
    assert len({(r.sequence_id, r.offset + i) for r in rows for i in range(r["size"])}) == 150
