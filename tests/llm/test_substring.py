"""Repeated passages against a brute-force search, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from ratingflow.llm.substring import remove_repeated_passages


def brute_force(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    count = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = {}
    for doc, w in enumerate(words):
        gone = {
            j for i in range(len(w) - window + 1) if count[tuple(w[i : i + window])] > 1 for j in range(i, i + window)
        }
        out[doc] = (len(w), len(gone), [x for j, x in enumerate(w) if j not in gone])
    return out


def test_matches_brute_force(documents):
    rng = random.Random(3)
    passage = [f"shared{i}" for i in range(60)]
    texts = [None, "", "   ", "\n", "one", "same text " * 30, " edge word stays  "]
    for i in range(120):
        words = [rng.choice(["été", "tree", "river", "a", "日本"]) + str(rng.randrange(400)) for _ in range(rng.randrange(80))]
        if i % 3 == 0:
            at = rng.randrange(len(words) + 1)
            begin = rng.randrange(40)
            words[at:at] = passage[begin : begin + rng.randrange(5, 40)]
        texts.append("".join(w + rng.choice([" ", "\n", "  ", "\t"]) for w in words).rstrip(rng.choice([" ", "x"])))
    texts += texts[20:25]
    rows = remove_repeated_passages(documents(texts), window=7).collect()
    expected = brute_force(texts, 7)
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_removed, re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) == expected[r.doc_id]
        assert r.part == "part of the row"
        assert (r.text is None) == (texts[r.doc_id] is None)


def test_no_rows(documents):
    assert remove_repeated_passages(documents([None]).where("false")).count() == 0
