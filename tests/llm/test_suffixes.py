"""Repeated byte strings against a brute-force search, on texts made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from ratingflow.llm import suffixes
from ratingflow.llm.suffixes import remove_repeated_bytes, sort_suffixes
from ratingflow.llm.texts import _BYTE_VALUE, PrefixHash


def brute_force(texts, window):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + window] for d in data for i in range(len(d) - window + 1))
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - window + 1):
            if count[d[i : i + window]] > 1:
                gone[i : i + window] = [True] * window
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)


def test_matches_brute_force(documents):
    rng = random.Random(9)
    letters = "abcdefgh é日"
    shared = ["".join(rng.choice(letters) for _ in range(120)) for _ in range(6)]
    texts = [None, "", "short", "x" * 90, "ab" * 60, "abc" * 50]
    for _ in range(150):
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(120)))
        for _ in range(rng.randrange(3)):
            source, at = rng.choice(shared), rng.randrange(len(text) + 1)
            begin = rng.randrange(60)
            text = text[:at] + source[begin : begin + rng.randrange(15, 70)] + text[at:]
        texts.append(text)
    texts += texts[30:36] + [shared[0] + texts[40], shared[0]]
    found = remove_repeated_bytes(documents(texts), window=20, anchor=6).collect()
    assert len(found) == len(texts)
    expected = list(brute_force(texts, 20))
    for r in found:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == expected[r.doc_id]


def test_short_passage_in_many_texts(documents, monkeypatch):
    """A passage shorter than a window brings no text together, in one group of texts or in several."""
    rng = random.Random(4)
    noise = lambda n: "".join(rng.choice("abcdefghijklmnop") for _ in range(n))
    passage, repeated = noise(15), noise(30)
    texts = [noise(40) + passage + noise(40) for _ in range(300)] + [noise(9) + repeated + noise(9) for _ in range(40)]
    find = suffixes._repeated_windows

    def few(rows, window):
        assert len(rows) < 250
        return find(rows, window)

    monkeypatch.setattr(suffixes, "_repeated_windows", few)
    expected = list(brute_force(texts, 20))
    for size in (suffixes.PART_BYTES, 4000):
        monkeypatch.setattr(suffixes, "PART_BYTES", size)
        found = remove_repeated_bytes(documents(texts), window=20, anchor=6).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == dict(enumerate(expected))


def test_sorts_suffixes_within_segments():
    rng = np.random.default_rng(3)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    starts = rng.integers(0, 2900, 500)
    ends = np.array([1, 4, 4 + 77, 300, 500])
    end = np.repeat(ends, np.diff(ends, prepend=0))
    begin = np.repeat(np.append(0, ends[:-1]), np.diff(ends, prepend=0))
    order = sort_suffixes(data, PrefixHash(_BYTE_VALUE[data]), starts, begin, end, 40)
    for i, j in zip([0, *ends[:-1]], ends):
        assert order[i:j].tolist() == sorted(starts[i:j].tolist(), key=lambda s: data[s : s + 40].tobytes())


def test_no_rows(documents):
    assert remove_repeated_bytes(documents([None]).where("false")).count() == 0
