"""Near-duplicate classes against all pairs, and signatures against the similarity they estimate.

The texts are made up for the test.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ratingflow.llm import near_duplicates
from ratingflow.llm.components import connected_components
from ratingflow.llm.near_duplicates import near_duplicate_classes, shingles, signatures
from ratingflow.llm.texts import slices


def classes_of(pairs, nodes):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block_texts", [near_duplicates.BLOCK_TEXTS, 2])
def test_matches_all_pairs(documents, monkeypatch, block_texts):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block_texts)
    rng = random.Random(5)
    texts = [None, "", " ", "one two", "one two", "one  two", "one two three"]
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(60, 200))]
        texts.append(" ".join(words))
        for _ in range(rng.randrange(9)):  # a chain of edits: its ends may be far apart
            words = list(words)
            for _ in range(rng.choice([0, 1, 1, 2])):
                words[rng.randrange(len(words))] = f"new{rng.randrange(99999)}"
            texts.append(" ".join(words))
    order = list(range(len(texts)))
    rng.shuffle(order)
    texts = [texts[i] for i in order]
    sets = [shingle_set(t) for t in texts]
    links = [
        (a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    ]
    found = near_duplicate_classes(documents(texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == classes_of(links, range(len(texts)))
    assert len(found) == len(texts)


def test_large_class_is_not_compared_with_itself(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 10)
    classes = [1] * 200 + [2] * 30 + list(range(3, 12)) + [500, 501]
    rows = [(i, c, 7 if c < 500 else 8, f"text {i}") for i, c in enumerate(classes)]
    sent = near_duplicates.block_pairs(spark.createDataFrame(rows, "id long, class long, family long, text string")).collect()
    tasks = defaultdict(list)
    for r in sent:
        tasks[r.family, r.first, r.second].append(r)
    met = {frozenset((a.text, b.text)) for task in tasks.values() for a, b in combinations(task, 2)}
    for a, b in combinations(rows, 2):
        if a[1] != b[1] and a[2] == b[2]:
            assert frozenset((a[3], b[3])) in met
    # The 20 blocks of the largest class meet the 3 of the second and the one that the small classes share.
    assert Counter(r["class"] for r in sent)[1] == 200 * 4


def test_lines_repeated_more_often(documents):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(99999)}" for _ in range(400)]
        texts += [" ".join(words), " ".join(words + words[100:112] * 40)]
    found = near_duplicate_classes(documents(texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i // 2 * 2 for i in range(len(texts))}


def test_no_rows(documents):
    assert near_duplicate_classes(documents([None]).where("false")).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (3, 9), (9, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    nodes = {n for a, b in edges for n in (a, b) if a != b}
    assert {r.node: r.component for r in found} == classes_of([e for e in edges if e[0] != e[1]], nodes)
    assert len(found) == len(nodes)


def test_signatures_estimate_weighted_similarity():
    common = "a b c d e f g h i j k l m n o p q r s t u v w x y z "
    pair = [common * 3 + "1 2 3 4 5 6 7 8", common * 2 + "9 10 11 12 13 14 15 16 17 18"]
    (texts,) = slices(pa.array(pair))
    doc, codes, weight = shingles(texts)
    first, second = ({c: w for d, c, w in zip(doc, codes, weight) if d == i} for i in (0, 1))
    shared = first.keys() & second.keys()
    exact = sum(
        1 / sum(max(first.get(k, 0) / first[c], second.get(k, 0) / second[c]) for k in first.keys() | second.keys())
        for c in shared
    )
    a, b = signatures(doc, codes, weight, 2, 20_000)
    assert abs(np.mean(a == b) - exact) < 0.02
