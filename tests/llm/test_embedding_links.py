"""Links between embeddings equal those of a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from ratingflow.llm import embedding_links
from ratingflow.llm.embedding_links import forest, linked_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, row long, other string"


def brute_force(rows, least=0.93):
    """n_links and component by id, from all pairs."""
    units = {}
    for i, vector, label in rows:
        x = np.array([np.nan if v is None else v for v in vector or [np.nan]], np.float32).astype(float)
        if label is not None and np.isfinite(x).all() and x.any():
            units[i] = (label, x / np.linalg.norm(x))
    ids = sorted(i for i, _, _ in rows)
    links = {i: set() for i in ids}
    for i in units:
        for j in units:
            (a, x), (b, y) = units[i], units[j]
            if i < j and a == b and len(x) == len(y) and x @ y >= least:
                links[i].add(j)
                links[j].add(i)
    first = {}
    for i in ids:
        todo = [i] if i not in first else []
        while todo:
            j = todo.pop()
            if j not in first:
                first[j] = i
                todo += links[j]
    return {i: (len(links[i]), first[i], first[i] == i) for i in ids}


def made_rows():
    rng = np.random.default_rng(3)
    vectors, labels = [], []

    def add(centre, spread, n, label):
        for x in centre + spread * rng.standard_normal((n, 32)) / np.sqrt(32):
            vectors.append((x * rng.uniform(0.1, 10)).tolist())
            labels.append(label)

    for label in (1, 2, None):
        add(np.zeros(32), 1, 150, label)
        same = rng.standard_normal(32)
        for n, spread in ((2, 0.1), (2, 0.35), (40, 0.1), (60, 0.27), (50, 0.33)):  # up to groups with pairs on both sides
            centre = rng.standard_normal(32)
            add(centre / np.linalg.norm(centre), spread, n, label)
        vectors += [same.tolist()] * 5
        labels += [label] * 5
    vectors += [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32, [1.0] * 16, [1.0] * 16, [1e-30] * 32, [1e30] * 32]
    labels += [1] * 10
    order = rng.permutation(len(vectors))
    return [(int(i), vectors[k], labels[k]) for i, k in enumerate(order)]


@pytest.mark.parametrize("block", [2048, 16])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_links, "BLOCK", block)
    rows = made_rows()
    frame = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in linked_vectors(frame).collect()}
    assert found == brute_force(rows)


def test_repeated_and_missing_ids(spark):
    x, y = [1.0, 2.0, 3.0, 4.0], [4.0, -3.0, 2.0, -1.0]
    rows = [(None, x, 1), (7, x, 1), (7, x, 1), (8, y, 1), (None, y, 2)]
    found = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, 0, True), (0, 2, 7, False), (7, 2, 7, False), (7, 2, 7, True), (8, 0, 8, True)
    ]


def test_no_rows(spark):
    assert linked_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_forest_connects_the_same_nodes():
    a, b = forest(np.array([5, 9, 2, 7]), np.array([9, 2, 4, 8]))
    assert sorted(zip(a.tolist(), b.tolist())) == [(4, 2), (5, 2), (8, 7), (9, 2)]
