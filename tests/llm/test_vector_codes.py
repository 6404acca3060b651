"""Codes and codebooks equal those of a plain calculation with whole numbers."""

from __future__ import annotations

import hashlib
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingflow.llm.vector_codes import codebooks_digest, compress_vectors, compressed_embeddings, hilbert_places, nearest_entries, shortlist

SCHEMA = "vec_id long, embedding array<float>, label int, code string, `row` int"


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """The same by loops over Python's whole numbers: ({vec_id: (code, error)}, codebooks)."""
    kept = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    size = len(next(iter(kept.values()))) // parts
    cut = {i: [v[p * size : (p + 1) * size] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for x in cut.values():
                groups.setdefault(nearest(x[p], books[p])[1], []).append(x[p])
            for k, group in groups.items():
                books[p][k] = [sum(c) // len(group) for c in zip(*group)]
    found = {i: [nearest(x[p], books[p]) for p in range(parts)] for i, x in cut.items()}
    return {i: ("".join(f"{k:02x}" for _, k in n), sum(d for d, _ in n)) for i, n in found.items()}, books


def made_rows(n=500, length=8):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.standard_normal((n, length)), 2)  # with ties
    vectors[: n // 3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float).tolist()
    vectors += [None, [], [None] * length, [1.0] * (length - 1) + [float("nan")], [float("-inf")] * length]
    return [(int(i) - 20, v) for i, v in zip(rng.permutation(len(vectors)), vectors)]


@pytest.mark.parametrize("entries", [256, 7])
def test_equals_plain_calculation(spark, entries):
    rows = made_rows()
    frame = spark.createDataFrame([(i, v, 1, "x", 2) for i, v in rows], SCHEMA).drop("code")
    codes, codebooks = compress_vectors(frame, entries=entries)
    expected, books = plain_codes(rows, entries=entries)
    assert codebooks.tolist() == books
    assert {r.vec_id: (r.code, r.code_error) for r in codes.collect()} == expected
    assert codes.columns == ["vec_id", "label", "row", "code", "code_error"]


def test_table_of_embeddings(spark, scratch):
    rows = made_rows(300)
    label = {i: None if i % 3 == 0 else i % 3 for i, _ in rows}
    frame = spark.createDataFrame([(i, v, label[i], "x", 2) for i, v in rows], SCHEMA)
    frame.write.parquet(f"{scratch}/embeddings.parquet")
    expected, books = plain_codes(rows)
    digest = hashlib.sha256(",".join(str(x) for x in itertools.chain(*itertools.chain(*books))).encode()).hexdigest()
    of_label = {k: sum(e for i, (_, e) in expected.items() if label[i] == k) for k in set(label.values())}
    found = compressed_embeddings(spark, scratch)
    assert sorted(map(tuple, found.collect())) == sorted((i, c, e, of_label[label[i]], digest) for i, (c, e) in expected.items())


def test_few_and_odd_rows(spark):
    empty = spark.createDataFrame([], SCHEMA).drop("code")
    assert compress_vectors(empty)[0].count() == 0
    rows = [(None, [1.0] * 4, 1, 1), (3, [1e30, 0.0, 0.0, 0.0], 1, 1), (3, [0.0] * 4, 1, 1), (3, [0.0] * 4, 1, 1), (4, [1.0] * 8, 1, 1)]
    codes, codebooks = compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, `row` int"))
    assert codebooks.shape == (4, 4, 1)
    assert sorted((r.vec_id or 0, r.code, r.code_error) for r in codes.collect()) == [
        (0, "03030303", 0), (3, "00000000", 0), (3, "00000000", 0), (3, "02000000", 0)
    ]
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(spark.range(3).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding")))


def test_curve_visits_neighbours():
    for dimensions, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        places = [bytes(p) for p in hilbert_places(cells, bits)]
        assert len(set(places)) == len(cells)
        along = cells[sorted(range(len(cells)), key=places.__getitem__)]
        assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_shortlist_and_kernel_are_exact():
    rng = np.random.default_rng(2)
    for largest in (3, 1000, 1 << 24):
        entries = rng.integers(-largest, largest + 1, (40, 3))
        points = entries[0] + rng.integers(-(largest // 9) - 1, largest // 9 + 2, (30, 3))
        distances = ((points[:, None].astype(object) - entries.astype(object)) ** 2).sum(axis=2)
        near = shortlist(points.min(axis=0), points.max(axis=0), entries)
        code, error = nearest_entries(points, entries[near])
        assert near[code].tolist() == [int(np.argmin(d)) for d in distances]
        assert error.tolist() == [min(d) for d in distances]


def test_digest():
    assert codebooks_digest(np.array([[[1, -2]], [[3, 4]]])) == hashlib.sha256(b"1,-2,3,4").hexdigest()
