"""Shards hold equal bytes, lose nothing, and keep like documents together."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from ratingflow.llm.sharding import kd_tree_shards, unit


def placed(docs, **how):
    dimensions = {"length": F.log2(F.octet_length("text") + 1) / 24, "kind": unit("kind")}
    return kd_tree_shards(docs, dimensions, "doc_id", "text", **how)


def test_equal_shares(spark):
    rng = random.Random(1)
    texts = [None, "", "été"] + ["x" * rng.randrange(400) for _ in range(4000)] + ["copy" * 50] * 3000
    rows = [(i, t, rng.choice(["a", "b", None])) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    for shards in (8, 5):
        found = placed(docs, shards=shards).collect()
        assert sorted(r.doc_id for r in found) == list(range(len(texts)))
        by = defaultdict(list)
        for r in found:
            data = (texts[r.doc_id] or "").encode()
            assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
            by[r.shard].append(r)
        assert sorted(by) == list(range(shards))
        fair = sum(r.size for r in found) / shards
        for part in by.values():
            assert abs(sum(r.size for r in part) - fair) < 0.005 * fair
            assert sorted(r.slot for r in part) == list(range(len(part)))
    assert len({r.shard for r in placed(docs, target_bytes=100_000).collect()}) == -(-sum(r.size for r in found) // 100_000)


def test_splits_the_widest_dimension(spark):
    rows = [(i, "x" * (10 if i % 2 else 5000), "a") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    shards = defaultdict(set)
    for r in placed(docs, shards=4).collect():
        shards[r.shard].add(r.size)
    assert sum(len(sizes) == 1 for sizes in shards.values()) >= 3


def test_no_rows(spark):
    assert placed(spark.createDataFrame([], "doc_id long, text string, kind string"), shards=8).count() == 0


def test_equal_texts_share_a_shard(spark):
    rng = random.Random(5)
    rows = []
    for group in range(5000):
        text = f"{group} " * rng.randrange(1, 60)
        rows += [(len(rows) + i, text, rng.choice("abcdefgh")) for i in range(rng.choice([1, 2, 6]))]
    found = placed(spark.createDataFrame(rows, "doc_id long, text string, kind string"), shards=8).collect()
    shards, sizes = defaultdict(set), defaultdict(int)
    for r in found:
        shards[rows[r.doc_id][1]].add(r.shard)
        sizes[r.shard] += r.size
    assert all(len(s) == 1 for s in shards.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.03 * sum(sizes.values()) / 8


def test_clashing_names(spark):
    docs = spark.range(200).selectExpr("id AS size", "repeat('x', int(id)) AS text")
    names = ["width", "low", "key", "shard", "id", "copies", "dimension_0"]
    found = kd_tree_shards(docs, {n: F.col("size") / (200 + i) for i, n in enumerate(names)}, "size", "text", shards=4)
    assert found.columns == ["size_", "size", "text_crc32", "width", "low", "key", "shard_", "id", "copies", "dimension_0", "shard", "slot"]
    assert sorted((r["size_"], r["size"]) for r in found.collect()) == [(i, i + 1) for i in range(200)]
