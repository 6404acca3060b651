"""The weak-label classifier: labeller accuracies on made-up votes, and held-out documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ratingflow.llm.classifier import GO, NONE, STAY, classified_documents, estimate, fit, judge, people_labels


def test_estimates_labeller_accuracies():
    rng = np.random.default_rng(0)
    truth = rng.random(50_000) < 0.3
    accuracy = [0.9, 0.8, 0.7, 0.95]
    votes = np.stack([np.where(rng.random(len(truth)) < a, truth, ~truth).astype(int) for a in accuracy], axis=1)
    votes[rng.random(votes.shape) < 0.3] = NONE
    patterns, number, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    posterior, rates = estimate(patterns, counts)
    for i, a in enumerate(accuracy):
        assert abs(rates[i][GO][GO] / (rates[i][GO][GO] + rates[i][GO][STAY]) - a) < 0.03
    assert np.mean((posterior[number.ravel()] > 0.5) == truth) > 0.92


def test_held_out_documents(spark, data_dir):
    tables = str(data_dir / "sf0.1")
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("id"), F.lit(4)) == 0
    people = people_labels(labels)
    scores = judge(docs, fit(docs, people.where(~held_out)))
    rates = {
        r.go: r.kept
        for r in scores.join(people.where(held_out), scores["doc_id"] == people["id"]).groupBy("go")
        .agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    }
    assert rates[False] > 0.98 and rates[True] < 0.15


def test_odd_rows(spark, documents):
    docs = documents([None, "", "  ", "plain words"])
    assert judge(docs, fit(docs)).count() == 4
    none = docs.where("false")
    assert judge(none, fit(none)).count() == 0
