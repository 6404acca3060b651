"""Recommendations against brute force over all pairs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations
from math import sqrt

import pyarrow as pa
import pytest

from frames import diff, duck, duck_rows, spark_rows
from ratingflow.operators import cooccurrence
from ratingflow.operators.cooccurrence import common_partners
from ratingflow.operators.factors import fit_factors, inner_product
from ratingflow.operators.recommend import top_unrated
from ratingflow.operators.trees import SUMMED_ROWS, add_tree_outputs, fit_trees
from ratingflow.plans import modelling, recommending


@pytest.mark.parametrize("job", ["recommend_films", "also_liked_films", "recommendation_quality"])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_matches_reference(spark, data_dir, job, tables):
    folder = str(data_dir / tables)
    cols, got = spark_rows(getattr(recommending, job)(spark, folder))
    want_cols, want = duck_rows(duck(folder), getattr(recommending, f"{job.upper()}_SQL"))
    assert cols == want_cols
    assert got == want, diff(got, want)


def test_first_unrated_places(spark):
    rng = random.Random(1)
    n_films, rated = 300, {}
    for user in range(40):
        rated[user] = set(rng.sample(range(1, n_films + 1), rng.choice([0, 1, 5, 100])))
    rated |= {50: set(range(1, 96)), 51: set(range(1, 301)), 52: set(range(1, 301)) - {7, 299}, 53: {999}}
    rows = [(u, f) for u, films in rated.items() for f in films for _ in range(2)] + [(u, 999) for u in rated]
    films = spark.range(1, n_films + 1).selectExpr("id AS item_id", "id AS place")
    history = spark.createDataFrame(rows, "user_id long, item_id long")
    for first in (10, 100, 1000):
        found = defaultdict(dict)
        for r in top_unrated(history, films, 10, first).collect():
            for place in range(r.begin, r.end + 1):
                found[r.user_id][r.before + place - r.begin] = place
        for user, films_of in rated.items():
            free = [f for f in range(1, n_films + 1) if f not in films_of][:10]
            assert found[user] == dict(enumerate(free))


@pytest.mark.parametrize("block", [2048, 16, 5])
def test_common_partners(spark, monkeypatch, block):
    monkeypatch.setattr(cooccurrence, "BLOCK_FILMS", block)
    monkeypatch.setattr(cooccurrence, "STEP_PAIRS", 50)
    rng = random.Random(2)
    likes = {(u, rng.randrange(40) ** 2) for u in range(60) for _ in range(rng.choice([1, 3, 20]))}
    likes |= {(99, i**2) for i in range(45)}  # an account that likes every film
    n = Counter(i for _, i in likes)
    films = defaultdict(list)
    for user, item in likes:
        films[user].append(item)
    both = Counter(pair for items in films.values() for pair in permutations(items, 2))
    best = defaultdict(list)
    for (a, b), count in both.items():
        best[a].append((-round(count / (sqrt(n[a] * n[b]) + 2), 6), b, count))
    expected = {(a, rank, b, count) for a, others in best.items() for rank, (_, b, count) in enumerate(sorted(others)[:4], 1)}
    frame = spark.createDataFrame([*likes, *list(likes)[:50]], "user_id long, item_id long")
    assert {tuple(r)[:4] for r in common_partners(frame, 4, 2).collect()} == expected
    assert common_partners(frame.limit(0), 4, 2).count() == 0


def test_lists_are_passed_on_in_small_parts(monkeypatch):
    monkeypatch.setattr(cooccurrence, "SEND_BYTES", 10_000, raising=False)
    lists = pa.RecordBatch.from_arrays([pa.array([list(range(u, 4000, 7)) for u in range(7)], pa.list_(pa.int64()))], ["films"])
    sent = list(cooccurrence._lists(iter([lists]), 40))
    assert sum(b.num_rows for b in sent) == 40 * 41 // 2
    assert max(b.nbytes for b in sent) < 15_000


def test_factors_recover_common_tastes(spark, scratch):
    rng = random.Random(3)
    taste = {**{("u", u): rng.choice([-1, 1]) for u in range(80)}, **{("f", f): rng.choice([-1, 1]) for f in range(60)}}
    rows = [(u + 10**12, f, float(taste["u", u] * taste["f", f])) for u in range(80) for f in range(60) if rng.random() < 0.5]
    rows += [(10**12, f, v) for u, f, v in rows if u == 10**12] * 20
    frame = spark.createDataFrame(rows, "user_id long, item_id long, residual double")
    users, films = fit_factors(frame, "residual", scratch + "/factors", rank=4, penalty=0.02)
    assert (users.count(), films.count()) == (80, 60)
    pairs = spark.createDataFrame([(u + 10**12, f) for u in range(80) for f in range(60)] + [(5, 5)], "user_id long, item_id long")
    scored = pairs.join(users, "user_id", "left").join(films, "item_id", "left")
    for r in scored.withColumn("p", inner_product("user_factors", "item_factors")).collect():
        assert r.p == 0 if r.user_id == 5 else abs(r.p - taste["u", r.user_id - 10**12] * taste["f", r.item_id]) < 0.5


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, outputs", [("factor_model_predictions", ["prediction"]), ("tree_model_predictions", ["boosted", "forest"])])
def test_learned_models_are_near_the_baseline(spark, data_dir, job, outputs, tables):
    folder = str(data_dir / tables)
    found = getattr(recommending, job)(spark, folder)
    assert found.columns == ["user_id", "item_id", "ts", "rating", *outputs]
    rows = found.collect()
    test = modelling.holdout_split(spark, folder).where("is_test").select("user_id", "item_id", "ts", "rating").collect()
    assert Counter(r[:4] for r in rows) == Counter(map(tuple, test))
    board = {r.method: r.rmse for r in modelling.model_leaderboard(spark, folder).collect()}
    for output in outputs:
        assert len({(*r[:3], r[output]) for r in rows}) == len({r[:3] for r in rows})
        error = sqrt(sum((r[output] - r.rating) ** 2 for r in rows) / len(rows))
        assert error <= 1.02 * board["Regularized Movie + User Effect Model"]


def test_trees_find_what_depends_on_several_inputs(spark, scratch):
    rng = random.Random(4)
    rows = [(rng.randrange(10), rng.randrange(2), 0.0) for _ in range(4000)]
    rows = [(a, b, float(a > 4) if b else 0.0) for a, b, _ in rows]
    frame = spark.createDataFrame(rows, "a int, b int, value double")
    models = fit_trees(frame, ["a", "b"], "value", f"{scratch}/trees")
    for r in add_tree_outputs(frame, ["a", "b"], models).distinct().collect():
        assert abs(r.boosted - r.value) < 0.1 and abs(r.forest - r.value) < 0.4


def test_trees_are_grown_on_summed_rows(spark, scratch):
    rows = spark.range(20_000).selectExpr("id % 7 AS a", "id AS b", "CAST(id % 2 AS double) AS value")
    fit_trees(rows, ["a", "b"], "value", f"{scratch}/trees")
    grown_on = spark.read.parquet(f"{scratch}/trees/inputs")
    weights = [r.weight for r in grown_on.collect()]
    assert len(weights) < 1000 and max(weights) <= SUMMED_ROWS
    assert abs(sum(weights) - 20_000) < 1e-6
