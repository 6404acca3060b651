"""Hand-built cases: title parsing, time buckets, snapping, ties, quartiles, bins,
the sequential model, the draw and the hold-out coverage rules.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
from decimal import ROUND_CEILING, Decimal

import pytest
from pyspark.sql import functions as F

from ratingflow.functions.time import nearest_sunday_week, utc_year
from ratingflow.operators import features as feat
from ratingflow.operators import profile as prof
from ratingflow.operators import split as split_ops
from ratingflow.operators.effects import fit_additive
from ratingflow.operators.histograms import fixed_count_histogram, fixed_width_histogram
from ratingflow.operators.nearest import nearest_key_map
from ratingflow.operators.ranking import global_row_number
from ratingflow.workspace import run_dir

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double, ts bigint"


def test_title_parsing(spark):
    rows = [
        (1, "Fighting Elegy (Kenka erejii) (1966)"),
        (2, "Y (1994-1998)"),
        (3, "X (2007-)"),
        (4, "E ()"),
        (5, "No Year"),
        (6, " \tBoomerang (1992)  "),
        (7, '"Quoted" Film (1989)'),
    ]
    movies = spark.createDataFrame(rows, "item_id bigint, title string").withColumn("genres", F.lit("Drama"))
    got = {r["item_id"]: (r["name"], r["release_year"]) for r in feat.parse_titles(movies).collect()}
    assert got == {
        1: ("Fighting Elegy (Kenka erejii)", 1966),
        2: ("Y", 1994),
        3: ("X", 2007),
        4: ("E", None),
        5: ("No Year", None),
        6: ("Boomerang", 1992),
        7: ('"Quoted" Film', 1989),
    }
    problems = {r["item_id"]: (r["year_text"], r["problem"]) for r in feat.title_problems(movies).collect()}
    assert problems == {2: ("1994-1998", "range"), 3: ("2007-", "range"), 4: ("", "bad_year"),
                        5: (None, "no_year")}


def test_week_is_nearest_sunday_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(838814399,), (838814400,), (838985046,)], "ts bigint")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [(r[0], r[1]) for r in df.select(nearest_sunday_week("ts"), utc_year("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(dt.date(1996, 7, 28), 1996), (dt.date(1996, 8, 4), 1996), (dt.date(1996, 8, 4), 1996)]


def test_golden_feature_rows(spark):
    ratings = spark.createDataFrame(
        [(1, 122, 5.0, 838985046), (1, 185, 5.0, 838983525), (1, 292, 5.0, 838983421)], RATINGS_SCHEMA)
    movies = spark.createDataFrame(
        [(122, "Boomerang (1992)", "Comedy|Romance"), (185, "Net, The (1995)", "Action|Crime|Thriller"),
         (292, "Outbreak (1995)", "(no genres listed)")],
        "item_id bigint, title string, genres string")
    got = sorted(tuple(r) for r in feat.prepare_features(ratings, movies).collect())
    assert got == [
        (1, 122, 5.0, 1992, "Comedy|Romance", 1996, 4),
        (1, 185, 5.0, 1995, "Action|Crime|Thriller", 1996, 1),
        (1, 292, 5.0, 1995, None, 1996, 1),
    ]


def test_nearest_key_ties_go_to_the_smaller_key(spark):
    train = spark.createDataFrame([(2,), (4,), (9,)], "age int")
    test = spark.createDataFrame([(3,), (7,), (50,), (None,), (4,)], "age int")
    got = {r["age"]: r["snapped_age"] for r in nearest_key_map(test, train, "age").collect()}
    assert got == {3: 2, 7: 9, 50: 9, 4: 4}


def test_top_values_keep_ties_at_the_cut(spark):
    counts = [9, 8, 7, 6, 5, 5, 1]
    rows = [(float(v),) for v, c in zip(range(1, 8), counts) for _ in range(c)]
    df = spark.createDataFrame(rows, "rating double")
    assert prof.top_values(df, 5).count() == 6


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    row = prof.numeric_summary(df, ["x"]).first()
    assert (row["q1"], row["median"], row["q3"], row["n"], row["n_null"]) == (1.75, 2.5, 3.25, 4, 1)


def test_fixed_width_bins_fill_gaps(spark):
    df = spark.createDataFrame([(2.0,), (3.0,), (7.0,), (8.0,)], "age double")
    got = [(r["centre"], r["n"]) for r in fixed_width_histogram(df, "age", 5.0).orderBy("bin").collect()]
    assert got == [(0.0, 1), (5.0, 2), (10.0, 1)]


def test_fixed_count_bins_edge_cases(spark):
    same = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = fixed_count_histogram(same, "x", 30).collect()
    assert [(r["bin"], r["n"], r["density"]) for r in rows] == [(0, 2, None)]
    empty = spark.createDataFrame([(None,)], "x double")
    assert fixed_count_histogram(empty, "x", 30).count() == 0
    spread = spark.createDataFrame([(float(v),) for v in range(100)], "x double")
    hist = fixed_count_histogram(spread, "x", 10).collect()
    assert len(hist) == 10 and sum(r["n"] for r in hist) == 100


HAND_TRAIN = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 20, 1.0), (3, 20, 2.0)]


def test_hand_computed_model(spark):
    train = spark.createDataFrame(HAND_TRAIN, "user_id bigint, item_id bigint, rating double")
    model = fit_additive(train, [("item", "item_id"), ("user", "user_id")], [0.0, 1.0], run_dir(spark, "hand"))
    assert model.mu == 3.0
    for slot, expected in ((0, {("item", "10"): 1.5, ("item", "20"): -1.0, ("user", "1"): 0.75,
                                ("user", "2"): -0.75, ("user", "3"): 0.0}),
                           (1, {("item", "10"): 1.0, ("item", "20"): -0.75, ("user", "1"): 7 / 12,
                                ("user", "2"): -5 / 12, ("user", "3"): -0.125})):
        got = {(r["effect"], r["key_value"]): r["b"] for r in model.effects(slot).collect() if r["effect"] != "mu"}
        assert got.keys() == expected.keys()
        for key, value in expected.items():
            assert got[key] == pytest.approx(value, abs=1e-12)
    probe = spark.createDataFrame([(3, 10, 4.0)], "user_id bigint, item_id bigint, rating double")
    assert model.predict(probe, slot=0).first()["prediction"] == pytest.approx(4.5)
    assert model.predict(probe, slot=1).first()["prediction"] == pytest.approx(3.875)


def test_sweep_equals_separate_fits_and_unseen_keys_count_zero(spark):
    train = spark.createDataFrame(HAND_TRAIN, "user_id bigint, item_id bigint, rating double")
    test = spark.createDataFrame([(3, 10, 4.0), (9, 99, 3.0)], "user_id bigint, item_id bigint, rating double")
    effects = [("item", "item_id"), ("user", "user_id")]
    grid = [0.0, 0.5, 2.0]
    swept = {r["lambda"]: r["rmse"] for r in fit_additive(train, effects, grid, run_dir(spark, "g")).rmse_curve(test).collect()}
    for lam in grid:
        single = fit_additive(train, effects, lam, run_dir(spark, "s")).rmse_curve(test).first()["rmse"]
        assert swept[lam] == pytest.approx(single, abs=1e-12)
    scored = fit_additive(train, effects, 0.0, run_dir(spark, "z")).predict(test).collect()
    unseen = [r for r in scored if r["user_id"] == 9][0]
    assert unseen["prediction"] == pytest.approx(3.0)


def test_null_key_is_one_group(spark):
    train = spark.createDataFrame([(1, None, 4.0), (2, None, 2.0), (3, 5, 3.0)], "user_id bigint, age int, rating double")
    model = fit_additive(train, [("age", "age")], 0.0, run_dir(spark, "nullage"))
    got = {r["key_value"]: (r["b"], r["n"]) for r in model.effects().collect() if r["effect"] == "age"}
    assert got == {None: (0.0, 2), "5": (0.0, 1)}


def _brute_draw(rows, p, seed):
    """Reference draw in plain Python: quartile strata, MD5 order, ceil(n p) each."""
    values = sorted(r[2] for r in rows)

    def q(f):
        pos = (len(values) - 1) * f
        lo = math.floor(pos)
        hi = min(lo + 1, len(values) - 1)
        return values[lo] + (values[hi] - values[lo]) * (pos - lo)

    breaks = sorted({values[0], q(0.25), q(0.5), q(0.75), values[-1]})
    inner = breaks[1:-1]
    strata: dict[int, list] = {}
    for r in rows:
        s = 1 + sum(1 for b in inner if r[2] > b)
        h = hashlib.md5(f"{seed}|{r[0]}|{r[1]}|{r[3]}|{int(r[2] * 2)}".encode()).hexdigest()
        strata.setdefault(s, []).append((h, r))
    drawn = []
    for s, members in strata.items():
        members.sort(key=lambda t: t[0])
        k = int((Decimal(len(members)) * Decimal(str(p))).to_integral_value(ROUND_CEILING))
        drawn += [(r, s) for _, r in members[:k]]
    return sorted(drawn)


def test_draw_matches_brute_force_with_copies(spark):
    rows = [(u, i, [0.5, 1.0, 3.0, 3.5, 4.0, 5.0][(u * 7 + i) % 6], 1_000_000 + u * 1000 + i)
            for u in range(1, 40) for i in range(1, 25) if (u + i) % 3]
    rows += [(7, 3, 4.0, 5)] * 300  # a large group of identical copies
    df = spark.createDataFrame(rows, RATINGS_SCHEMA)
    marked = split_ops.stratified_draw(df, 0.1, 1, f"{run_dir(spark, 'draw')}/stage")
    got = sorted((tuple(r[:4]), r["stratum"]) for r in marked.where("drawn").collect())
    assert got == [(tuple(r), s) for r, s in _brute_draw(rows, 0.1, 1)]
    assert marked.count() == len(rows)


def test_holdout_moves_or_drops_cold_rows(spark):
    rows = [(1, 1, 4.0, 10), (1, 2, 3.0, 20), (2, 1, 5.0, 30), (2, 2, 2.0, 40), (3, 1, 1.0, 50)]
    df = spark.createDataFrame(rows, RATINGS_SCHEMA)
    marked = split_ops.stratified_draw(df, 1.0, 1, f"{run_dir(spark, 'all')}/stage").drop("stratum")
    train, test = split_ops.holdout(marked, ["user_id", "item_id"], "train", f"{run_dir(spark, 'h')}/sides")
    assert test.count() == 0 and train.count() == len(rows)
    train, test = split_ops.holdout(marked, ["user_id", "item_id"], "drop", f"{run_dir(spark, 'd')}/sides")
    assert test.count() == 0 and train.count() == 0


def test_holdout_properties_on_tables(spark, small_tables):
    from ratingflow.plans.common import holdout_sides

    train, test = holdout_sides(spark, small_tables, "four_key")
    n_valid = feat.valid_ratings(spark.read.parquet(f"{small_tables}/ratings.parquet")).count()
    assert train.count() + test.count() == n_valid
    for key in ("user_id", "item_id", "week"):
        assert test.join(train.select(key).distinct(), key, "left_anti").count() == 0
    assert test.join(train.select("genres").distinct(), test["genres"].eqNullSafe(train["genres"]),
                     "left_anti").count() == 0


def test_global_rank_is_gap_free(spark):
    df = spark.createDataFrame([(i, (i * 37) % 11) for i in range(200)], "item_id long, n long")
    ranked = global_row_number(df, [F.desc("n"), F.asc("item_id")], partitions=5).collect()
    expected = sorted(((-r[1], r[0]) for r in df.collect()))
    got = sorted((r["rank"], -r["n"], r["item_id"]) for r in ranked)
    assert [(a, b) for _, a, b in got] == expected
    assert [r for r, _, _ in got] == list(range(1, 201))


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_nearest_key_across_partition_borders(spark, partitions):
    import random

    rng = random.Random(7)
    train_keys = sorted(rng.sample(range(-500, 500), 40))
    test_keys = rng.sample(range(-600, 600), 200)
    train = spark.createDataFrame([(k,) for k in train_keys], "age int")
    test = spark.createDataFrame([(k,) for k in test_keys] + [(None,)], "age int")
    got = {r["age"]: r["snapped_age"] for r in nearest_key_map(test, train, "age", partitions=partitions).collect()}
    want = {k: min(train_keys, key=lambda t: (abs(t - k), t)) for k in test_keys}
    assert got == want
