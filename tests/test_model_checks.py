"""Jobs that examine the models: against each other and against plain Python."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import md5
from math import sqrt

import pytest
from pyspark.sql import functions as F

from frames import Rows, spark_rows
from ratingflow import workspace
from ratingflow.operators import effects, split
from ratingflow.operators.effects import fit_additive, join_effects, predict_all
from ratingflow.operators.split import coverage_flags, stratified_draw
from ratingflow.plans import modelling, profiling
from ratingflow.plans.common import holdout_sides, model_sides
from ratingflow.workspace import run_dir, session_conf


def test_errors_by_support_add_up_to_the_report(spark, small_tables):
    rows = modelling.error_by_support(spark, small_tables).collect()
    board = {r.method: r.rmse for r in modelling.main_model_report(spark, small_tables).collect()}
    n = sum(r.n for r in rows)
    assert n == modelling.holdout_split(spark, small_tables).where("is_test").count()
    assert len({r.min_support for r in rows}) == len(rows) > 1
    assert {r.min_support for r in rows} <= {10**i for i in range(9)}
    plain, shrunk = (sqrt(sum(r.n * r[c] ** 2 for r in rows) / n) for c in ("rmse_plain", "rmse_shrunk"))
    assert plain == pytest.approx(board["Movie + User + Age Effects Model"])
    assert shrunk == pytest.approx(board["Regularized Movie + User + age Effect Model"])


def expected_backtest(rows, year):
    return expected_errors([r for r in rows if r.rating_year < year], [r for r in rows if r.rating_year == year])


def expected_errors(train, test):
    mu = sum(r.rating for r in train) / len(train)
    effects = {}
    for key in ("item_id", "user_id", "age"):
        sums, n = defaultdict(float), defaultdict(int)
        for r in train:
            sums[r[key]] += r.rating - mu - sum(b[r[k]] for k, b in effects.items())
            n[r[key]] += 1
        effects[key] = {v: s / (n[v] + 5.5) for v, s in sums.items()}
    ages = sorted(a for a in effects["age"] if a is not None)

    def prediction(r):
        age = r.age if r.age is None else min(ages, key=lambda a: (abs(a - r.age), a))
        return mu + effects["item_id"].get(r.item_id, 0) + effects["user_id"].get(r.user_id, 0) + effects["age"].get(age, 0)

    return (
        len(train), len(test),
        sum(r.user_id not in effects["user_id"] for r in test), sum(r.item_id not in effects["item_id"] for r in test),
        sqrt(sum((mu - r.rating) ** 2 for r in test) / len(test)),
        sqrt(sum((prediction(r) - r.rating) ** 2 for r in test) / len(test)),
    )


def test_backtest_uses_earlier_years_only(spark, small_tables):
    rows = profiling.prepare_features(spark, small_tables).collect()
    found = {r.rating_year: tuple(r)[1:] for r in modelling.backtest_by_year(spark, small_tables).collect()}
    assert sorted(found) == sorted({r.rating_year for r in rows})[1:]
    for year, values in found.items():
        assert values == pytest.approx(expected_backtest(rows, year))


def test_cross_validation_predicts_every_train_row_from_other_folds(spark, small_tables):
    train, _ = holdout_sides(spark, small_tables, "main")
    folds = defaultdict(list)
    for r in train.select("user_id", "item_id", "rating", "ts", "age").collect():
        text = f"fold|{r.user_id}|{r.item_id}|{r.ts}|{round(2 * r.rating)}"
        folds[int(md5(text.encode()).hexdigest()[:8], 16) % 5].append(r)
    squares = 0
    for fold, held in folds.items():
        rest = [r for other, rows in folds.items() if other != fold for r in rows]
        squares += len(held) * expected_errors(rest, held)[-1] ** 2
    found = modelling.cross_validated_tuning(spark, small_tables).orderBy("lambda").collect()
    assert [r["lambda"] for r in found] == [i / 4 for i in range(41)]
    assert found[22].cv_rmse == pytest.approx(sqrt(squares / sum(map(len, folds.values()))))
    (chosen,) = [r for r in found if r.chosen]
    assert chosen.cv_rmse == min(r.cv_rmse for r in found)
    assert [r for r in found if r.test_rmse is not None] == [chosen]


def test_gains_of_the_ladder(spark, small_tables):
    found = {r.method: r for r in modelling.model_gain_significance(spark, small_tables).collect()}
    board = {r.method: r.rmse for r in modelling.main_model_report(spark, small_tables).collect()}
    assert [(r.compared_to, r.method) for r in found.values()] == list(zip(modelling.GAIN_METHODS, modelling.GAIN_METHODS[1:]))
    for r in found.values():
        assert r.gain == pytest.approx(board[r.compared_to] ** 2 - board[r.method] ** 2, abs=1e-9)
    train, test = holdout_sides(spark, small_tables, "main")
    mu, means = train.agg({"rating": "avg"}).first()[0], {r[0]: r[1] for r in train.groupBy("item_id").avg("rating").collect()}
    gains = [(r.user_id, (mu - r.rating) ** 2 - (means[r.item_id] - r.rating) ** 2) for r in test.collect()]
    gain, users = sum(d for _, d in gains) / len(gains), defaultdict(float)
    for user, d in gains:
        users[user] += d - gain
    se = sqrt(sum(s**2 for s in users.values())) / len(gains)
    first = found["Movie Effect Model"]
    assert tuple(first)[2:] == pytest.approx((len(gains), len(users), gain, se, gain / se))


@pytest.mark.parametrize("broadcast", [64 << 20, 0])
def test_models_scored_together(spark, scratch, monkeypatch, broadcast):
    monkeypatch.setattr(effects, "MAX_BROADCAST_BYTES", broadcast)
    monkeypatch.setattr(effects, "HEAVY_SHARE", 0.1)
    rows = [(u if u % 4 else 8, u * 7 % 11 or None, u % 5 + 0.5, u) for u in range(300)]  # user 8 has a quarter of the rows
    frame = spark.createDataFrame(rows, "user_id long, item_id long, rating double, extra int")
    test = frame.union(spark.createDataFrame([(10**9, 3, 4.0, 0), (8, 10**9, 4.0, 1)], frame.schema)).withColumnRenamed("user_id", "account")
    both = fit_additive(frame, [("item", "item_id"), ("user", "user_id")], 2.0, f"{scratch}/both")
    user = fit_additive(frame, [("user", "user_id")], 1.0, f"{scratch}/user")
    plain = {}
    for r in rows:
        plain.setdefault(r[1], []).append(r[2])
    mu = sum(r[2] for r in rows) / len(rows)
    item = {k: sum(x - mu for x in v) / (len(v) + 2) for k, v in plain.items()}
    assert {r.item_id: r.b for r in both.effect_table("item").collect()} == pytest.approx(item)
    left = [r[2] - mu - item[r[1]] for r in rows if r[0] == 8]
    assert both.effect_table("user").where("user_id = 8").first().b == pytest.approx(sum(left) / (len(left) + 2))
    lookup = {"user": "account"}
    together = predict_all([(both, lookup), (user, lookup), (both.prefix(0), None)], test)
    assert together.columns == test.columns + ["p0", "p1", "p2"]
    one = user.predict(both.predict(test, lookup, output="p0"), lookup, output="p1").selectExpr("*", f"{mu}D AS p2")
    assert spark_rows(together) == spark_rows(one)


def test_draw_settles_alike_at_every_size(spark, scratch, monkeypatch):
    rows = spark.range(40_000).selectExpr("id % 50 AS user_id", "id % 40 AS item_id", "0L AS ts", "CAST(id % 3 AS DOUBLE) + 1 AS rating")
    rows = rows.union(spark.range(20_000).selectExpr("1L", "1L", "1L", "2D"))  # copies that the cut passes through
    found = []
    for direct in (10**6, 0):
        monkeypatch.setattr(split, "DIRECT_ROWS", direct)
        found.append(spark_rows(stratified_draw(rows, 0.3, 5, f"{scratch}/{direct}"))[1])
    assert isinstance(found[0], Rows) and found[0] == found[1]
    by = defaultdict(lambda: [0, 0])
    for *_, stratum, drawn in found[0]:
        by[stratum][drawn] += 1
    assert all(drawn == -(-3 * (drawn + rest) // 10) for rest, drawn in by.values())


def test_rows_of_a_heavy_key_are_dealt_out(spark):
    rows = spark.range(0, 5000, 1, 1).selectExpr("IF(id % 5 = 0, id, 7) AS user_id", "id")  # one file, mostly of account 7
    table = rows.groupBy("user_id").agg(F.count("id").alias("n")).withColumn("b", F.col("n") * 2)
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "20", "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        found = join_effects(rows, "user_id", table.withColumnRenamed("user_id", "k"), "k", ["b"], "n", 1000, False)
        tasks = found.withColumn("task", F.spark_partition_id()).collect()
    assert len(tasks) == 5000 and {r.b for r in tasks} == {2, 8000}
    sizes = defaultdict(int)
    for r in tasks:
        sizes[r.task] += 1
    assert max(sizes.values()) < 1000


def test_sums_of_many_penalties_meet_counts_instead_of_rows(spark, scratch, monkeypatch):
    rows = spark.range(3000).selectExpr("IF(id % 3 = 0, 1, id % 40) AS user_id", "id % 17 AS item_id", "IF(id % 7 = 0, null, id % 5) AS age", "CAST(id * 31 % 10 AS DOUBLE) AS rating")
    effects_in_order, grid, found = [("item", "item_id"), ("user", "user_id"), ("age", "age")], [0.0, 2.0, 5.5], []
    for limit, many in ((1 << 27, 10_000), (0, 10_000), (0, 0)):
        monkeypatch.setattr(effects, "MAX_BROADCAST_BYTES", limit)
        monkeypatch.setattr(effects, "MANY_KEYS", many)
        model = fit_additive(rows, effects_in_order, grid, f"{scratch}/{limit}_{many}")
        tables = [{r[0]: r[1:] for r in model.effect_table(name, slot).collect()} for name, _ in effects_in_order for slot in range(3)]
        found.append((tables, [r.rmse for r in model.rmse_curve(rows).orderBy("lambda").collect()]))
    for tables, curve in found[1:]:
        assert curve == pytest.approx(found[0][1])
        for one, other in zip(tables, found[0][0]):
            assert one.keys() == other.keys()
            assert all(one[k] == pytest.approx(other[k], abs=1e-9) for k in one)
    joined = model._attach(rows, None)
    # A film's effect at all penalties comes from two numbers, so it doesn't widen the rows.
    assert "b_0" not in joined.columns and {"gap_0", "n_0"} <= set(joined.columns)


@pytest.mark.parametrize("limit", [1 << 27, 0])
def test_backtest_with_tables_of_any_size(spark, small_tables, monkeypatch, limit):
    monkeypatch.setattr(effects, "MAX_BROADCAST_BYTES", limit)
    rows = profiling.prepare_features(spark, small_tables).collect()
    found = {r.rating_year: tuple(r)[1:] for r in modelling.backtest_by_year(spark, small_tables).collect()}
    for year in (min(found), max(found)):
        assert found[year] == pytest.approx(expected_backtest(rows, year))


def test_coverage_is_found_without_shuffling_rows(spark):
    rows = [(1, None, True), (1, 5, False), (2, 5, True), (None, None, False), (None, 6, True)]
    marked = spark.createDataFrame(rows, "user_id long, week int, drawn boolean")
    flagged = coverage_flags(marked, ["user_id", "week"])
    found = {tuple(r) for r in flagged.collect()}
    assert found == {(1, None, True, True, True), (2, 5, True, False, True), (None, 6, True, True, False)}
    assert "Exchange hashpartitioning" not in flagged._jdf.queryExecution().executedPlan().toString()


def test_texts_are_shuffled_and_written_as_numbers(spark, small_tables, scratch, monkeypatch):
    rows = [(u, i, (u * i) % 9 / 2 + 0.5, [None, "Drama", "Comedy|Drama", ""][i % 4]) for u in range(9) for i in range(12)]
    train = spark.createDataFrame(rows, "user_id long, item_id long, rating double, genres string")
    keys = [("item", "item_id"), ("user", "user_id"), ("genres", "genres")]
    usual = fit_additive(train, keys, [0.0, 2.0], f"{scratch}/usual")
    monkeypatch.setattr(effects, "MAX_BROADCAST_BYTES", 0)
    large = fit_additive(train, keys, [0.0, 2.0], f"{scratch}/large")
    for slot in (0, 1):
        found, expected = ({r.genres: (r.b, r.n) for r in m.effect_table("genres", slot).collect()} for m in (large, usual))
        assert set(found) == {None, "Drama", "Comedy|Drama", ""}
        assert all(found[g] == pytest.approx(expected[g]) for g in found)
    sums = effects._sums_left(train, "genres", "rating", [usual.mu] * 2, usual.stages[:2], [0.0, 2.0])
    assert re.search(r"hashpartitioning\(other#\d+L, key#\d+L", sums._jdf.queryExecution().executedPlan().toString())

    side = model_sides(spark, small_tables, "exercise")[0]
    written = {spark.read.parquet(f).schema["genres"].dataType.typeName() for f in side.inputFiles() if "/sides/" in f}
    assert side.schema["genres"].dataType.typeName() == "string" and written == {"long"}


def test_hold_out_is_scored_without_texts_that_no_model_needs(spark, small_tables, monkeypatch):
    columns = []
    monkeypatch.setattr(modelling, "predict_all", lambda models, rows: columns.extend(rows.columns) or predict_all(models, rows))
    modelling._test_rmses(spark, small_tables, "main", [([modelling.ITEM, modelling.USER, modelling.WEEK, modelling.GENRES], 5.5)])
    assert sorted(columns) == ["genres", "item_id", "rating", "user_id", "week"]


def test_film_effects_of_many_penalties_are_written_as_two_numbers(spark, small_tables):
    train, _ = model_sides(spark, small_tables, "main")
    out = run_dir(spark, "two_numbers")
    model = fit_additive(train, [("item", "item_id")], [0.0, 5.5], out)
    assert spark.read.parquet(f"{out}/item").columns == ["k_0", "n_0", "gap_0"]
    single = fit_additive(train, [("item", "item_id")], 5.5, f"{out}/single")
    assert sorted(model.effect_table("item", 1).collect()) == sorted(single.effect_table("item").collect())


def test_tasks_get_fewer_bytes_of_short_rows(spark, monkeypatch):
    sizes = {}
    monkeypatch.setattr(workspace, "write_table", lambda df, path: sizes.update({k: spark.conf.get(k) for k in workspace.NARROW_ROWS}))
    before = {k: spark.conf.get(k) for k in workspace.NARROW_ROWS}
    workspace.write_narrow(spark.range(1), "unused")
    assert sizes == workspace.NARROW_ROWS
    assert {k: spark.conf.get(k) for k in workspace.NARROW_ROWS} == before
