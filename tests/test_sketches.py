"""Approximate summaries against exact brute-force answers, and the report index."""

from __future__ import annotations

from frames import duck
from ratingflow.operators.profile import heavy_items
from ratingflow.plans import profiling, report


def test_distinct_estimates_within_two_percent(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    got = profiling.approx_distinct_counts(spark, tables).first()
    exact = duck(tables).execute(
        "SELECT count(*), count(DISTINCT user_id), count(DISTINCT item_id), count(DISTINCT (user_id, item_id)) "
        "FROM ratings").fetchone()
    assert got["n_rows"] == exact[0]
    for est, true in zip((got["n_users"], got["n_items"], got["n_pairs"]), exact[1:]):
        assert abs(est - true) <= 0.02 * true


def test_approx_quartiles_meet_rank_bounds(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    exact = {r["variable"]: r for r in profiling.numeric_summary(spark, tables).collect()}
    values = {}
    for r in profiling.prepare_features(spark, tables).select("rating", "release_year", "rating_year").collect():
        for k in ("rating", "release_year", "rating_year"):
            if r[k] is not None:
                values.setdefault(k, []).append(float(r[k]))
    for row in profiling.approx_numeric_summary(spark, tables).collect():
        v, xs = row["variable"], values[row["variable"]]
        n = len(xs)
        for q, est in ((0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])):
            below = sum(1 for x in xs if x < est)
            at_or_below = sum(1 for x in xs if x <= est)
            assert est in set(xs)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n
        for k in ("n", "n_null", "min", "max"):
            assert row[k] == exact[v][k]
        assert abs(row["mean"] - exact[v]["mean"]) <= 1e-9 * abs(exact[v]["mean"])


def test_heavy_items_bounds(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    con = duck(tables)
    total = con.execute("SELECT count(*) FROM ratings").fetchone()[0]
    exact = dict(con.execute("SELECT item_id, count(*) FROM ratings GROUP BY item_id").fetchall())
    got = {r["item_id"]: r["n_est"] for r in profiling.approx_top_items(spark, tables).collect()}
    s = 0.001
    assert {i for i, c in exact.items() if c >= s * total} <= set(got)
    assert all(exact[i] >= s * total / 2 and exact[i] <= n <= exact[i] + s * total / 2 for i, n in got.items())


def test_heavy_items_among_more_films_than_the_sketch_tracks(spark):
    # 60,000 films with one rating each, and made-up heavy ones with 100 to 2,000.
    heavy = {1: 2000, 2: 500, 3: 100, 4: 30}
    rare = spark.range(1000, 61000).selectExpr("id AS item_id")
    rows = rare.union(spark.createDataFrame([(i,) for i, n in heavy.items() for _ in range(n)], "item_id long"))
    total = 60000 + sum(heavy.values())
    got = {r.item_id: r.n_est for r in heavy_items(rows.repartition(8)).collect()}
    assert set(got) == {1, 2, 3}
    assert all(heavy[i] <= n <= heavy[i] + total / 2000 for i, n in got.items())


def test_report_tables_are_written(spark, small_tables):
    index = report.project_report_tables(spark, small_tables).collect()
    assert [r["section"] for r in index] == list(range(1, len(report.REPORT_TABLES) + 1))
    for r in index:
        assert spark.read.parquet(r["path"]).count() == r["n_rows"]
    board = [r for r in index if r["table_name"] == "leaderboard"][0]
    assert board["n_rows"] == 6
