"""Cross-validation of all folds at once against one fit per fold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratingflow.operators import crossval
from ratingflow.operators.effects import fit_additive
from ratingflow.operators.nearest import snap
from ratingflow.workspace import run_dir

EFFECTS = [("item", "item_id"), ("user", "user_id"), ("age", "age")]
LAMBDAS = [0.0, 0.25, 5.5]


@pytest.mark.parametrize("films_are_small", [True, False])
def test_errors_equal_those_of_one_fit_per_fold(spark, monkeypatch, films_are_small):
    # Account 0 has too many rows for one task; some accounts and ages are unknown or occur in one fold only.
    rows = spark.range(600).select(
        F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 > 1, F.col("id") % 47).alias("user_id"),
        (F.col("id") * 7 % 31).alias("item_id"), (F.col("id") * 13 % 10 / 2 + 0.5).alias("rating"),
        F.when(F.col("id") % 11 > 0, F.col("id") * 5 % 83).cast("int").alias("age"), (F.col("id") * 3 % 17 % 5).cast("int").alias("fold"),
    ).localCheckpoint()
    monkeypatch.setattr(crossval, "MANY_ROWS", 100)
    if not films_are_small:
        monkeypatch.setattr(crossval, "MAX_BROADCAST_BYTES", 0)
    found = crossval.fold_errors(rows, [key for _, key in EFFECTS], LAMBDAS, run_dir(spark, "folds"))
    squares = [0.0] * len(LAMBDAS)
    for fold in range(5):
        rest, held = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        model = fit_additive(rest, EFFECTS, LAMBDAS, run_dir(spark, "fold"))
        curve = dict(map(tuple, model.rmse_curve(snap(held, rest, "age"), {"age": "snapped_age"}).collect()))
        squares = [s + held.count() * curve[lam] ** 2 for s, lam in zip(squares, LAMBDAS)]
    assert found == pytest.approx([(s / 600) ** 0.5 for s in squares], rel=1e-9)
