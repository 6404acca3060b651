"""Hold-out, model fitting, tuning and reporting jobs.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame. Splits and fits are
shared within the Spark application (see ``plans.common``), so a report that needs
nine models draws the split once and fits each model once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.hashing import draw_hash
from ratingflow.operators.crossval import fold_errors
from ratingflow.operators.effects import HEAVY_SHARE, AdditiveModel, evaluate, fit_additive, fit_by_cutoff, join_effects, predict_all
from ratingflow.operators.histograms import fixed_count_histogram
from ratingflow.operators.joins import broadcast_if_small
from ratingflow.operators.nearest import nearest_key_map, snap
from ratingflow.operators.split import coverage_flags
from ratingflow.operators.tuning import best_penalty, leaderboard
from ratingflow.plans.common import (
    HOLDOUTS,
    LAMBDA_GRID,
    holdout_sides,
    marked_draw,
    model_sides,
    modelling_rows,
    sides_with_flag,
)
from ratingflow.plans.profiling import FILMS_SQL, VALID_RATING_LIST, WEEK_OF_TS, bins_sql
from ratingflow.sources.tables import read_movies
from ratingflow.workspace import input_version, memo_get, memoized, run_dir, write_narrow, write_table

ITEM = ("item", "item_id")
USER = ("user", "user_id")
AGE = ("age", "age")
WEEK = ("week", "week")
GENRES = ("genres", "genres")

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]
ENRICHED_COLUMNS = RATING_COLUMNS + ["title", "genres"]

AGE_LOOKUP = {"age": "snapped_age"}


# --------------------------------------------------------------------- fitting

# Effect orders fitted by the jobs; a fit of a prefix reuses a longer fit's stages.
FIT_ORDERS = [[ITEM, USER, AGE], [ITEM, USER, WEEK, GENRES], [USER]]


def fitted(spark: SparkSession, tables_dir: str, kind: str, effects: list[tuple[str, str]],
           lambdas: list[float]) -> AdditiveModel:
    """The model fitted on the named hold-out's train side, fitted once per application.

    A sequential fit's first stages are the fits of its prefixes, so a request for
    a prefix of an existing fit (same hold-out, same penalties) is answered from it,
    and a longer request extends the longest existing prefix.
    """
    base = input_version(spark, tables_dir)

    def key(effs):
        return ("fit", base, kind, tuple(effs), tuple(lambdas))

    hit = memo_get(spark, key(effects))
    if hit is not None:
        return hit
    for order in FIT_ORDERS:
        if order[:len(effects)] == effects and len(order) > len(effects):
            for n in range(len(order), len(effects), -1):
                longer = memo_get(spark, key(order[:n]))
                if longer is not None:
                    return longer.prefix(len(effects))
    start = None
    for n in range(len(effects) - 1, 0, -1):
        start = memo_get(spark, key(effects[:n]))
        if start is not None:
            break

    def build():
        train, first = model_sides(spark, tables_dir, kind)[0], start
        if GENRES in effects and "genres" not in train.columns:
            # The catalog is joined for this effect only.
            before = effects[:effects.index(GENRES)]
            train, first = holdout_sides(spark, tables_dir, kind)[0], fitted(spark, tables_dir, kind, before, lambdas)
        out = run_dir(spark, f"fit_{kind}_{'_'.join(n for n, _ in effects)}")
        return fit_additive(train, effects, lambdas, out, start=first)

    return memoized(spark, key(effects), build)


def scored_test(spark: SparkSession, tables_dir: str, kind: str, genres: bool = False) -> DataFrame:
    """Test rows of a hold-out with ``snapped_age``, the nearest train age, and with their genres if asked for."""

    def build():
        train, test = model_sides(spark, tables_dir, kind)
        if genres and "genres" not in test.columns:
            test = holdout_sides(spark, tables_dir, kind)[1]
        return snap(test, train, "age")

    return memoized(spark, ("snapped_test", input_version(spark, tables_dir), kind, genres), build)


def _model_rows(model: AdditiveModel, slot: int = 0, with_lambda: bool = False) -> DataFrame:
    out = model.effects(slot)
    if with_lambda:
        lam = model.lambdas[slot]
        out = out.unionByName(
            out.sparkSession.createDataFrame([("lambda", None, float(lam), None)],
                                             "effect string, key_value string, b double, n bigint")
        )
    return out


def _curve(spark: SparkSession, tables_dir: str, kind: str, effects, lookup=None) -> DataFrame:
    def build():
        model = fitted(spark, tables_dir, kind, effects, LAMBDA_GRID)
        test = scored_test(spark, tables_dir, kind) if lookup else model_sides(spark, tables_dir, kind)[1]
        curve = model.rmse_curve(test, lookup)
        name = "_".join(n for n, _ in effects)
        return write_narrow(curve, f"{run_dir(spark, 'curve_' + name)}/curve")

    return memoized(spark, ("curve", input_version(spark, tables_dir), kind, tuple(effects)), build)


def _best(curve: DataFrame) -> tuple[float, float]:
    row = best_penalty(curve).first()
    return float(row["lambda"]), float(row["rmse"])


def _grid_fit_covering(spark: SparkSession, tables_dir: str, kind: str, effects) -> AdditiveModel | None:
    base = input_version(spark, tables_dir)
    for order in [effects] + [o for o in FIT_ORDERS if o[:len(effects)] == effects]:
        for n in range(len(order), len(effects) - 1, -1):
            hit = memo_get(spark, ("fit", base, kind, tuple(order[:n]), tuple(LAMBDA_GRID)))
            if hit is not None and n >= len(effects):
                return hit.prefix(len(effects))
    return None


def fitted_at(spark: SparkSession, tables_dir: str, kind: str, effects: list[tuple[str, str]],
              lam: float) -> tuple[AdditiveModel, int]:
    """A model at one penalty: the slot of an existing grid fit (or of one whose
    leading effects these are), else a one-penalty fit."""
    if lam in LAMBDA_GRID:
        grid = _grid_fit_covering(spark, tables_dir, kind, effects)
        if grid is not None:
            return grid, LAMBDA_GRID.index(lam)
    return fitted(spark, tables_dir, kind, effects, [lam]), 0


def _model_and_lookup(spark: SparkSession, tables_dir: str, kind: str, effects, lam: float) -> tuple[AdditiveModel, dict | None]:
    """A model at one penalty, with the columns of ``scored_test`` that it looks up."""
    if not effects:
        mu, n = model_sides(spark, tables_dir, kind)[0].agg(F.avg("rating"), F.count(F.lit(1))).first()
        return AdditiveModel(mu, n, [0.0], []), None
    model, slot = fitted_at(spark, tables_dir, kind, effects, lam)
    return model.at(slot), AGE_LOOKUP if AGE in effects else None


def _test_rmses(spark: SparkSession, tables_dir: str, kind: str, models: list[tuple[list, float]]) -> list[float]:
    """Test RMSE of several (effects, penalty) on the named hold-out, from one pass over test."""
    found = [_model_and_lookup(spark, tables_dir, kind, *m) for m in models]
    test = scored_test(spark, tables_dir, kind, any(GENRES in effects for effects, _ in models))
    # Titles and other texts that no model looks up would be shuffled with the rows.
    used = {(lookup or {}).get(st.name, st.key) for model, lookup in found for st in model.stages}
    scored = predict_all(found, test.select("rating", *sorted(used)))
    return list(scored.agg(*(F.sqrt(F.avg(F.pow(F.col(f"p{i}") - F.col("rating"), 2))) for i in range(len(found)))).first())


# ---------------------------------------------------------------------- splits

def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 % hold-out stratified on rating; cold drawn rows return to train."""
    train, test = holdout_sides(spark, tables_dir, "main")
    return sides_with_flag(train, test, ENRICHED_COLUMNS)


def holdout_split_4key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same draw; a drawn row is test only if user, film, week and genres occur in train."""
    train, test = holdout_sides(spark, tables_dir, "four_key")
    return sides_with_flag(train, test, ENRICHED_COLUMNS + ["week"])


def holdout_split_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 % exercise hold-out (seed 755); drawn rows lacking coverage are dropped."""
    train, test = holdout_sides(spark, tables_dir, "exercise")
    cols = ENRICHED_COLUMNS + ["week"]
    return (
        train.select(*cols, F.lit("train").alias("side"))
        .unionByName(test.select(*cols, F.lit("test").alias("side")))
    )


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seeded stratified draw itself (p 0.1, seed 1): stratum and drawn flag per row."""
    spec = HOLDOUTS["main"]
    marked = marked_draw(spark, tables_dir, spec.p, spec.seed)
    return marked.select(*RATING_COLUMNS, "stratum", "drawn")


def cold_test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drawn rows of the main hold-out whose user or film occurs in no undrawn row."""
    spec = HOLDOUTS["main"]
    marked = marked_draw(spark, tables_dir, spec.p, spec.seed)
    flagged = coverage_flags(marked, ["user_id", "item_id"])
    return flagged.where(~(F.col("covered_user_id") & F.col("covered_item_id"))).select(
        *RATING_COLUMNS,
        (~F.col("covered_user_id")).alias("cold_user"),
        (~F.col("covered_item_id")).alias("cold_item"),
    )


def warm_test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drawn rows of the main hold-out whose user and film both occur among undrawn rows."""
    spec = HOLDOUTS["main"]
    marked = marked_draw(spark, tables_dir, spec.p, spec.seed)
    flagged = coverage_flags(marked, ["user_id", "item_id"])
    return flagged.where(F.col("covered_user_id") & F.col("covered_item_id")).select(*RATING_COLUMNS)


# ---------------------------------------------------------------------- models

def model_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global-mean baseline: ('mu', null, mean train rating, train rows)."""
    train, _ = model_sides(spark, tables_dir, "main")
    return train.agg(
        F.lit("mu").alias("effect"),
        F.lit(None).cast("string").alias("key_value"),
        F.avg("rating").alias("b"),
        F.count(F.lit(1)).alias("n"),
    )


def _model_at(spark: SparkSession, tables_dir: str, kind: str, effects, lam: float) -> DataFrame:
    model, slot = fitted_at(spark, tables_dir, kind, effects, lam)
    return _model_rows(model, slot)


def model_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unshrunk film effects on the main train side."""
    return _model_at(spark, tables_dir, "main", [ITEM], 0.0)


def model_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unshrunk user effects alone on the main train side."""
    return _model_at(spark, tables_dir, "main", [USER], 0.0)


def model_item_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film effects, then user effects on the film residuals, without shrinkage."""
    return _model_at(spark, tables_dir, "main", [ITEM, USER], 0.0)


def model_item_user_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film, user and film-age effects in sequence, without shrinkage."""
    return _model_at(spark, tables_dir, "main", [ITEM, USER, AGE], 0.0)


def model_reg_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film effects shrunk with penalty 3 on the exercise train side, with support."""
    return _model_at(spark, tables_dir, "exercise", [ITEM], 3.0)


def model_reg_item_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shrunk film then user effects at the penalty chosen by the film-plus-user sweep."""
    lam, _ = _best(sweep_item_user(spark, tables_dir))
    model = fitted(spark, tables_dir, "main", [ITEM, USER], LAMBDA_GRID)
    return _model_rows(model, LAMBDA_GRID.index(lam), with_lambda=True)


def model_reg_item_user_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published best model: shrunk film, user and age effects at the tuned penalty."""
    lam, _ = _best(sweep_item_user_age(spark, tables_dir))
    model = fitted(spark, tables_dir, "main", [ITEM, USER, AGE], LAMBDA_GRID)
    return _model_rows(model, LAMBDA_GRID.index(lam), with_lambda=True)


def model_reg_four_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shrunk film, user, week and genre-combination effects at penalty 5.5."""
    return _model_at(spark, tables_dir, "four_key", [ITEM, USER, WEEK, GENRES], 5.5)


def nearest_key_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct non-null test age of the main hold-out and its nearest train age."""
    train, test = model_sides(spark, tables_dir, "main")
    return nearest_key_map(test, train, "age")


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main test rows scored by the regularised film, user and age model."""
    lam, _ = _best(sweep_item_user_age(spark, tables_dir))
    model = fitted(spark, tables_dir, "main", [ITEM, USER, AGE], LAMBDA_GRID)
    test = scored_test(spark, tables_dir, "main")
    scored = model.predict(test, AGE_LOOKUP, slot=LAMBDA_GRID.index(lam))
    return scored.select("user_id", "item_id", "ts", "rating", "age", "snapped_age", "prediction")


def evaluate_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out error of the scored rows, counting rows without a prediction."""
    return evaluate(predict_ratings(spark, tables_dir))


# ---------------------------------------------------------------------- tuning

def sweep_item_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test RMSE of the film-plus-user model for every penalty on the grid."""
    return _curve(spark, tables_dir, "main", [ITEM, USER])


def sweep_item_user_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test RMSE of the film, user and age model for every penalty (ages snapped)."""
    return _curve(spark, tables_dir, "main", [ITEM, USER, AGE], AGE_LOOKUP)


def sweep_four_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test RMSE of the film, user, week and genre model on the exercise hold-out."""
    return _curve(spark, tables_dir, "exercise", [ITEM, USER, WEEK, GENRES])


def best_lambda(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The penalty with the smallest test RMSE of the age-model sweep (smaller on ties)."""
    return best_penalty(sweep_item_user_age(spark, tables_dir))


# Each model is compared with the one before it.
GAIN_METHODS = [
    "Just the average",
    "Movie Effect Model",
    "Movie + User Effects Model",
    "Movie + User + Age Effects Model",
    "Regularized Movie + User + age Effect Model",
]


def model_gain_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each step of the model ladder lowers the squared hold-out error, and how surely.

    The ratings of one account aren't independent, so the standard error is taken over accounts.
    """
    lam, _ = _best(sweep_item_user_age(spark, tables_dir))
    steps = [([], 0.0), ([ITEM], 0.0), ([ITEM, USER], 0.0), ([ITEM, USER, AGE], 0.0), ([ITEM, USER, AGE], lam)]
    models = [_model_and_lookup(spark, tables_dir, "main", *step) for step in steps]
    scored = predict_all(models, scored_test(spark, tables_dir, "main"))
    error = [F.pow(F.col(f"p{i}") - F.col("rating"), 2) for i in range(len(steps))]
    users = scored.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), *(F.sum(a - b).alias(f"d{i}") for i, (a, b) in enumerate(zip(error, error[1:])))
    )
    users = write_table(users, f"{run_dir(spark, 'model_gain_significance')}/users")
    total = users.agg(F.sum("n"), F.count(F.lit(1)), *(F.sum(f"d{i}") for i in range(len(steps) - 1))).first()
    n, n_users, gains = total[0], total[1], [d / total[0] for d in total[2:]]
    spreads = users.agg(*(F.sum(F.pow(F.col(f"d{i}") - g * F.col("n"), 2)) for i, g in enumerate(gains))).first()
    rows = []
    for method, before, gain, spread in zip(GAIN_METHODS[1:], GAIN_METHODS, gains, spreads):
        gain, se = (x if abs(x) > 1e-12 else 0.0 for x in (gain, spread**0.5 / n))
        rows.append((method, before, n, n_users, gain, se, gain / se if se else None))
    return spark.createDataFrame(rows, "method string, compared_to string, n long, n_users long, gain double, se double, z double")


FOLDS = 5


def cross_validated_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final model's penalty chosen inside train, so the hold-out is scored only once.

    Every train row is predicted by the model of the other folds; the models of all folds and
    penalties are fitted together.
    """
    out = run_dir(spark, "cross_validated_tuning")
    train, _ = model_sides(spark, tables_dir, "main")
    fold = F.conv(F.substring(draw_hash("fold"), 1, 8), 16, 10).cast("long") % FOLDS
    rows = train.select("user_id", "item_id", "rating", "age", fold.cast("int").alias("fold"))
    rows = write_narrow(rows, f"{out}/rows")
    errors = fold_errors(rows, [key for _, key in (ITEM, USER, AGE)], LAMBDA_GRID, f"{out}/folds")
    best = errors.index(min(errors))
    (score,) = _test_rmses(spark, tables_dir, "main", [([ITEM, USER, AGE], LAMBDA_GRID[best])])
    tuned = [(lam, e, i == best, score if i == best else None) for i, (lam, e) in enumerate(zip(LAMBDA_GRID, errors))]
    tuned = spark.createDataFrame(tuned, "lambda double, cv_rmse double, chosen boolean, test_rmse double")
    return write_table(tuned, f"{out}/curve")


# -------------------------------------------------------------------- insights

def top_item_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest unshrunk film effects with title and support."""
    model, slot = fitted_at(spark, tables_dir, "main", [ITEM], 0.0)
    effects = model.effect_table("item", slot)
    top = effects.orderBy(F.desc("b"), F.asc("item_id")).limit(10)
    titles = read_movies(spark, tables_dir).select("item_id", "title")
    ranked = top.join(titles, "item_id", "left")
    return ranked.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"),
        "item_id", "title", "b", "n",
    )


def error_by_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out error by how often a test row's film occurs in train, with and without penalty.

    ``min_support`` is the largest power of ten that the film's number of train rows reaches.
    """
    lam, _ = _best(sweep_item_user_age(spark, tables_dir))
    model = fitted(spark, tables_dir, "main", [ITEM, USER, AGE], LAMBDA_GRID)
    scored = scored_test(spark, tables_dir, "main")
    for output, slot in (("plain", LAMBDA_GRID.index(0.0)), ("shrunk", LAMBDA_GRID.index(lam))):
        scored = model.predict(scored, AGE_LOOKUP, slot=slot, output=output)
    support = model.effect_table("item").select("item_id", F.col("n").alias("support"))
    digits = F.length(F.col("support").cast("string"))
    return (
        scored.join(support, "item_id")
        .groupBy(F.pow(F.lit(10.0), digits - 1).cast("long").alias("min_support"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            *(F.sqrt(F.avg(F.pow(F.col(p) - F.col("rating"), 2))).alias(f"rmse_{p}") for p in ("plain", "shrunk")),
        )
    )


BACKTEST_LAMBDA = 5.5


def backtest_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's ratings predicted by the film, user and age model of all earlier years.

    The models of all years are fitted together: one pass per effect and one to score.
    """
    out = run_dir(spark, "backtest_by_year")
    rows = modelling_rows(spark, tables_dir).select("user_id", "item_id", "rating", "age", "rating_year")
    rows = write_table(rows.hint("rebalance", "user_id"), f"{out}/rows")  # an account's rows together
    totals = sorted(map(tuple, rows.groupBy("rating_year").agg(F.sum("rating"), F.count(F.lit(1))).collect()))
    years = [year for year, _, _ in totals[1:]]
    n_train = [sum(n for _, _, n in totals[:i]) for i in range(1, len(totals))]
    means = [sum(r for _, r, _ in totals[:i]) / n for i, n in enumerate(n_train, 1)]
    schema = "rating_year int, n_train bigint, mean double, slot int"
    models = spark.createDataFrame(list(zip(years, n_train, means, range(len(years)))), schema)
    if not years:
        return models.selectExpr("rating_year", "n_train", "0L AS n_test", "0L AS n_new_user", "0L AS n_new_item", "mean AS rmse_mean", "mean AS rmse")
    item, user, age = fit_by_cutoff(rows, [ITEM, USER, AGE], "rating_year", years, means, BACKTEST_LAMBDA, f"{out}/models")

    # Ages are few: each year's are looked up by the nearest age that its model knows.
    known = age.table.select(F.col(age.k).alias("known"), F.posexplode(age.b).alias("slot", "b")).where("b IS NOT NULL")
    known = known.join(models.select("slot", "rating_year"), "slot").drop("slot")
    ages = rows.where("age IS NOT NULL").select("rating_year", "age").distinct()
    nearest = F.min(F.struct(F.abs(F.col("known") - F.col("age")), "known", "b")).alias("nearest")
    ages = ages.join(known.where("known IS NOT NULL"), "rating_year").groupBy("rating_year", "age").agg(nearest)
    ages = ages.select("rating_year", "age", "nearest.b").union(known.where("known IS NULL").select("rating_year", "known", "b"))
    ages = ages.toDF("of_year", "of_age", "b_age")

    scored = rows.join(F.broadcast(models), "rating_year")
    heavy_from = HEAVY_SHARE * sum(n for _, _, n in totals)
    for st in (user, item):
        # A row needs its own year's slot only.
        scored = join_effects(scored, st.key, st.table, st.k, [st.b], st.n, heavy_from, st.is_small(len(years)))
        scored = scored.withColumn(st.b, F.col(st.b)[F.col("slot")])
    scored = scored.join(broadcast_if_small(ages), (F.col("rating_year") == F.col("of_year")) & F.col("age").eqNullSafe(F.col("of_age")), "left")
    prediction = F.col("mean") + sum(F.coalesce(b, F.lit(0.0)) for b in (item.b, user.b, "b_age"))
    return scored.groupBy("rating_year", "n_train").agg(
        F.count(F.lit(1)).alias("n_test"),
        *(F.count_if(F.col(st.b).isNull()).alias(f"n_new_{st.name}") for st in (user, item)),
        F.sqrt(F.avg(F.pow(F.col("mean") - F.col("rating"), 2))).alias("rmse_mean"),
        F.sqrt(F.avg(F.pow(prediction - F.col("rating"), 2))).alias("rmse"),
    )


def _rank_window():
    from pyspark.sql import Window

    return Window.orderBy(F.desc("b"), F.asc("item_id"))


def effect_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-bin histogram of the unshrunk film effects."""
    model, slot = fitted_at(spark, tables_dir, "main", [ITEM], 0.0)
    return fixed_count_histogram(model.effect_table("item", slot), "b", 10)


# --------------------------------------------------------------------- reports

MAIN_METHODS = [
    "Just the average",
    "Movie Effect Model",
    "User Effect Model",
    "Movie + User Effects Model",
    "Movie + User + Age Effects Model",
    "Regularized Movie + User + age Effect Model",
]


def main_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main job end to end: split, features, model ladder, tuning, test RMSE per model."""
    out = run_dir(spark, "main_model_report")
    train, test = holdout_sides(spark, tables_dir, "main")
    cols = ["user_id", "item_id", "rating", "release_year", "genres_clean", "rating_year", "age"]
    for side, df in (("train", train), ("test", test)):
        write_table(df.select(*cols).withColumnRenamed("genres_clean", "genres"), f"{out}/features_{side}")
    curve = sweep_item_user_age(spark, tables_dir)
    write_table(curve, f"{out}/tuning_curve")
    lam, best = _best(curve)
    plain = [([], 0.0), ([ITEM], 0.0), ([USER], 0.0), ([ITEM, USER], 0.0), ([ITEM, USER, AGE], 0.0)]
    errors = _test_rmses(spark, tables_dir, "main", plain)
    rows = list(zip(MAIN_METHODS, [0.0] * len(plain) + [lam], errors + [best]))
    board = write_table(leaderboard(spark, rows), f"{out}/leaderboard")
    return board.select("rank", "method", "rmse").orderBy("rank")


def four_effect_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-penalty job: four-key hold-out, item, user, week and genre effects at 5.5."""
    train, test = model_sides(spark, tables_dir, "four_key")
    model, slot = fitted_at(spark, tables_dir, "four_key", [ITEM, USER, WEEK, GENRES], 5.5)
    score = model.rmse_curve(test).where(F.col("lambda") == 5.5).first()["rmse"]
    n_test = test.count()
    return spark.createDataFrame(
        [(model.n_train, n_test, model.mu, float(score))],
        "n_train bigint, n_test bigint, mu double, rmse double",
    )


LADDER_METHODS = [
    "Just the average",
    "Movie Effect Model",
    "Movie + User Effects Model",
    "Regularized Movie Effect Model",
    "Regularized Movie + User + time + genre Effect Model",
]


def model_ladder_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exercise job: 80/20 hold-out dropping cold rows, five models by test RMSE."""
    out = run_dir(spark, "model_ladder_report")
    lam, best = _best(sweep_four_effect(spark, tables_dir))
    models = [([], 0.0), ([ITEM], 0.0), ([ITEM, USER], 0.0), ([ITEM], 3.0)]
    errors = _test_rmses(spark, tables_dir, "exercise", models)
    rows = list(zip(LADDER_METHODS, [p for _, p in models] + [lam], errors + [best]))
    board = write_table(leaderboard(spark, rows), f"{out}/leaderboard")
    return board.select("rank", "method", "lambda", "rmse").orderBy("rank")


BOARD_METHODS = [
    "Just the average",
    "Movie Effect Model",
    "User Effect Model",
    "Movie + User Effects Model",
    "Movie + User + Age Effects Model",
    "Regularized Movie Effect Model",
    "Regularized Movie + User Effect Model",
    "Regularized Movie + User + age Effect Model",
    "Regularized Movie + User + time + genre Effect Model",
]


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model of the project scored on the main hold-out, in one table."""
    out = run_dir(spark, "model_leaderboard")
    lam_iu, best_iu = _best(sweep_item_user(spark, tables_dir))
    lam_iua, best_iua = _best(sweep_item_user_age(spark, tables_dir))
    models = [
        ([], 0.0), ([ITEM], 0.0), ([USER], 0.0), ([ITEM, USER], 0.0), ([ITEM, USER, AGE], 0.0), ([ITEM], 3.0),
        ([ITEM, USER, WEEK, GENRES], 5.5),
    ]
    *errors, four = _test_rmses(spark, tables_dir, "main", models)
    rows = [(method, lam, error) for method, (_, lam), error in zip(BOARD_METHODS, models, errors)]
    rows += list(zip(BOARD_METHODS[len(rows):], (lam_iu, lam_iua, 5.5), (best_iu, best_iua, four)))
    board = write_table(leaderboard(spark, rows), f"{out}/leaderboard")
    return board.select("rank", "method", "lambda", "rmse").orderBy("rank")


# ----------------------------------------------------------- reference SQL
# DuckDB statements stating what the jobs above return, built from small pieces:
# the draw (quartile strata, MD5 order, ceil(n p) per stratum), the coverage rule,
# the sequential effects (one row per key and penalty) and the test-set scoring.

_UTC_YEAR = "year(DATE '1970-01-01' + CAST(floor(r.ts / 86400) AS INTEGER))"
_COLUMNS = {"item": "item_id", "user": "user_id", "age": "age", "week": "week", "genres": "genres"}


def _sides_sql(p: str, seed: int, keys: list[str], cold: str) -> str:
    """CTEs ending in ``sides``: modelling rows with ``drawn`` and ``side``."""
    covered = " AND ".join(
        f"EXISTS (SELECT 1 FROM undrawn u WHERE u.{k} IS NOT DISTINCT FROM m.{k})" for k in keys
    )
    cold_side = "'train'" if cold == "train" else "'dropped'"
    return f"""
{FILMS_SQL.strip()}, valid AS (
  SELECT r.user_id, r.item_id, r.rating, r.ts, f.title, f.genres, f.release_year,
         {WEEK_OF_TS} AS week, CAST({_UTC_YEAR} - f.release_year AS INTEGER) AS age
  FROM ratings r LEFT JOIN film_years f USING (item_id)
  WHERE r.rating IN {VALID_RATING_LIST}
), qs AS (
  SELECT min(rating) AS lo, max(rating) AS hi, quantile_cont(rating, 0.25) AS q1,
         quantile_cont(rating, 0.5) AS q2, quantile_cont(rating, 0.75) AS q3
  FROM valid
), breaks AS (
  SELECT DISTINCT b FROM (SELECT q1 AS b FROM qs UNION ALL SELECT q2 FROM qs UNION ALL SELECT q3 FROM qs), qs
  WHERE b > lo AND b < hi
), strat AS (
  SELECT v.*, CAST(1 + (SELECT count(*) FROM breaks WHERE v.rating > breaks.b) AS INTEGER) AS stratum,
         md5(concat_ws('|', '{seed}', CAST(v.user_id AS VARCHAR), CAST(v.item_id AS VARCHAR),
                       CAST(v.ts AS VARCHAR), CAST(CAST(v.rating * 2 AS INTEGER) AS VARCHAR))) AS h
  FROM valid v
), marked AS (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h)
            <= ceil(count(*) OVER (PARTITION BY stratum) * {p}) AS drawn
  FROM strat
), undrawn AS (SELECT * FROM marked WHERE NOT drawn
), sides AS (
  SELECT * FROM (
    SELECT m.*, CASE WHEN NOT m.drawn THEN 'train' WHEN {covered} THEN 'test' ELSE {cold_side} END AS side
    FROM marked m
  ) WHERE side <> 'dropped'
), train AS (SELECT * FROM sides WHERE side = 'train'
), test AS (SELECT * FROM sides WHERE side = 'test'
)"""


MAIN_SIDES = _sides_sql("0.1", 1, ["user_id", "item_id"], "train")
_FOUR_KEY = _sides_sql("0.1", 1, ["user_id", "item_id", "week", "genres"], "train")
_EXERCISE = _sides_sql("0.2", 755, ["user_id", "item_id", "week", "genres"], "drop")

_GRID = "lams AS (SELECT i * 0.25 AS lam FROM range(41) t(i))"


def fixed_penalty_sql(lam: float) -> str:
    return f"lams AS (SELECT CAST({lam} AS DOUBLE) AS lam)"


def fit_sql(effects: list[str]) -> str:
    """CTEs ``mu`` and ``e1 .. em``: effects per key value and penalty, in order."""
    parts = [
        "mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM train)",
        "r0 AS (SELECT t.*, l.lam, t.rating - mu.mu AS resid FROM train t CROSS JOIN lams l CROSS JOIN mu)",
    ]
    for j, name in enumerate(effects, start=1):
        col = _COLUMNS[name]
        parts.append(
            f"e{j} AS (SELECT {col} AS k, lam, sum(resid) / (count(*) + lam) AS b, count(*) AS n "
            f"FROM r{j - 1} GROUP BY {col}, lam)"
        )
        parts.append(
            f"r{j} AS (SELECT r.* REPLACE (r.resid - e.b AS resid) FROM r{j - 1} r "
            f"JOIN e{j} e ON r.{col} IS NOT DISTINCT FROM e.k AND r.lam = e.lam)"
        )
    return ",\n".join(parts)


def _score_sql(effects: list[str], snapped: bool = False) -> str:
    """CTEs ``scored`` (test rows x penalties with a prediction) and ``curve``."""
    joins, terms = [], []
    for j, name in enumerate(effects, start=1):
        col = "snapped_age" if (name == "age" and snapped) else _COLUMNS[name]
        joins.append(f"LEFT JOIN e{j} ON s.{col} IS NOT DISTINCT FROM e{j}.k AND e{j}.lam = l.lam")
        terms.append(f"coalesce(e{j}.b, 0)")
    snap_cte = ""
    source = "test"
    if snapped:
        snap_cte = (
            "test_ages AS (SELECT DISTINCT age FROM test WHERE age IS NOT NULL), "
            "train_ages AS (SELECT DISTINCT age FROM train WHERE age IS NOT NULL), "
            "snap AS (SELECT a.age, first(t.age ORDER BY abs(t.age - a.age), t.age) AS snapped_age "
            "FROM test_ages a CROSS JOIN train_ages t GROUP BY a.age), "
            "snapped AS (SELECT test.*, snap.snapped_age FROM test LEFT JOIN snap USING (age)), "
        )
        source = "snapped"
    pred = " + ".join(["mu.mu"] + terms)
    return (
        snap_cte
        + f"scored AS (SELECT s.*, l.lam, {pred} AS prediction FROM {source} s CROSS JOIN lams l CROSS JOIN mu "
        + " ".join(joins)
        + "), curve AS (SELECT lam AS \"lambda\", sqrt(avg(pow(prediction - rating, 2))) AS rmse "
        "FROM scored GROUP BY lam)"
    )


def effects_rows_sql(effects: list[str], where: str = "") -> str:
    """The long model table from ``mu`` and ``e1 .. em``."""
    selects = ["SELECT 'mu' AS effect, CAST(NULL AS VARCHAR) AS key_value, mu AS b, n FROM mu"]
    for j, name in enumerate(effects, start=1):
        selects.append(f"SELECT '{name}', CAST(k AS VARCHAR), b, n FROM e{j} {where}")
    return " UNION ALL ".join(selects)


def _model_sql(split: str, effects: list[str], lam: float) -> str:
    return f"WITH {split.strip()}, {fixed_penalty_sql(lam)}, {fit_sql(effects)} {effects_rows_sql(effects)}"


def _sweep_sql(split: str, effects: list[str], snapped: bool = False) -> str:
    return f"WITH {split.strip()}, {_GRID}, {fit_sql(effects)}, {_score_sql(effects, snapped)} SELECT * FROM curve"


def _best_sql(split: str, effects: list[str], snapped: bool = False) -> str:
    return (f"WITH {split.strip()}, {_GRID}, {fit_sql(effects)}, {_score_sql(effects, snapped)}, "
            "best AS (SELECT \"lambda\", rmse FROM curve ORDER BY rmse, \"lambda\" LIMIT 1)")


HOLDOUT_SPLIT_SQL = f"""WITH {MAIN_SIDES.strip()}
SELECT user_id, item_id, rating, ts, title, genres, side = 'test' AS is_test FROM sides"""

HOLDOUT_SPLIT_4KEY_SQL = f"""WITH {_FOUR_KEY.strip()}
SELECT user_id, item_id, rating, ts, title, genres, week, side = 'test' AS is_test FROM sides"""

HOLDOUT_SPLIT_DROP_SQL = f"""WITH {_EXERCISE.strip()}
SELECT user_id, item_id, rating, ts, title, genres, week, side FROM sides"""

STRATIFIED_SPLIT_SQL = f"""WITH {MAIN_SIDES.strip()}
SELECT user_id, item_id, rating, ts, stratum, drawn FROM marked"""

COLD_TEST_ROWS_SQL = f"""WITH {MAIN_SIDES.strip()}, flags AS (
  SELECT m.user_id, m.item_id, m.rating, m.ts,
         NOT EXISTS (SELECT 1 FROM undrawn u WHERE u.user_id = m.user_id) AS cold_user,
         NOT EXISTS (SELECT 1 FROM undrawn u WHERE u.item_id = m.item_id) AS cold_item
  FROM marked m WHERE m.drawn
)
SELECT * FROM flags WHERE cold_user OR cold_item"""

WARM_TEST_ROWS_SQL = f"""WITH {MAIN_SIDES.strip()}
SELECT user_id, item_id, rating, ts FROM test"""

MODEL_MEAN_SQL = f"""WITH {MAIN_SIDES.strip()}
SELECT 'mu' AS effect, CAST(NULL AS VARCHAR) AS key_value, avg(rating) AS b, count(*) AS n FROM train"""

MODEL_ITEM_SQL = _model_sql(MAIN_SIDES, ["item"], 0.0)
MODEL_USER_SQL = _model_sql(MAIN_SIDES, ["user"], 0.0)
MODEL_ITEM_USER_SQL = _model_sql(MAIN_SIDES, ["item", "user"], 0.0)
MODEL_ITEM_USER_AGE_SQL = _model_sql(MAIN_SIDES, ["item", "user", "age"], 0.0)
MODEL_REG_ITEM_SQL = _model_sql(_EXERCISE, ["item"], 3.0)
MODEL_REG_FOUR_EFFECT_SQL = _model_sql(_FOUR_KEY, ["item", "user", "week", "genres"], 5.5)

SWEEP_ITEM_USER_SQL = _sweep_sql(MAIN_SIDES, ["item", "user"])
SWEEP_ITEM_USER_AGE_SQL = _sweep_sql(MAIN_SIDES, ["item", "user", "age"], snapped=True)
SWEEP_FOUR_EFFECT_SQL = _sweep_sql(_EXERCISE, ["item", "user", "week", "genres"])

BEST_LAMBDA_SQL = _best_sql(MAIN_SIDES, ["item", "user", "age"], snapped=True) + " SELECT * FROM best"

MODEL_REG_ITEM_USER_SQL = (
    _best_sql(MAIN_SIDES, ["item", "user"])
    + " " + effects_rows_sql(["item", "user"], "WHERE lam = (SELECT \"lambda\" FROM best)")
    + " UNION ALL SELECT 'lambda', NULL, \"lambda\", NULL FROM best"
)

MODEL_REG_ITEM_USER_AGE_SQL = (
    _best_sql(MAIN_SIDES, ["item", "user", "age"], snapped=True)
    + " " + effects_rows_sql(["item", "user", "age"], "WHERE lam = (SELECT \"lambda\" FROM best)")
    + " UNION ALL SELECT 'lambda', NULL, \"lambda\", NULL FROM best"
)

NEAREST_KEY_JOIN_SQL = f"""WITH {MAIN_SIDES.strip()},
test_ages AS (SELECT DISTINCT age FROM test WHERE age IS NOT NULL),
train_ages AS (SELECT DISTINCT age FROM train WHERE age IS NOT NULL)
SELECT a.age, first(t.age ORDER BY abs(t.age - a.age), t.age) AS snapped_age
FROM test_ages a CROSS JOIN train_ages t GROUP BY a.age"""

PREDICT_RATINGS_SQL = (
    _best_sql(MAIN_SIDES, ["item", "user", "age"], snapped=True)
    + " SELECT user_id, item_id, ts, rating, age, snapped_age, prediction FROM scored"
    " WHERE lam = (SELECT \"lambda\" FROM best)"
)

EVALUATE_PREDICTIONS_SQL = (
    _best_sql(MAIN_SIDES, ["item", "user", "age"], snapped=True)
    + " SELECT count(*) AS n, count(*) - count(prediction) AS n_missing,"
    " sqrt(avg(pow(prediction - rating, 2))) AS rmse, avg(abs(prediction - rating)) AS mae"
    " FROM scored WHERE lam = (SELECT \"lambda\" FROM best)"
)

TOP_ITEM_EFFECTS_SQL = f"""WITH {MAIN_SIDES.strip()}, {fixed_penalty_sql(0.0)}, {fit_sql(["item"])}
SELECT CAST(row_number() OVER (ORDER BY e1.b DESC, e1.k) AS INTEGER) AS rank, e1.k AS item_id, m.title, e1.b, e1.n
FROM e1 LEFT JOIN movies m ON m.item_id = e1.k
ORDER BY rank LIMIT 10"""

FOUR_EFFECT_REPORT_SQL = f"""WITH {_FOUR_KEY.strip()}, {fixed_penalty_sql(5.5)},
{fit_sql(["item", "user", "week", "genres"])}, {_score_sql(["item", "user", "week", "genres"])}
SELECT (SELECT count(*) FROM train) AS n_train, (SELECT count(*) FROM test) AS n_test,
       (SELECT mu FROM mu) AS mu, (SELECT rmse FROM curve) AS rmse"""


def _rmse_at(split: str, effects: list[str], lam: float, snapped: bool = False) -> str:
    if not effects:
        return (f"(WITH {split.strip()}, mu AS (SELECT avg(rating) AS mu FROM train) "
                "SELECT sqrt(avg(pow(mu.mu - rating, 2))) FROM test CROSS JOIN mu)")
    return (f"(WITH {split.strip()}, {fixed_penalty_sql(lam)}, {fit_sql(effects)}, {_score_sql(effects, snapped)} "
            "SELECT rmse FROM curve)")


def _best_of(split: str, effects: list[str], snapped: bool = False) -> str:
    return f"({_best_sql(split, effects, snapped)} SELECT struct_pack(lam := \"lambda\", rmse := rmse) FROM best)"


MAIN_MODEL_REPORT_SQL = f"""
SELECT 1 AS rank, 'Just the average' AS method, {_rmse_at(MAIN_SIDES, [], 0.0)} AS rmse
UNION ALL SELECT 2, 'Movie Effect Model', {_rmse_at(MAIN_SIDES, ["item"], 0.0)}
UNION ALL SELECT 3, 'User Effect Model', {_rmse_at(MAIN_SIDES, ["user"], 0.0)}
UNION ALL SELECT 4, 'Movie + User Effects Model', {_rmse_at(MAIN_SIDES, ["item", "user"], 0.0)}
UNION ALL SELECT 5, 'Movie + User + Age Effects Model', {_rmse_at(MAIN_SIDES, ["item", "user", "age"], 0.0, True)}
UNION ALL SELECT 6, 'Regularized Movie + User + age Effect Model',
  {_best_of(MAIN_SIDES, ["item", "user", "age"], True)}.rmse
"""

MODEL_LADDER_REPORT_SQL = f"""
SELECT 1 AS rank, 'Just the average' AS method, 0.0 AS "lambda", {_rmse_at(_EXERCISE, [], 0.0)} AS rmse
UNION ALL SELECT 2, 'Movie Effect Model', 0.0, {_rmse_at(_EXERCISE, ["item"], 0.0)}
UNION ALL SELECT 3, 'Movie + User Effects Model', 0.0, {_rmse_at(_EXERCISE, ["item", "user"], 0.0)}
UNION ALL SELECT 4, 'Regularized Movie Effect Model', 3.0, {_rmse_at(_EXERCISE, ["item"], 3.0)}
UNION ALL SELECT 5, 'Regularized Movie + User + time + genre Effect Model',
  {_best_of(_EXERCISE, ["item", "user", "week", "genres"])}.lam,
  {_best_of(_EXERCISE, ["item", "user", "week", "genres"])}.rmse
"""

MODEL_LEADERBOARD_SQL = f"""
SELECT 1 AS rank, 'Just the average' AS method, 0.0 AS "lambda", {_rmse_at(MAIN_SIDES, [], 0.0)} AS rmse
UNION ALL SELECT 2, 'Movie Effect Model', 0.0, {_rmse_at(MAIN_SIDES, ["item"], 0.0)}
UNION ALL SELECT 3, 'User Effect Model', 0.0, {_rmse_at(MAIN_SIDES, ["user"], 0.0)}
UNION ALL SELECT 4, 'Movie + User Effects Model', 0.0, {_rmse_at(MAIN_SIDES, ["item", "user"], 0.0)}
UNION ALL SELECT 5, 'Movie + User + Age Effects Model', 0.0, {_rmse_at(MAIN_SIDES, ["item", "user", "age"], 0.0, True)}
UNION ALL SELECT 6, 'Regularized Movie Effect Model', 3.0, {_rmse_at(MAIN_SIDES, ["item"], 3.0)}
UNION ALL SELECT 7, 'Regularized Movie + User Effect Model',
  {_best_of(MAIN_SIDES, ["item", "user"])}.lam, {_best_of(MAIN_SIDES, ["item", "user"])}.rmse
UNION ALL SELECT 8, 'Regularized Movie + User + age Effect Model',
  {_best_of(MAIN_SIDES, ["item", "user", "age"], True)}.lam, {_best_of(MAIN_SIDES, ["item", "user", "age"], True)}.rmse
UNION ALL SELECT 9, 'Regularized Movie + User + time + genre Effect Model', 5.5,
  {_rmse_at(MAIN_SIDES, ["item", "user", "week", "genres"], 5.5)}
"""

EFFECT_HISTOGRAM_SQL = f"""WITH {MAIN_SIDES.strip()}, {fixed_penalty_sql(0.0)}, {fit_sql(["item"])}
{bins_sql("SELECT b AS x FROM e1", 10)}"""
