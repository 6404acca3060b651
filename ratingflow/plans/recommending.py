"""Recommendation jobs: unrated films for every account, films liked together, and how good they are.

Every job takes ``(spark, tables_dir)``, writes its table into a fresh run folder and returns a
DataFrame reading it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingflow.functions.genres import HEADLINE_GENRES, genre_flag
from ratingflow.operators.cooccurrence import common_partners
from ratingflow.operators.factors import fit_factors, inner_product
from ratingflow.operators.features import film_dimension
from ratingflow.operators.joins import broadcast_if_small
from ratingflow.operators.nearest import snap
from ratingflow.operators.ranking import global_row_number
from ratingflow.operators.recommend import top_unrated
from ratingflow.operators.trees import add_tree_outputs, fit_trees
from ratingflow.plans.ingest import NIGHTLY_TRAIN_SQL, append_rating_feed, nightly_model, upsert_catalog
from ratingflow.plans.common import holdout_sides, model_sides
from ratingflow.plans.modelling import ITEM, MAIN_SIDES, USER, fit_sql, fitted, fixed_penalty_sql
from ratingflow.sources.tables import read_ratings
from ratingflow.workspace import run_dir, write_table

LIST_LENGTH = 10
# Films are recommended for this year, the one after the history ends.
YEAR = 2009
LIKED = [4.0, 4.5, 5.0]
DAMPING = 5.5
# The penalty is the usual one and not tuned on the hold-out, which only judges these models.
BASELINE_LAMBDA = 5.5
# Less penalty fits noise: on ratings without common tastes it raises the hold-out error by 3 %.
FACTOR_RANK, FACTOR_PENALTY = 8, 0.15
# Stands for an unknown age or release year, so that trees can tell it from all known ones.
UNKNOWN = -10_000
TREE_INPUTS = ["age", "release_year", "ts", "user_support", "film_support", *HEADLINE_GENRES]
MOST_RATED, EFFECTS, ALSO_LIKED = "Most rated", "Film and user model", "Also liked"


def recommend_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten films each account hasn't rated that the refitted model predicts highest for it."""
    out = run_dir(spark, "recommend_films")
    history = append_rating_feed(spark, tables_dir)
    model = nightly_model(spark, tables_dir)
    # Without the account's own effect the prediction is the same for everybody.
    common = replace(model, mu=0.0, stages=[s for s in model.stages if s.name != "user"])
    films = film_dimension(upsert_catalog(spark, tables_dir))
    films = films.select("item_id", "title", (F.lit(YEAR) - F.col("release_year")).alias("age"))
    films = common.predict(snap(films, model.effect_table("age"), "age"), {"age": "snapped_age"}, output="appeal")
    order = [F.desc(F.round("appeal", 6)), F.asc("item_id")]
    films = write_table(global_row_number(films.select("item_id", "title", "appeal"), order, "place"), f"{out}/films")

    runs = top_unrated(history, films.select("item_id", "place"), LIST_LENGTH)
    accounts = model.effect_table("user").select("user_id", F.col("b").alias("b_user"))
    places = F.explode(F.sequence("begin", "end")).alias("place")
    offers = runs.join(accounts, "user_id", "left").select("user_id", "b_user", "begin", "before", places)
    rank = (F.col("before") + F.col("place") - F.col("begin") + 1).cast("int")
    prediction = F.lit(model.mu) + F.col("appeal") + F.coalesce("b_user", F.lit(0.0))
    offers = offers.join(broadcast_if_small(films), "place")
    return write_table(
        offers.select("user_id", rank.alias("rank"), "item_id", "title", prediction.alias("prediction")), f"{out}/recommendations"
    )


def also_liked_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every liked film the ten films most liked by the same accounts, little support damped."""
    likes = read_ratings(spark, tables_dir).where(F.col("rating").isin(LIKED))
    return write_table(common_partners(likes, LIST_LENGTH, DAMPING), run_dir(spark, "also_liked_films"))


def factor_model_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hold-out scored by film and user effects plus a factorisation of their residuals.

    A user or film without a vector is predicted by the effects alone.
    """
    out = run_dir(spark, "factor_model")
    train, test = model_sides(spark, tables_dir, "main")
    baseline = fitted(spark, tables_dir, "main", [ITEM, USER], [BASELINE_LAMBDA])
    residuals = baseline.predict(train, output="baseline").select(
        "user_id", "item_id", (F.col("rating") - F.col("baseline")).alias("residual")
    )
    users, films = fit_factors(residuals, "residual", out, FACTOR_RANK, FACTOR_PENALTY)
    scored = baseline.predict(test.select("user_id", "item_id", "ts", "rating"), output="baseline")
    scored = scored.join(users, "user_id", "left").join(broadcast_if_small(films), "item_id", "left")
    prediction = F.col("baseline") + inner_product("user_factors", "item_factors")
    return write_table(scored.select("user_id", "item_id", "ts", "rating", prediction.alias("prediction")), f"{out}/predictions")


def tree_model_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hold-out scored by film and user effects plus trees fitted on what these leave unexplained.

    The trees see the film's age, year and genres, the time of the rating, and how often its user
    and film were rated in train. They don't see the effects: these contain the very ratings that the
    trees are to predict, which would make them look better in train than they are.
    """
    out = run_dir(spark, "tree_models")
    train, test = holdout_sides(spark, tables_dir, "main")
    baseline = fitted(spark, tables_dir, "main", [ITEM, USER], [BASELINE_LAMBDA])

    def described(rows: DataFrame) -> DataFrame:
        rows = rows.select(
            "user_id", "item_id", "ts", "rating", *(F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in ("age", "release_year")),
            *(genre_flag("genres", text).alias(name) for name, text in HEADLINE_GENRES.items()),
        )
        return baseline.predict(rows, output="baseline", support={"user": "user_support", "item": "film_support"})

    residual = (F.col("rating") - F.col("baseline")).alias("residual")
    models = fit_trees(described(train).select(*TREE_INPUTS, residual), TREE_INPUTS, "residual", out)
    scored = add_tree_outputs(described(test), TREE_INPUTS, models)
    predictions = [(F.col("baseline") + F.col(c)).alias(c) for c in ("boosted", "forest")]
    return write_table(scored.select("user_id", "item_id", "ts", "rating", *predictions), f"{out}/predictions")


def recommendation_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the films that users like in the hold-out, how many three ways of recommending offer them.

    Every method fills a list of ten films that the user hasn't rated in train: the most rated
    films, those with the largest film effect, or those most liked by accounts with common likes.
    """
    out = run_dir(spark, "recommendation_quality")
    train, test = model_sides(spark, tables_dir, "main")
    pair = ["user_id", "item_id"]
    targets = test.where(F.col("rating").isin(LIKED)).select(*pair).distinct()
    targets = write_table(targets.join(train.select(*pair), pair, "left_anti"), f"{out}/targets")
    users = write_table(targets.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_targets")), f"{out}/users")
    rated = write_table(train.select(*pair).join(users, "user_id", "left_semi").distinct(), f"{out}/rated")

    films = fitted(spark, tables_dir, "main", [ITEM, USER], [BASELINE_LAMBDA]).effect_table("item")
    offers = []
    for method, score in ((MOST_RATED, "n"), (EFFECTS, "b")):
        # Both order the films alike for every user.
        places = global_row_number(films.select("item_id", score), [F.desc(F.round(score, 6)), F.asc("item_id")], "place")
        places = write_table(places.select("item_id", "place"), f"{out}/places_{score}")
        runs = top_unrated(rated, places, LIST_LENGTH).select("user_id", F.explode(F.sequence("begin", "end")).alias("place"))
        offers.append(runs.join(broadcast_if_small(places), "place").select(F.lit(method).alias("method"), *pair))

    likes = train.where(F.col("rating").isin(LIKED)).select(*pair)
    partners = write_table(common_partners(likes, LIST_LENGTH, DAMPING), f"{out}/partners")
    partners = broadcast_if_small(partners.select("item_id", "other_item_id", "score"))
    appeal = likes.join(users, "user_id", "left_semi").distinct().join(partners, "item_id")
    appeal = appeal.groupBy("user_id", F.col("other_item_id").alias("item_id")).agg(F.sum("score").alias("appeal"))
    best = Window.partitionBy("user_id").orderBy(F.desc(F.round("appeal", 6)), F.asc("item_id"))
    listed = appeal.join(rated, pair, "left_anti").withColumn("place", F.row_number().over(best)).where(F.col("place") <= LIST_LENGTH)
    offers.append(listed.select(F.lit(ALSO_LIKED).alias("method"), *pair))
    offers = write_table(offers[0].unionByName(offers[1]).unionByName(offers[2]), f"{out}/offers")

    found = offers.join(targets.withColumn("hit", F.lit(1)), pair, "left")
    found = found.groupBy("method", "user_id").agg(F.count(F.lit(1)).alias("n_offered"), F.count("hit").alias("hits"))
    methods = [MOST_RATED, EFFECTS, ALSO_LIKED]
    # A user to whom a method offers nothing counts, too.
    every = users.withColumn("method", F.explode(F.array(*map(F.lit, methods)))).join(found, ["method", "user_id"], "left")
    totals = every.na.fill(0, ["n_offered", "hits"]).groupBy("method").agg(
        F.count(F.lit(1)).alias("n_users"), *(F.sum(c).alias(c) for c in ("n_targets", "n_offered", "hits")),
        F.avg(F.col("hits") / F.col("n_targets")).alias("recall"),
    )
    variety = offers.groupBy("method").agg(F.countDistinct("item_id").alias("n_films"))
    report = spark.createDataFrame([(m,) for m in methods], "method string").join(totals, "method", "left").join(variety, "method", "left")
    report = report.na.fill(0, ["n_users", "n_targets", "n_offered", "hits", "n_films"])
    columns = ["method", "n_users", "n_targets", "n_offered", "hits", "recall", "n_films"]
    return write_table(report.select(*columns), f"{out}/report")


# ----------------------------------------------------------- reference SQL
# DuckDB statements stating what the jobs above return, by way of all pairs.

RECOMMEND_FILMS_SQL = f"""WITH {NIGHTLY_TRAIN_SQL},
offered AS (
  SELECT c.item_id, c.title, {YEAR} - f.release_year AS age FROM catalog c JOIN film_years f USING (item_id)
),
fitted_ages AS (SELECT DISTINCT k AS age FROM e3 WHERE k IS NOT NULL),
snap AS (SELECT a.age, first(t.age ORDER BY abs(t.age - a.age), t.age) AS snapped_age
         FROM (SELECT DISTINCT age FROM offered WHERE age IS NOT NULL) a CROSS JOIN fitted_ages t GROUP BY a.age),
appeal AS (
  SELECT offered.item_id, offered.title, coalesce(e1.b, 0) + coalesce(e3.b, 0) AS b
  FROM offered LEFT JOIN snap USING (age) LEFT JOIN e1 ON e1.k = offered.item_id
  LEFT JOIN e3 ON e3.k IS NOT DISTINCT FROM snap.snapped_age
),
offers AS (
  SELECT u.user_id, a.*, row_number() OVER (PARTITION BY u.user_id ORDER BY round(a.b, 6) DESC, a.item_id) AS rank
  FROM (SELECT DISTINCT user_id FROM history) u CROSS JOIN appeal a
  WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.user_id = u.user_id AND h.item_id = a.item_id)
)
SELECT o.user_id, CAST(o.rank AS INTEGER) AS rank, o.item_id, o.title, mu.mu + o.b + coalesce(e2.b, 0) AS prediction
FROM offers o CROSS JOIN mu LEFT JOIN e2 ON e2.k = o.user_id
WHERE o.rank <= {LIST_LENGTH}"""

def _also_liked_sql(ratings: str) -> str:
    return f"""WITH likes AS (
  SELECT DISTINCT user_id, item_id FROM {ratings} WHERE rating IN (4, 4.5, 5)
), sizes AS (SELECT item_id, count(*) AS n FROM likes GROUP BY item_id),
pairs AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*) AS n_both
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL
), scored AS (
  SELECT p.*, n_both / (sqrt(a.n * b.n) + {DAMPING}) AS score
  FROM pairs p JOIN sizes a ON a.item_id = p.item_id JOIN sizes b ON b.item_id = p.other_item_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(score, 6) DESC, other_item_id) AS rank FROM scored
)
SELECT item_id, CAST(rank AS INTEGER) AS rank, other_item_id, n_both, score FROM ranked WHERE rank <= {LIST_LENGTH}"""


ALSO_LIKED_FILMS_SQL = _also_liked_sql("ratings")

RECOMMENDATION_QUALITY_SQL = f"""WITH {MAIN_SIDES.strip()}, {fixed_penalty_sql(BASELINE_LAMBDA)}, {fit_sql(["item", "user"])},
rated AS (SELECT DISTINCT user_id, item_id FROM train),
targets AS (SELECT user_id, item_id FROM test WHERE rating IN (4, 4.5, 5) EXCEPT SELECT user_id, item_id FROM rated),
users AS (SELECT user_id, count(*) AS n_targets FROM targets GROUP BY user_id),
partners AS ({_also_liked_sql("train")}),
scores AS (
  SELECT '{MOST_RATED}' AS method, user_id, k AS item_id, CAST(n AS DOUBLE) AS score FROM users CROSS JOIN e1
  UNION ALL SELECT '{EFFECTS}', user_id, k, b FROM users CROSS JOIN e1
  UNION ALL SELECT '{ALSO_LIKED}', user_id, other_item_id, sum(score)
  FROM (SELECT DISTINCT user_id, item_id FROM train WHERE rating IN (4, 4.5, 5)) JOIN users USING (user_id) JOIN partners USING (item_id)
  GROUP BY user_id, other_item_id
), offers AS (
  SELECT method, user_id, item_id FROM scores ANTI JOIN rated USING (user_id, item_id)
  QUALIFY row_number() OVER (PARTITION BY method, user_id ORDER BY round(score, 6) DESC, item_id) <= {LIST_LENGTH}
), methods AS (SELECT unnest(['{MOST_RATED}', '{EFFECTS}', '{ALSO_LIKED}']) AS method),
found AS (
  SELECT o.method, o.user_id, count(*) AS n_offered, count(t.user_id) AS hits
  FROM offers o LEFT JOIN targets t USING (user_id, item_id) GROUP BY ALL
)
SELECT m.method, count(u.user_id) AS n_users, CAST(coalesce(sum(u.n_targets), 0) AS BIGINT) AS n_targets,
       CAST(coalesce(sum(f.n_offered), 0) AS BIGINT) AS n_offered, CAST(coalesce(sum(f.hits), 0) AS BIGINT) AS hits,
       avg(coalesce(f.hits, 0) / u.n_targets) AS recall,
       (SELECT count(DISTINCT item_id) FROM offers o WHERE o.method = m.method) AS n_films
FROM methods m LEFT JOIN users u ON true LEFT JOIN found f ON f.method = m.method AND f.user_id = u.user_id
GROUP BY m.method"""
