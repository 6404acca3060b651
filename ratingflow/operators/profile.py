"""Profiling aggregations over rating histories.

Statistics that need the catalog are computed on per-film aggregates first and
joined to the catalog afterwards (aggregate before join), so a rating row is never
widened or exploded before the shuffle. Exact quartiles use ``percentile``, which
keeps one counter per distinct value: cheap for ratings and years. Continuous
variables can use the approximate summary instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.functions.genres import HEADLINE_GENRES, genre_flag
from ratingflow.functions.ratings import is_valid_rating
from ratingflow.functions.time import nearest_sunday_week
from ratingflow.operators.features import explode_genre_column, film_dimension
from ratingflow.operators.joins import broadcast_if_small
from ratingflow.operators.ranking import global_row_number

SUMMARY_COLUMNS = ["variable", "n", "n_null", "min", "q1", "median", "mean", "q3", "max"]


# ------------------------------------------------------------------- sizes

def distinct_with_null(col: str | Column) -> Column:
    """Distinct values of a column, null counted as one more value when present."""
    c = F.col(col) if isinstance(col, str) else col
    return F.count_distinct(c) + F.max(c.isNull().cast("int"))


def dataset_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows, columns, distinct users, films and genre combinations of the enriched history."""
    sizes = ratings.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users")).first()
    items = ratings.select("item_id").distinct()
    combos = items.join(broadcast_if_small(movies.select("item_id", "genres")), "item_id", "left").agg(
        F.count(F.lit(1)).alias("n_items"),
        distinct_with_null("genres").alias("n_genre_combos"),
    ).first()
    return ratings.sparkSession.createDataFrame(
        [(sizes["n_rows"], 6, sizes["n_users"], combos["n_items"], combos["n_genre_combos"])],
        "n_rows bigint, n_columns int, n_users bigint, n_items bigint, n_genre_combos bigint",
    )


def value_counts(ratings: DataFrame, values: list[float], col: str = "rating") -> DataFrame:
    """Rows whose ``col`` equals each listed value exactly; absent values give 0."""
    counts = ratings.agg(*[F.count_if(F.col(col) == F.lit(float(v))).alias(f"v{i}") for i, v in enumerate(values)])
    pairs = F.array(*[F.struct(F.lit(float(v)).alias("value"), F.col(f"v{i}").alias("n"))
                      for i, v in enumerate(values)])
    return counts.select(F.inline(pairs))


def rating_moments(ratings: DataFrame) -> DataFrame:
    """n, mean and sample standard deviation of valid ratings."""
    valid = ratings.where(is_valid_rating("rating"))
    return valid.agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"),
                     F.stddev_samp("rating").alias("sd"))


def numeric_summary(rows: DataFrame, variables: list[str], approx: bool = False,
                    accuracy: int = 10000) -> DataFrame:
    """Per variable: n, n_null, min, quartiles, mean and max, in one scan.

    Exact quartiles interpolate between order statistics at ``1 + (n - 1) q``;
    with ``approx`` they come from ``percentile_approx`` (rank error 1/accuracy).
    """
    aggs = []
    for v in variables:
        x = F.col(v).cast("double")
        q = (F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy) if approx
             else F.percentile(x, [0.25, 0.5, 0.75]))
        aggs.append(F.struct(
            F.lit(v).alias("variable"),
            F.count(x).alias("n"),
            F.count_if(x.isNull()).alias("n_null"),
            F.min(x).alias("min"),
            q.alias("q"),
            F.avg(x).alias("mean"),
            F.max(x).alias("max"),
        ).alias(v))
    one = rows.agg(*aggs)
    stacked = one.select(F.explode(F.array(*[F.col(v) for v in variables])).alias("s"))
    return stacked.select(
        F.col("s.variable").alias("variable"),
        F.col("s.n").alias("n"),
        F.col("s.n_null").alias("n_null"),
        F.col("s.min").alias("min"),
        F.col("s.q")[0].alias("q1"),
        F.col("s.q")[1].alias("median"),
        F.col("s.mean").alias("mean"),
        F.col("s.q")[2].alias("q3"),
        F.col("s.max").alias("max"),
    )


# --------------------------------------------------------------- groupings

def counts_by(df: DataFrame, key: str | list[str], out: str = "n") -> DataFrame:
    """Rows per key value (map-side combined)."""
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def mean_by(df: DataFrame, key: str | list[str], min_count: int = 1, label: str = "rating") -> DataFrame:
    """n and mean label per key value, keeping groups with at least ``min_count`` rows."""
    keys = [key] if isinstance(key, str) else key
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("mean_rating"))
    return out.where(F.col("n") >= min_count) if min_count > 1 else out


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per non-null rating value and its share of non-null ratings."""
    counts = counts_by(ratings.where(F.col("rating").isNotNull()), "rating")
    total = Window.partitionBy()  # over the distinct rating values only
    return counts.select("rating", "n", (F.col("n") / F.sum("n").over(total)).alias("share"))


def top_values(ratings: DataFrame, k: int = 5, col: str = "rating") -> DataFrame:
    """Values whose count has fewer than ``k`` strictly larger counts (ties kept)."""
    counts = counts_by(ratings.where(F.col(col).isNotNull()), col)
    w = Window.orderBy(F.desc("n"))  # over the distinct values only
    return counts.withColumn("_r", F.rank().over(w)).where(F.col("_r") <= k).drop("_r")


def item_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rated film with title, count and a gap-free rank (ties to the smaller id)."""
    counts = counts_by(ratings, "item_id")
    titled = counts.join(broadcast_if_small(movies.select("item_id", "title")), "item_id", "left")
    ranked = global_row_number(titled, [F.desc("n"), F.asc("item_id")])
    return ranked.select("item_id", "title", "n", "rank")


def most_rated(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` films with most rows; the top-k runs before the title lookup."""
    top = counts_by(ratings, "item_id").orderBy(F.desc("n"), F.asc("item_id")).limit(k)
    titled = top.join(movies.select("item_id", "title"), "item_id", "left")
    w = Window.orderBy(F.desc("n"), F.asc("item_id"))  # over k rows
    return titled.select(F.row_number().over(w).cast("long").alias("rank"), "item_id", "title", "n")


def item_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct (film, title) among rated films; unknown films give a null title."""
    items = ratings.select("item_id").distinct()
    return items.join(broadcast_if_small(movies.select("item_id", "title")), "item_id", "left")


def item_lookup(ratings: DataFrame, movies: DataFrame, item: int | None = None) -> DataFrame:
    """One (item_id, title) row per rating of one film; default the most rated film."""
    if item is None:
        top = counts_by(ratings, "item_id").orderBy(F.desc("n"), F.asc("item_id")).limit(1).first()
        if top is None:
            return ratings.select("item_id").where(F.lit(False)).withColumn("title", F.lit(None).cast("string"))
        item = int(top["item_id"])
    rows = ratings.where(F.col("item_id") == F.lit(item)).select("item_id")
    title = movies.where(F.col("item_id") == F.lit(item)).select("item_id", "title")
    return rows.join(F.broadcast(title), "item_id", "left")


def preview(enriched_ratings: DataFrame, movies: DataFrame, k: int = 6) -> DataFrame:
    """The first ``k`` rows by user, time, film and rating (nulls last), with film details."""
    order = [F.asc_nulls_last(c) for c in ("user_id", "ts", "item_id", "rating")]
    first = enriched_ratings.orderBy(*order).limit(k)
    out = first.join(movies.select("item_id", "title", "genres"), "item_id", "left")
    return out.select("user_id", "item_id", "rating", "ts", "title", "genres").orderBy(*order)


def whole_star_share(ratings: DataFrame) -> DataFrame:
    """Valid ratings, whole-star ratings among them and their share."""
    valid = ratings.where(is_valid_rating("rating"))
    return valid.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.pmod(F.col("rating"), F.lit(1.0)) == 0).alias("n_whole"),
    ).withColumn("share", F.try_divide(F.col("n_whole").cast("double"), F.col("n")))


def mean_by_week(ratings: DataFrame) -> DataFrame:
    """n and mean valid rating per nearest-Sunday week."""
    valid = ratings.where(is_valid_rating("rating")).withColumn("week", nearest_sunday_week("ts"))
    return mean_by(valid, "week").select("week", "n", "mean_rating")


# ------------------------------------------------------------------ genres

def _per_film(ratings: DataFrame, valid_only: bool) -> DataFrame:
    rows = ratings.where(is_valid_rating("rating")) if valid_only else ratings
    return rows.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(is_valid_rating("rating"), F.col("rating"))).alias("_sum"),
    )


def _film_genres(per_film: DataFrame, movies: DataFrame) -> DataFrame:
    films = broadcast_if_small(film_dimension(movies).select("item_id", "genres", "genres_clean"))
    return per_film.join(films, "item_id", "left")


def genre_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings per single genre; every rating counts once in each genre of its film."""
    exploded = explode_genre_column(_film_genres(_per_film(ratings, False), movies), "genres_clean")
    return exploded.groupBy("genre").agg(F.sum("_n").cast("long").alias("n"))


def mean_by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """n and mean valid rating per single genre."""
    exploded = explode_genre_column(_film_genres(_per_film(ratings, True), movies), "genres_clean")
    return exploded.groupBy("genre").agg(
        F.sum("_n").cast("long").alias("n"),
        (F.sum("_sum") / F.sum("_n")).alias("mean_rating"),
    )


def distinct_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct single genres among valid ratings' films, null counted as a value."""
    films = ratings.where(is_valid_rating("rating")).select("item_id").distinct()
    exploded = explode_genre_column(_film_genres(films, movies), "genres_clean")
    return exploded.agg(
        distinct_with_null("genre").cast("long").alias("n_genres"),
        F.max(F.col("genre").isNull()).alias("has_null"),
    ).fillna({"has_null": False})


def genre_flag_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Sum of each headline-genre flag over all ratings."""
    per_film = _film_genres(_per_film(ratings, False), movies)
    return per_film.agg(*[
        F.coalesce(F.sum(genre_flag("genres", g) * F.col("_n")), F.lit(0)).cast("long").alias(name)
        for name, g in HEADLINE_GENRES.items()
    ])


def top_genre_combos(features: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` whole genre combinations with the highest mean rating, with median and n."""
    stats = features.groupBy("genres").agg(
        F.avg("rating").alias("mean_rating"),
        F.median("rating").alias("median_rating"),
        F.count(F.lit(1)).alias("n"),
    )
    order = [F.desc("mean_rating"), F.desc("n"), F.asc_nulls_last("genres")]
    top = stats.orderBy(*order).limit(k)
    w = Window.orderBy(*order)  # over k rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "genres", "mean_rating",
                      "median_rating", "n")


# ----------------------------------------------------------------- quality

def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per film missing from the catalog: rows, distinct users, first and last ts."""
    known = broadcast_if_small(movies.select("item_id"))
    orphans = ratings.join(known, "item_id", "left_anti")
    per_pair = orphans.groupBy("item_id", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    return per_pair.groupBy("item_id").agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_users"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
    )


def duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """(user, film) pairs with several rows: copies versus re-ratings, first and last ts.

    Rows are first combined per identical (user, film, rating, ts), so a pair with a
    huge number of copies costs one partial-aggregate row per task.
    """
    per_version = ratings.groupBy("user_id", "item_id", "rating", "ts").agg(F.count(F.lit(1)).alias("_c"))
    per_pair = per_version.groupBy("user_id", "item_id").agg(
        F.sum("_c").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return per_pair.where(F.col("n_rows") > 1).select(
        "user_id", "item_id", "n_rows", "n_distinct",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_copies"), "first_ts", "last_ts",
    )


# ------------------------------------------------------------------ sketches

def approx_distinct_counts(ratings: DataFrame, rsd: float = 0.0075) -> DataFrame:
    """Exact row count and HyperLogLog++ estimates of distinct users, films and pairs.

    The default relative standard deviation (32 768 registers, about 0.6 %) keeps each
    estimate well inside 2 % of the exact count while the sketch stays small.
    """
    return ratings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("user_id", rsd).alias("n_users"),
        F.approx_count_distinct("item_id", rsd).alias("n_items"),
        F.approx_count_distinct(F.xxhash64("user_id", "item_id"), rsd).alias("n_pairs"),
    )


def heavy_items(ratings: DataFrame, support: float = 0.001) -> DataFrame:
    """Films with about ``support`` of all rows or more, with estimated counts, in one pass.

    A frequent-items sketch of bounded size counts each film too high by at most half the
    threshold, never too low. So every film at the threshold is returned, and none below half.
    """
    # The sketch errs by 3.5 / (tracked / 0.75) of all rows at most.
    tracked = int(6 / support)
    row = ratings.agg(
        F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(item_id, {int(2 / support)}, {tracked})").alias("top")
    )
    return row.select("total", F.inline("top").alias("item_id", "n_est")).where(
        F.col("n_est") >= F.lit(support) * F.col("total")
    ).select("item_id", "n_est")


def quiz_answers(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The quick profiling questions about the history, answered in one row."""
    spark = ratings.sparkSession
    base = ratings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("rating") == 0).alias("n_zero"),
        F.count_if(F.col("rating") == 3).alias("n_three"),
        F.count_distinct("item_id").alias("n_items"),
        F.count_distinct("user_id").alias("n_users"),
    ).first()
    genres = genre_counts(ratings, movies).where(F.col("genre").isNotNull())
    g = genres.orderBy(F.desc("n"), F.asc("genre")).limit(1).first()
    per_item = counts_by(ratings, "item_id")
    top_item = per_item.orderBy(F.desc("n"), F.asc("item_id")).limit(1).first()
    tops = top_values(ratings).orderBy(F.desc("n"), F.desc("rating")).collect()
    row = (
        base["n_rows"], 6, base["n_zero"], base["n_three"], base["n_items"], base["n_users"],
        g["genre"] if g else None, g["n"] if g else None,
        top_item["item_id"] if top_item else None, top_item["n"] if top_item else None,
        [float(r["rating"]) for r in tops],
    )
    return spark.createDataFrame(
        [row],
        "n_rows bigint, n_columns int, n_zero bigint, n_three bigint, n_items bigint, n_users bigint, "
        "top_genre string, top_genre_n bigint, top_item_id bigint, top_item_n bigint, top_ratings array<double>",
    )
