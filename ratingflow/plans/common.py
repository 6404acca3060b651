"""Shared inputs of the jobs: the modelling rows and the hold-out splits.

Each split is drawn and written once per Spark application and input folder; every
job that fits or scores on it reads the written train and test tables. These hold the
ratings with their film's age, and its genres if the split depends on them, so that models are
fitted and scored without joining the catalog to all ratings at every pass; other features are
joined on read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.time import nearest_sunday_week, utc_year
from ratingflow.operators.features import (
    RATING_COLUMNS,
    add_age,
    add_time_features,
    film_dimension,
    valid_ratings,
    with_film_features,
)
from ratingflow.operators.joins import broadcast_if_small
from ratingflow.operators.numbers import number_values, to_numbers, to_values
from ratingflow.operators.split import holdout, stratified_draw
from ratingflow.sources.tables import read_movies, read_ratings
from ratingflow.workspace import input_version, memoized, run_dir

# Columns of the modelling rows, as written in train and test tables.
MODEL_ROW_COLUMNS = [
    "user_id", "item_id", "rating", "ts", "title", "genres",
    "release_year", "genres_clean", "rating_year", "week", "age",
]

# The penalty grid of the sweeps: 0, 0.25, ..., 10.
LAMBDA_GRID = [i * 0.25 for i in range(41)]


@dataclass(frozen=True)
class HoldoutSpec:
    p: float
    seed: int
    keys: tuple[str, ...]
    cold: str  # "train": cold drawn rows move to train; "drop": they are dropped


# The three hold-outs of the project: the main 10 % split (user and film coverage),
# the same draw with week and genre coverage, and the 20 % exercise split.
HOLDOUTS = {
    "main": HoldoutSpec(0.1, 1, ("item_id", "user_id"), "train"),
    "four_key": HoldoutSpec(0.1, 1, ("item_id", "user_id", "week", "genres"), "train"),
    "exercise": HoldoutSpec(0.2, 755, ("item_id", "user_id", "week", "genres"), "drop"),
}


def with_film_and_time(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating rows with film title, genres, release year, rating year, week and age.

    Film columns come from the catalog (parsed once per film, broadcast after a size
    check), time columns from ``ts``.
    """
    return add_age(add_time_features(with_film_features(rows, movies))).select(*MODEL_ROW_COLUMNS)


def modelling_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings with film title, genres, release year, rating year, week and age."""
    return with_film_and_time(valid_ratings(read_ratings(spark, tables_dir)), read_movies(spark, tables_dir))


def marked_draw(spark: SparkSession, tables_dir: str, p: float, seed: int) -> DataFrame:
    """Valid ratings with ``stratum`` and ``drawn`` for the seeded draw; written once."""

    def build() -> DataFrame:
        base = run_dir(spark, f"draw_p{p}_s{seed}")
        rows = valid_ratings(read_ratings(spark, tables_dir))
        return stratified_draw(rows, p, seed, f"{base}/stage")

    return memoized(spark, ("draw", input_version(spark, tables_dir), p, seed), build)


def model_sides(spark: SparkSession, tables_dir: str, kind: str) -> tuple[DataFrame, DataFrame]:
    """The (train, test) sides of the named hold-out with what most models use: ratings, age and week.

    They have genres only if these are a key of the split. Genres take more room than all the rest, so
    numbers stand for them in what is shuffled and written.
    """
    spec = HOLDOUTS[kind]

    def build():
        base = run_dir(spark, f"holdout_{kind}")
        genres = [key for key in spec.keys if key == "genres"]
        films = film_dimension(read_movies(spark, tables_dir)).select("item_id", "release_year", *genres)
        if genres:
            numbers = number_values(films, "genres")
            films = to_numbers(films, "genres", numbers)
        marked = marked_draw(spark, tables_dir, spec.p, spec.seed).drop("stratum")
        marked = add_age(marked.join(broadcast_if_small(films), "item_id", "left").withColumn("rating_year", utc_year("ts")))
        if "week" in spec.keys:
            marked = marked.withColumn("week", nearest_sunday_week("ts"))
        sides = holdout(marked, list(spec.keys), spec.cold, f"{base}/sides", columns=RATING_COLUMNS + ["age", *genres])
        if genres:
            sides = [to_values(side, "genres", numbers) for side in sides]
        return tuple(side.withColumn("week", nearest_sunday_week("ts")) for side in sides)

    return memoized(spark, ("holdout", input_version(spark, tables_dir), kind), build)


def holdout_sides(spark: SparkSession, tables_dir: str, kind: str) -> tuple[DataFrame, DataFrame]:
    """The (train, test) sides of the named hold-out, with all film and time features."""
    movies = read_movies(spark, tables_dir)
    train, test = (side.select(*RATING_COLUMNS) for side in model_sides(spark, tables_dir, kind))
    return with_film_and_time(train, movies), with_film_and_time(test, movies)


def sides_with_flag(train: DataFrame, test: DataFrame, columns: list[str], flag: str = "is_test") -> DataFrame:
    """Train and test rows in one table with a boolean flag."""
    return (
        train.select(*columns, F.lit(False).alias(flag))
        .unionByName(test.select(*columns, F.lit(True).alias(flag)))
    )
