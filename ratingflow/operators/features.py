"""Feature building: enrichment, title parsing, time and genre features.

Title parsing runs once per catalog row (the film dimension) and the result is
joined to ratings, instead of parsing a title once per rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.genres import HEADLINE_GENRES, genre_flag, split_genres
from ratingflow.functions.ratings import is_valid_rating
from ratingflow.functions.time import nearest_sunday_week, rated_at, utc_year
from ratingflow.functions.titles import (
    clean_genres,
    release_year,
    title_has_year_group,
    title_name,
    title_year_text,
)
from ratingflow.operators.joins import broadcast_if_small

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]
ENRICHED_COLUMNS = RATING_COLUMNS + ["title", "genres"]
FEATURE_COLUMNS = ["user_id", "item_id", "rating", "release_year", "genres", "rating_year", "age"]


def enrich(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings left-joined to the catalog: title and genres, null for unknown films."""
    films = broadcast_if_small(movies.select("item_id", "title", "genres"))
    return ratings.join(films, "item_id", "left").select(*ENRICHED_COLUMNS)


def parse_titles(movies: DataFrame) -> DataFrame:
    """One row per catalog row: item_id, name and release_year parsed from the title."""
    return movies.select(
        "item_id",
        title_name("title").alias("name"),
        release_year("title").alias("release_year"),
    )


def title_problems(movies: DataFrame) -> DataFrame:
    """Catalog titles without a readable single release year.

    ``no_year``: no final year group; ``bad_year``: a group but no number in it;
    ``range``: a group longer than four characters from which a year was read.
    """
    yt = title_year_text("title")
    year = release_year("title")
    problem = (
        F.when(~title_has_year_group("title"), F.lit("no_year"))
        .when(year.isNull(), F.lit("bad_year"))
        .when(F.length(yt) > 4, F.lit("range"))
    )
    return (
        movies.select("item_id", "title", yt.alias("year_text"), problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def film_dimension(movies: DataFrame) -> DataFrame:
    """Per film: raw title and genres, release year, and genres with the sentinel as null."""
    return movies.select(
        "item_id",
        "title",
        "genres",
        release_year("title").alias("release_year"),
        clean_genres("genres").alias("genres_clean"),
    )


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings on the 0.5..5 half-step scale; null and off-scale values dropped."""
    return ratings.where(is_valid_rating("rating"))


def with_film_features(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Attach title, genres, release year and cleaned genres of each row's film."""
    films = broadcast_if_small(film_dimension(movies))
    return rows.join(films, "item_id", "left")


def add_time_features(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``rating_year`` (UTC year) and ``week`` (nearest Sunday, UTC)."""
    return df.withColumns({"rating_year": utc_year(ts), "week": nearest_sunday_week(ts)})


def add_age(df: DataFrame) -> DataFrame:
    """Film age when rated: rating year minus release year; may be negative or null."""
    return df.withColumn("age", (F.col("rating_year") - F.col("release_year")).cast("int"))


def feature_rows(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Valid rows with film features, rating year, week and age (all columns kept)."""
    return add_age(add_time_features(with_film_features(valid_ratings(rows), movies)))


def prepare_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The modelling table: one row per valid rating.

    Columns: user_id, item_id, rating, release_year, genres (sentinel as null),
    rating_year, age.
    """
    return feature_rows(ratings, movies).select(
        "user_id",
        "item_id",
        "rating",
        "release_year",
        F.col("genres_clean").alias("genres"),
        F.col("rating_year").cast("int").alias("rating_year"),
        "age",
    )


def time_features(ratings: DataFrame) -> DataFrame:
    """Each rating's instant, UTC calendar year and nearest-Sunday week."""
    return ratings.select(
        "user_id",
        "item_id",
        "ts",
        rated_at("ts").alias("rated_at"),
        utc_year("ts").cast("int").alias("rating_year"),
        nearest_sunday_week("ts").alias("week"),
    )


def explode_genres(ratings: DataFrame, movies: DataFrame, genres_col: str = "genres_clean") -> DataFrame:
    """One row per single genre of each rating's film; no genre gives one null row.

    The sentinel and unknown films count as no genre. Pieces keep their text as
    written, empty pieces included; ``position`` counts from 1.
    """
    rows = with_film_features(ratings.select(*RATING_COLUMNS), movies)
    return explode_genre_column(rows, genres_col).select(*RATING_COLUMNS, "position", "genre")


def explode_genre_column(rows: DataFrame, genres_col: str) -> DataFrame:
    """Explode a genre-combination column into ``position`` and ``genre``."""
    exploded = rows.select("*", F.posexplode_outer(split_genres(genres_col)).alias("pos0", "genre"))
    return exploded.withColumn("position", F.coalesce(F.col("pos0") + 1, F.lit(1)).cast("int")).drop("pos0")


def genre_flags(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per rating, 0/1 flags for the headline genres by substring match."""
    rows = with_film_features(ratings.select(*RATING_COLUMNS), movies)
    return rows.select(
        *RATING_COLUMNS,
        *[genre_flag("genres", g).alias(name) for name, g in HEADLINE_GENRES.items()],
    )
