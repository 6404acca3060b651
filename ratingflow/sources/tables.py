"""Typed tables of a rating service, loaded from parquet with schema checks.

Tables live in one folder as ``<name>.parquet``: ``ratings`` (the rating history),
``movies`` (the film catalog), ``movie_lines`` (a raw catalog drop) and
``rating_lines`` (the raw incoming rating feed). Schemas are checked from file
metadata before any row is read; a mismatch fails with the column's name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_COLUMNS = {
    "user_id": T.LongType(),
    "item_id": T.LongType(),
    "rating": T.DoubleType(),
    "ts": T.LongType(),
}
MOVIES_COLUMNS = {"item_id": T.LongType(), "title": T.StringType(), "genres": T.StringType()}
MOVIE_LINES_COLUMNS = {"line_no": T.LongType(), "line": T.StringType()}
RATING_LINES_COLUMNS = {
    "line_id": T.LongType(),
    "batch": T.StringType(),
    "arrived_at": T.TimestampType(),
    "line": T.StringType(),
}

TABLE_COLUMNS = {
    "ratings": RATINGS_COLUMNS,
    "movies": MOVIES_COLUMNS,
    "movie_lines": MOVIE_LINES_COLUMNS,
    "rating_lines": RATING_LINES_COLUMNS,
    "history_lines": MOVIE_LINES_COLUMNS,
    "catalog_lines": MOVIE_LINES_COLUMNS,
}


class SchemaMismatch(ValueError):
    """Raised when an input table lacks a column or has it with the wrong type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_columns(df: DataFrame, required: dict[str, T.DataType], table: str) -> DataFrame:
    """Fail unless ``df`` has every required column with its exact type.

    Names must match exactly; extra columns are ignored and dropped from the result.
    Timestamp columns accept both zoned and zone-less timestamps.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name, dtype in required.items():
        if name not in fields:
            raise SchemaMismatch(f"table {table}: missing column {name!r} ({dtype.simpleString()})")
        got = fields[name]
        ok = got == dtype or (
            isinstance(dtype, T.TimestampType) and isinstance(got, (T.TimestampType, T.TimestampNTZType))
        )
        if not ok:
            raise SchemaMismatch(
                f"table {table}: column {name!r} has type {got.simpleString()}, "
                f"expected {dtype.simpleString()}"
            )
    return df.select(*required.keys())


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the service's tables and check its schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return check_columns(df, TABLE_COLUMNS[name], name)


def read_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating history."""
    return check_columns(spark.read.parquet(table_path(tables_dir, "ratings")), RATINGS_COLUMNS, "ratings")


def read_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movies")


def read_movie_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_lines")


def read_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rating_lines")
