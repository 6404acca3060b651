"""Numbers that stand for long texts while rows are shuffled and written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.joins import broadcast_if_small
from ratingflow.workspace import run_dir, write_table


def number_values(rows: DataFrame, column: str) -> DataFrame:
    """Every non-null ``value`` of ``column`` with a ``number`` of its own."""
    values = rows.select(F.col(column).alias("value")).where("value IS NOT NULL").distinct()
    # Written, since the numbers differ each time the plan runs.
    return write_table(values.withColumn("number", F.monotonically_increasing_id()), run_dir(rows.sparkSession, f"numbers_{column}"))


def _replace(rows: DataFrame, column: str, table: DataFrame) -> DataFrame:
    found = broadcast_if_small(table.toDF("_old", "_new"))
    joined = rows.join(found, rows[column] == found["_old"], "left")
    return joined.select(*(F.col("_new").alias(c) if c == column else F.col(c) for c in rows.columns))


def to_numbers(rows: DataFrame, column: str, numbers: DataFrame) -> DataFrame:
    """``rows`` with the numbers of ``column`` in its place; null stays null."""
    return _replace(rows, column, numbers.select("value", "number"))


def to_values(rows: DataFrame, column: str, numbers: DataFrame) -> DataFrame:
    """The reverse of ``to_numbers``."""
    return _replace(rows, column, numbers.select("number", "value"))
