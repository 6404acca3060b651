"""Joins whose small side is broadcast after a check of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.workspace import memoized

# Largest dimension (rows) shipped to every executor; larger ones are shuffled.
MAX_BROADCAST_ROWS = 2_000_000


def row_count(df: DataFrame) -> int:
    """Row count, cached per logical plan for the Spark application."""
    return memoized(df.sparkSession, ("count", df.semanticHash()), df.count)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the row count; otherwise let Spark shuffle."""
    return F.broadcast(df) if row_count(df) <= max_rows else df
