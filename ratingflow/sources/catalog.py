"""Applying a catalog drop to the film catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_films(rows: DataFrame) -> DataFrame:
    """One row per ``item_id``: title and genres of its row with the largest ``line_no``."""
    latest = rows.groupBy("item_id").agg(F.max(F.struct("line_no", "title", "genres")).alias("last"))
    return latest.select("item_id", F.col("last.title").alias("title"), F.col("last.genres").alias("genres"))


def upsert_catalog(movies: DataFrame, drop_rows: DataFrame) -> DataFrame:
    """Merge parsed drop rows into the catalog: the latest line per id wins.

    For each id in the drop, the row with the largest ``line_no`` supplies title and
    genres as parsed; films absent from the drop keep their catalog row. One row per
    id; applying the same drop to the result changes nothing.
    """
    updates = latest_films(drop_rows)
    kept = movies.select("item_id", "title", "genres").join(updates.select("item_id"), "item_id", "left_anti")
    return kept.unionByName(updates)
