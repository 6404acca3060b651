"""``::``-delimited text files: rating histories and catalog drops as delivered.

Each line becomes a row with the number of its file, in the order of the files' paths, its place
in the file, and ``line_no``, which counts on over all files. That is all a catalog drop needs to
let later lines win. The lines then go through the same validation as the feed tables
(``sources.feed``), so a text file and a table of lines parse alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingflow.operators.joins import broadcast_if_small
from ratingflow.sources import feed
from ratingflow.workspace import run_dir, write_table


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines of the text files at ``path``: line_no, file_no, position (all from 1) and line.

    Only a line feed ends a line. Large files are read by several tasks: each counts its own
    lines, and the blocks' sizes, one row per block, give where each begins. A file without lines
    has no number.
    """
    text = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"),
    )
    text = write_table(text, run_dir(spark, "text_lines"))
    blocks = text.groupBy("file", "block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    order = Window.orderBy("file", "block")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "file", "block", "first", F.dense_rank().over(Window.orderBy("file")).alias("file_no"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.sum("n").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before_in_file"),
    )
    place = F.col("id") - F.col("first") + 1
    return text.join(broadcast_if_small(blocks), ["file", "block"]).select(
        (F.col("before") + place).alias("line_no"), "file_no", (F.col("before_in_file") + place).alias("position"), "line"
    )


def read_ratings_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed ratings ``(user_id, item_id, rating, ts)`` and the rejected lines of a file.

    Unlike the feed, a history file keeps repeated lines: every valid line is a row.
    """
    lines = read_lines(spark, path).select(
        F.col("line_no").alias("line_id"), F.lit(path).alias("batch"),
        F.lit(None).cast("timestamp").alias("arrived_at"), "line")
    parsed = feed.parse_rating_lines(lines)
    typed = parsed.where(F.col("valid")).select("user_id", "item_id", "rating", "ts")
    rejected = parsed.where(~F.col("valid")).select(F.col("line_id").alias("line_no"), "line")
    return typed, rejected


def read_items_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Catalog rows ``(line_no, item_id, title, genres)`` and the rejected lines of a file."""
    lines = read_lines(spark, path)
    return feed.typed_movies(lines), feed.rejected_movies(lines)


def write_ratings_text(ratings: DataFrame, path: str) -> None:
    """Write ratings as ``user::item::rating::timestamp`` lines (whole stars as ``4``)."""
    rating = F.when(F.col("rating") == F.floor("rating"), F.col("rating").cast("long").cast("string")) \
        .otherwise(F.col("rating").cast("string"))
    ratings.select(F.concat_ws("::", F.col("user_id").cast("string"), F.col("item_id").cast("string"),
                               rating, F.col("ts").cast("string")).alias("value")).write.text(path)
