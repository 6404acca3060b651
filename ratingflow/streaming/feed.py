"""Structured Streaming jobs over the raw rating feed.

The feed table is read as a file stream. Three jobs share one validation step
(``sources.feed.parse_rating_lines``):

- ``ingest_feed_stream``: writes invalid lines to a quarantine and valid lines to
  a store as each micro-batch arrives. Replays are resolved when the store is read
  (the line with the smallest ``line_id`` per four values wins), so the result does
  not depend on arrival order or batch boundaries.
- ``item_stats_stream``: drops replays with streaming state, then keeps a running
  count and rating sum per film (update mode). Which copy of a replay is kept does
  not matter for these statistics.
- ``lateness_stream``: keeps, per four values, the earliest line (smallest
  ``line_id``) with streaming state; the weekly on-time/late/future counts are
  rolled up from that state's latest values.

Progress lives in the checkpoint folder: a restarted job resumes after the last
committed micro-batch, and a re-run batch is written as a new attempt that readers
ignore (see ``streaming.batches``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.time import nearest_sunday_week
from ratingflow.sources.feed import (
    REJECTED_FEED_COLUMNS,
    drop_replays,
    event_lateness,
    parse_rating_lines,
)
from ratingflow.streaming.batches import read_batches, write_batch

FEED_SCHEMA = "line_id bigint, batch string, arrived_at timestamp, line string"
VALID_SCHEMA = "line_id bigint, arrived_at timestamp, user_id bigint, item_id bigint, rating double, ts bigint"
REJECTED_SCHEMA = "line_id bigint, batch string, arrived_at timestamp, line string"
STATS_SCHEMA = "item_id bigint, n bigint, rating_sum double"
FIRST_SCHEMA = ("user_id bigint, item_id bigint, rating double, ts bigint, "
                "first struct<line_id: bigint, arrived_at: timestamp>")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of parquet files: a folder of files, or one file.

    A single-file table is streamed from its folder with a file-name filter, since
    a file stream watches folders.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = source.rstrip("/")
    if _is_dir(spark, source):
        return reader.parquet(source)
    folder, name = source.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# ------------------------------------------------------------------- ingest

def ingest_feed_stream(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Validate the feed as it arrives: quarantine bad lines, store valid ones."""
    parsed = parse_rating_lines(read_feed_stream(spark, source, max_files_per_trigger))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.where(~F.col("valid")).select(*REJECTED_FEED_COLUMNS), f"{out_dir}/rejected", batch_id)
        valid = batch.where(F.col("valid"))
        write_batch(drop_replays(valid), f"{out_dir}/valid", batch_id)
        batch.unpersist()

    return _run(parsed.writeStream.foreachBatch(per_batch), f"{out_dir}/_checkpoint", available_now)


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The valid feed rows stored so far, replays resolved to the smallest line_id."""
    stored = read_batches(spark, f"{out_dir}/valid", VALID_SCHEMA).drop("batch_id")
    return drop_replays(stored)


def quarantined_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The invalid feed lines quarantined so far."""
    return read_batches(spark, f"{out_dir}/rejected", REJECTED_SCHEMA).drop("batch_id")


# --------------------------------------------------------------- film stats

def item_stats_stream(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Running count and rating sum per film over the de-replayed feed (update mode)."""
    parsed = parse_rating_lines(read_feed_stream(spark, source, max_files_per_trigger))
    rows = parsed.where(F.col("valid")).select("user_id", "item_id", "rating", "ts")
    stats = (
        rows.dropDuplicates(["user_id", "item_id", "rating", "ts"])
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"))
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/stats", batch_id)

    return _run(stats.writeStream.outputMode("update").foreachBatch(per_batch), f"{out_dir}/_checkpoint",
                available_now)


def item_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest count and mean rating per film from the stream's updates."""
    updates = read_batches(spark, f"{out_dir}/stats", STATS_SCHEMA)
    latest = updates.groupBy("item_id").agg(F.max(F.struct("batch_id", "n", "rating_sum")).alias("s"))
    return latest.select(
        "item_id",
        F.col("s.n").alias("n"),
        (F.col("s.rating_sum") / F.col("s.n")).alias("mean_rating"),
    )


# ----------------------------------------------------------------- lateness

def first_arrivals(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The earliest line of each valid rating (its four values), kept as streaming state."""
    parsed = parse_rating_lines(read_feed_stream(spark, source, max_files_per_trigger))
    return (
        parsed.where(F.col("valid"))
        .groupBy("user_id", "item_id", "rating", "ts")
        .agg(F.min(F.struct("line_id", "arrived_at")).alias("first"))
    )


def lateness_stream(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None,
                    available_now: bool = True):
    """Earliest line per four values, kept as streaming state (update mode)."""
    first = first_arrivals(spark, source, max_files_per_trigger)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/first", batch_id)

    return _run(first.writeStream.outputMode("update").foreachBatch(per_batch), f"{out_dir}/_checkpoint",
                available_now)


def weekly_lateness(spark: SparkSession, out_dir: str, late_after_seconds: int = 2 * 86400) -> DataFrame:
    """Rows, late and future-dated rows per event week, from the stream's state."""
    updates = read_batches(spark, f"{out_dir}/first", FIRST_SCHEMA)
    rows = updates.groupBy("user_id", "item_id", "rating", "ts").agg(F.min("first").alias("first"))
    rows = rows.select("ts", F.col("first.arrived_at").alias("arrived_at"))
    late, future = event_lateness("arrived_at", "ts", late_after_seconds)
    return rows.groupBy(nearest_sunday_week("ts").alias("week")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(late).alias("n_late"), F.count_if(future).alias("n_future")
    )
