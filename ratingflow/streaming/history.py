"""Merging the validated rating feed into the rating history, exactly once.

The feed is consumed as a stream so that progress is recorded in a checkpoint: a
stopped job resumes after its last committed micro-batch. Each micro-batch
validates its lines, quarantines the invalid ones and appends the ratings whose
four values (user, item, rating, ts) occur neither in the base history nor in an
earlier micro-batch's appended rows. A batch that is re-run after a failure is
checked against earlier batches only and written as a new attempt of itself
(``streaming.batches``), so no rating is ever added twice or lost.

The history is kept by periods of 30 days of event time. A micro-batch is only compared with
the periods that its ratings fall in, so its cost follows the batch, not the history. The history
is written once and never again: the merged table is the base history plus the appended rows,
and a rerun over its own output appends nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators.joins import MAX_BROADCAST_ROWS, row_count
from ratingflow.sources.feed import REJECTED_FEED_COLUMNS, parse_rating_lines
from ratingflow.streaming.batches import read_batches, write_batch
from ratingflow.streaming.feed import _run, read_feed_stream
from ratingflow.workspace import list_files

RATING_KEY = ["user_id", "item_id", "rating", "ts"]
APPENDED_SCHEMA = "user_id bigint, item_id bigint, rating double, ts bigint"


PERIOD_SECONDS = 30 * 86400


def period(ts: str = "ts") -> Column:
    """The number of the 30 days in which an event falls."""
    return F.floor(F.col(ts) / PERIOD_SECONDS)


def history_by_period(history: DataFrame, out_dir: str) -> DataFrame:
    """The history in folders by ``period``, written by the first run and read by all later ones."""
    spark, table, schema = history.sparkSession, f"{out_dir}/history", f"{APPENDED_SCHEMA}, period bigint"
    if not list_files(spark, f"{table}/batch_id=*/attempt=*/_SUCCESS"):
        # Rebalancing splits large periods into files of a suitable size and keeps small ones whole.
        rows = history.select(*RATING_KEY).withColumn("period", period()).hint("rebalance", "period")
        write_batch(rows, table, 0, ["period"])
    return read_batches(spark, table, schema).drop("batch_id")


def same_periods(history: DataFrame, rows: DataFrame) -> DataFrame:
    """The part of ``history`` in the periods of ``rows``; no other folder is read."""
    periods = [r[0] for r in rows.select(period().alias("period")).distinct().collect()]
    return history.where(F.col("period").isin(periods))


def new_ratings(history: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Distinct feed ratings whose four values do not occur together in ``history``.

    A micro-batch's candidates are few next to the history: when their count is
    small they are broadcast, the history is only scanned (not shuffled) for rows
    matching them, and the anti-join then runs between two small sets.
    """
    candidates = feed_rows.select(*RATING_KEY).distinct()
    known = history.select(*RATING_KEY).where(F.col("rating").isNotNull())
    if row_count(candidates) <= MAX_BROADCAST_ROWS:
        known = known.join(F.broadcast(candidates), RATING_KEY, "left_semi")
    return candidates.join(known, RATING_KEY, "left_anti")


def append_feed_stream(spark: SparkSession, history: DataFrame, source: str, out_dir: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Stream the feed into ``out_dir/appended`` (and ``out_dir/rejected``)."""
    history = history_by_period(history, out_dir)
    parsed = parse_rating_lines(read_feed_stream(spark, source, max_files_per_trigger))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.where(~F.col("valid")).select(*REJECTED_FEED_COLUMNS), f"{out_dir}/rejected", batch_id)
        earlier = read_batches(spark, f"{out_dir}/appended", APPENDED_SCHEMA)
        earlier = earlier.where(F.col("batch_id") < batch_id).drop("batch_id")
        valid = batch.where(F.col("valid"))
        seen = same_periods(history, valid).select(*RATING_KEY).unionByName(earlier)
        write_batch(new_ratings(seen, valid), f"{out_dir}/appended", batch_id)
        batch.unpersist()

    return _run(parsed.writeStream.foreachBatch(per_batch), f"{out_dir}/_checkpoint", available_now)


def appended_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ratings appended so far."""
    return read_batches(spark, f"{out_dir}/appended", APPENDED_SCHEMA).drop("batch_id")


def merged_history(spark: SparkSession, history: DataFrame, out_dir: str) -> DataFrame:
    """The new history: every base row as given plus the appended ratings."""
    return history.select(*RATING_KEY).unionByName(appended_rows(spark, out_dir))
