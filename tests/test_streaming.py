"""Streaming jobs: results equal the batch ingest whatever the arrival order, and a
restarted job neither loses nor repeats a row.

The feed files are written from the test tables into a fresh folder, split into
several files so the stream sees several micro-batches.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratingflow.sources import feed
from ratingflow.operators.features import feature_rows, film_dimension
from ratingflow.sources.tables import read_movies, read_rating_lines, read_ratings
from ratingflow.streaming import feed as feed_stream
from ratingflow.streaming import history as history_stream
from ratingflow.streaming import scoring
from ratingflow.streaming.batches import read_batches, write_batch


def _write_parts(lines, folder, parts, reverse=False):
    """Write the feed as ``parts`` files, optionally newest lines first."""
    bucket = F.pmod(F.col("line_id"), F.lit(parts))
    paths = []
    for k in range(parts):
        path = f"{folder}/part{k:02d}"
        lines.where(bucket == k).write.parquet(path)
        paths.append(path)
    return paths[::-1] if reverse else paths


def _stage(spark, files, target):
    """Move written parts into the watched folder one at a time (as arrivals)."""
    for src in files:
        df = spark.read.parquet(src)
        df.write.mode("append").parquet(target)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("reverse", [False, True])
def test_ingest_stream_restart_equals_batch(spark, small_tables, scratch, reverse):
    lines = read_rating_lines(spark, small_tables)
    files = _write_parts(lines, f"{scratch}/parts", 4, reverse)
    watched, out = f"{scratch}/feed", f"{scratch}/out"
    _stage(spark, files[:2], watched)
    feed_stream.ingest_feed_stream(spark, watched, out, max_files_per_trigger=1)
    _stage(spark, files[2:], watched)
    feed_stream.ingest_feed_stream(spark, watched, out, max_files_per_trigger=1)  # restart
    feed_stream.ingest_feed_stream(spark, watched, out)  # nothing new: nothing added
    assert _rows(feed_stream.ingested_rows(spark, out)) == _rows(feed.typed_ratings(lines))
    assert _rows(feed_stream.quarantined_rows(spark, out)) == _rows(feed.rejected_ratings(lines))


def test_item_stats_and_lateness_streams(spark, small_tables, scratch):
    lines = read_rating_lines(spark, small_tables)
    files = _write_parts(lines, f"{scratch}/parts", 3, reverse=True)
    watched = f"{scratch}/feed"
    _stage(spark, files[:1], watched)
    feed_stream.item_stats_stream(spark, watched, f"{scratch}/stats", max_files_per_trigger=1)
    feed_stream.lateness_stream(spark, watched, f"{scratch}/late", max_files_per_trigger=1)
    _stage(spark, files[1:], watched)
    feed_stream.item_stats_stream(spark, watched, f"{scratch}/stats", max_files_per_trigger=1)
    feed_stream.lateness_stream(spark, watched, f"{scratch}/late", max_files_per_trigger=1)

    typed = feed.typed_ratings(lines)
    expected = typed.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
    got = {r["item_id"]: (r["n"], round(r["mean_rating"], 9)) for r in feed_stream.item_stats(spark, f"{scratch}/stats").collect()}
    assert got == {r["item_id"]: (r["n"], round(r["mean_rating"], 9)) for r in expected.collect()}

    late, future = feed.event_lateness()
    weekly = typed.groupBy(feed_stream.nearest_sunday_week("ts").alias("week")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(late).alias("n_late"), F.count_if(future).alias("n_future"))
    assert _rows(feed_stream.weekly_lateness(spark, f"{scratch}/late")) == _rows(weekly)


def test_append_stream_is_exactly_once(spark, small_tables, scratch):
    lines = read_rating_lines(spark, small_tables)
    history = read_ratings(spark, small_tables)
    files = _write_parts(lines, f"{scratch}/parts", 3)
    watched, out = f"{scratch}/feed", f"{scratch}/out"
    _stage(spark, files[:1], watched)
    history_stream.append_feed_stream(spark, history, watched, out, max_files_per_trigger=1)
    _stage(spark, files[1:], watched)
    history_stream.append_feed_stream(spark, history, watched, out, max_files_per_trigger=1)
    merged = history_stream.merged_history(spark, history, out)
    expected = history.unionByName(history_stream.new_ratings(history, feed.typed_ratings(lines)))
    assert _rows(merged) == _rows(expected)


def test_rerun_batch_counts_once(spark, scratch):
    df = spark.createDataFrame([(1, 2.0)], "k bigint, v double")
    write_batch(df, f"{scratch}/t", 0)
    write_batch(df, f"{scratch}/t", 0)  # the same batch replayed after a failure
    write_batch(df, f"{scratch}/t", 1)
    assert read_batches(spark, f"{scratch}/t", "k bigint, v double").count() == 2


def test_model_error_follows_the_feed_across_restarts(spark, small_tables, scratch):
    lines = read_rating_lines(spark, small_tables)
    movies, effects = read_movies(spark, small_tables), [("item", "item_id"), ("user", "user_id"), ("age", "age")]
    train = feature_rows(read_ratings(spark, small_tables), movies)

    def errors(folders, watched, out):
        for folder, rows in folders:
            _stage(spark, [folder], watched)
            model = scoring.model_before_feed(rows, effects, 5.5, out)
            scoring.score_feed_stream(spark, model, film_dimension(movies), watched, out, max_files_per_trigger=1)
        return {r.day: r for r in scoring.daily_error(spark, out).collect()}

    # The latest lines arrive first, and after the first run the history no longer matters.
    files = _write_parts(lines, f"{scratch}/parts", 3, reverse=True)
    later = train.where("rating > 4")
    found = errors([(files[0], train), (files[1], later), (files[2], later)], f"{scratch}/feed", f"{scratch}/out")
    lines.write.parquet(f"{scratch}/whole")
    whole = errors([(f"{scratch}/whole", train)], f"{scratch}/once", f"{scratch}/out_once")
    assert found.keys() == whole.keys() and len(found) > 1
    for day, row in found.items():
        assert row[:4] == whole[day][:4]
        assert row[4:] == pytest.approx(whole[day][4:])
