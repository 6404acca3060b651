"""Watching a model in use: arriving ratings scored by a model that the feed never changes.

The model is fitted and written by a job's first run; later runs, also those after a stop, read it.
The stream's state keeps the earliest line of each rating, so a replay that arrives later, or an
earlier line that arrives after its replay, moves the rating to the right day. Errors are rolled
up when they are read and don't depend on arrival order or batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.time import utc_day, utc_year
from ratingflow.operators.effects import AdditiveModel, fit_additive, read_additive, write_settings
from ratingflow.operators.joins import broadcast_if_small
from ratingflow.operators.nearest import snap
from ratingflow.streaming.batches import read_batches, write_batch
from ratingflow.streaming.feed import _run, first_arrivals
from ratingflow.workspace import list_files

SCORED_SCHEMA = ("user_id bigint, item_id bigint, rating double, ts bigint, first struct<line_id: bigint, arrived_at: timestamp>, "
                 "prediction double, user_support bigint, item_support bigint")


def model_before_feed(train: DataFrame, effects: list[tuple[str, str]], lam: float, out_dir: str) -> AdditiveModel:
    """The model in ``out_dir``, fitted on ``train`` unless an earlier run has left a complete one."""
    spark = train.sparkSession
    complete = sorted(path for path, _, _ in list_files(spark, f"{out_dir}/model/*/settings/_SUCCESS"))
    if complete:
        folder = complete[0].removesuffix("/settings/_SUCCESS")
    else:
        folder = f"{out_dir}/model/{uuid.uuid4().hex}"
        write_settings(fit_additive(train, effects, lam, folder), folder)
    return read_additive(spark, folder, effects)


def score_feed_stream(spark: SparkSession, model: AdditiveModel, films: DataFrame, source: str, out_dir: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Score the feed as it arrives. ``films`` gives the release_year of each item_id."""
    films = broadcast_if_small(films.select("item_id", "release_year"))
    ages = model.effect_table("age").select("age")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        age = (utc_year("ts") - F.col("release_year")).cast("int")
        aged = snap(batch.join(films, "item_id", "left").withColumn("age", age), ages, "age")
        scored = model.predict(aged, {"age": "snapped_age"}, support={"user": "user_support", "item": "item_support"})
        columns = [*batch.columns, "prediction", "user_support", "item_support"]
        write_batch(scored.select(*columns), f"{out_dir}/scored", batch_id)
        batch.unpersist()

    first = first_arrivals(spark, source, max_files_per_trigger)
    return _run(first.writeStream.outputMode("update").foreachBatch(per_batch), f"{out_dir}/_checkpoint", available_now)


def daily_error(spark: SparkSession, out_dir: str) -> DataFrame:
    """Ratings, new users' and new films' ratings, mean error and RMSE per UTC day of arrival."""
    updates = read_batches(spark, f"{out_dir}/scored", SCORED_SCHEMA)
    scored = F.min(F.struct("first", "prediction", "user_support", "item_support"))
    rows = updates.groupBy("user_id", "item_id", "rating", "ts").agg(scored.alias("s")).select("rating", "s.*")
    error = F.col("prediction") - F.col("rating")
    return rows.groupBy(utc_day(F.unix_seconds("first.arrived_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("user_support") == 0).alias("n_new_user"),
        F.count_if(F.col("item_support") == 0).alias("n_new_item"),
        F.avg(error).alias("bias"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )
