"""Exactly-once micro-batch output without deleting anything.

Each micro-batch writes its rows to ``<table>/batch_id=<id>/attempt=<uuid>``. A batch
that is re-run after a failure (Spark replays it with the same data) writes a new
attempt next to the old one. A write that was cut short may leave some of its files but no
success marker. The reader keeps, per batch, one attempt that has the marker, so each batch
counts exactly once and nothing ever needs to be overwritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ratingflow.workspace import list_files


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows as a new attempt of that batch."""
    df.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(f"{table}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex}")


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows of the table, one committed attempt per batch; ``batch_id`` kept."""
    full = f"{schema}, batch_id bigint"
    finished: dict[str, str] = {}
    for marker, _, _ in list_files(spark, f"{table}/batch_id=*/attempt=*/_SUCCESS"):
        attempt = marker.rpartition("/")[0]
        batch = attempt.rpartition("/")[0]
        finished[batch] = min(attempt, finished.get(batch, attempt))
    if not finished:
        return spark.createDataFrame([], full)
    rows = spark.read.schema(full).option("basePath", table).parquet(*finished.values())
    return rows.drop("attempt")
