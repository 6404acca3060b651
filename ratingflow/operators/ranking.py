"""Distributed ranking without a single-partition window.

``Window.orderBy(...)`` without ``partitionBy`` moves every row into one task. Here
the rows are range-partitioned on the order, sorted within each partition and
numbered locally; the row count of each partition (one small row per partition)
gives the offset added to the local numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.workspace import run_dir, write_table


def global_row_number(df: DataFrame, order: list[Column], out: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, ... in the order ``order`` (which should be total)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumns({"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()})
    )
    # Range borders are sampled anew each time a plan runs: both uses below need the same ones.
    ordered = write_table(ordered, run_dir(spark, "ranked"))
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    local = F.col("_id") - F.shiftleft(F.col("_part").cast("long"), 33) + 1
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_offset") + local).cast("long"))
        .drop("_part", "_id", "_offset")
    )
