"""Nearest-key join: snap each probe key to the closest reference key.

Used to look up age effects for ages never seen in training. Both sides are first
reduced to their distinct non-null keys, so the ordered scan below runs over a key
domain, never over the fact table, and that scan is range-partitioned, so a large
domain (e.g. timestamps for an as-of lookup) spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.operators.joins import broadcast_if_small
from ratingflow.workspace import run_dir, write_table


def nearest_key_map(probe: DataFrame, reference: DataFrame, key: str, out: str | None = None,
                    partitions: int | None = None) -> DataFrame:
    """One row per distinct non-null probe key: ``key`` and ``out`` (the nearest reference key).

    Distance is the absolute difference; a tie between a smaller and a larger
    reference key picks the smaller. A key present in the reference snaps to itself.
    Null probe keys are not snapped and not listed.

    The distinct keys of both sides are range-partitioned; each key finds its previous
    and next reference key inside its partition, and the last/first reference key of
    the neighbouring partitions (one row per partition) fills in across borders, so no
    task ever sees more than one key range.
    """
    out = out or f"snapped_{key}"
    spark = probe.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ref = reference.select(key).where(F.col(key).isNotNull()).distinct().withColumn("is_ref", F.lit(True))
    prb = probe.select(key).where(F.col(key).isNotNull()).distinct().withColumn("is_ref", F.lit(False))
    keys = ref.unionByName(prb).groupBy(key).agg(
        F.max("is_ref").alias("is_ref"),
        F.max((~F.col("is_ref")).cast("int")).alias("is_probe"),
    )
    # Written, since range borders are sampled anew each time a plan runs.
    ranged = write_table(keys.repartitionByRange(n, key).withColumn("_part", F.spark_partition_id()),
                         run_dir(spark, "nearest_keys"))
    ref_key = F.when(F.col("is_ref"), F.col(key))

    bounds = ranged.groupBy("_part").agg(F.max(ref_key).alias("_last_ref"), F.min(ref_key).alias("_first_ref"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    later = Window.orderBy("_part").rowsBetween(1, Window.unboundedFollowing)
    carry = bounds.select(
        "_part",
        F.last("_last_ref", ignorenulls=True).over(earlier).alias("_carry_prev"),
        F.first("_first_ref", ignorenulls=True).over(later).alias("_carry_next"),
    )

    before = Window.partitionBy("_part").orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy("_part").orderBy(key).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    scanned = (
        ranged.where(F.col("is_ref") | (F.col("is_probe") == 1))
        .withColumns({
            "prev_ref": F.last(ref_key, ignorenulls=True).over(before),
            "next_ref": F.first(ref_key, ignorenulls=True).over(after),
        })
        .join(F.broadcast(carry), "_part")
    )
    k = F.col(key)
    lo = F.coalesce(F.col("prev_ref"), F.col("_carry_prev"))
    hi = F.coalesce(F.col("next_ref"), F.col("_carry_next"))
    snapped = (
        F.when(lo.isNull(), hi)
        .when(hi.isNull(), lo)
        .when((k - lo) <= (hi - k), lo)
        .otherwise(hi)
    )
    return scanned.where(F.col("is_probe") == 1).select(key, snapped.alias(out))


def snap(df: DataFrame, reference: DataFrame, key: str, out: str | None = None) -> DataFrame:
    """Add ``out`` to every row of ``df``: its key snapped to the nearest reference key."""
    out = out or f"snapped_{key}"
    mapping = broadcast_if_small(nearest_key_map(df, reference, key, out).withColumnRenamed(key, "_probe_key"))
    return df.join(mapping, df[key] == mapping["_probe_key"], "left").drop("_probe_key")
