"""Histogram tables: the data behind distribution charts.

Bins are right-closed and centred on the bin's value: with width ``w`` a value falls
in ``ceil(x / w - 0.5)`` (fixed width) or ``ceil((x - min) / w - 0.5)`` (fixed bin
count, ``w = (max - min) / (bins - 1)``). Only counts per bin are shuffled; empty
interior bins are filled from a ``range`` of bin numbers, never from the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fill(counts: DataFrame, first: int, last: int) -> DataFrame:
    spark = counts.sparkSession
    bins = spark.range(first, last + 1).withColumnRenamed("id", "bin")
    return bins.join(counts, "bin", "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)))


def fixed_width_histogram(values: DataFrame, col: str, width: float) -> DataFrame:
    """Bins of width ``width`` centred on multiples of it, lowest to highest non-empty bin."""
    x = F.col(col)
    vals = values.where(x.isNotNull())
    counts = vals.groupBy(F.ceil(x / F.lit(width) - F.lit(0.5)).cast("long").alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    stats = counts.agg(F.min("bin").alias("lo"), F.max("bin").alias("hi"), F.sum("n").alias("total")).first()
    if stats["total"] is None:
        return values.sparkSession.createDataFrame([], _schema())
    filled = _fill(counts, int(stats["lo"]), int(stats["hi"]))
    total = int(stats["total"])
    return filled.select(
        "bin",
        (F.col("bin") * F.lit(width)).cast("double").alias("centre"),
        ((F.col("bin") - F.lit(0.5)) * F.lit(width)).cast("double").alias("lo"),
        ((F.col("bin") + F.lit(0.5)) * F.lit(width)).cast("double").alias("hi"),
        F.col("n").cast("long").alias("n"),
        (F.col("n") / F.lit(total * width)).cast("double").alias("density"),
    )


def fixed_count_histogram(values: DataFrame, col: str, bins: int = 30, tolerance: float = 0.0) -> DataFrame:
    """``bins`` bins centred at ``min + k * w``, ``w = (max - min) / (bins - 1)``.

    All values equal give one row with null density; no values give no rows. A value within
    ``tolerance`` above a bin's edge counts as lying on it.
    """
    x = F.col(col).cast("double")
    vals = values.where(F.col(col).isNotNull()).select(x.alias("x"))
    stats = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("total")).first()
    spark = values.sparkSession
    total = int(stats["total"] or 0)
    if total == 0:
        return spark.createDataFrame([], _schema())
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if hi - lo <= tolerance:
        return spark.createDataFrame([(0, lo, lo, lo, total, None)], _schema())
    w = (hi - lo) / (bins - 1)
    place = F.ceil((F.col("x") - F.lit(lo + tolerance)) / F.lit(w) - F.lit(0.5)).cast("long")
    counts = vals.groupBy(place.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    centre = F.lit(lo) + F.col("bin") * F.lit(w)
    return _fill(counts, 0, bins - 1).select(
        "bin",
        centre.alias("centre"),
        (centre - F.lit(w / 2)).alias("lo"),
        (centre + F.lit(w / 2)).alias("hi"),
        F.col("n").cast("long").alias("n"),
        (F.col("n") / F.lit(total * w)).alias("density"),
    )


def normal_density(x, mean: float | None, sd: float | None):
    """Normal density column at ``x``; null when the standard deviation is null or 0."""
    if mean is None or sd is None or sd == 0:
        return F.lit(None).cast("double")
    return F.exp(-F.pow(x - F.lit(mean), 2) / F.lit(2 * sd * sd)) / F.lit(sd * math.sqrt(2 * math.pi))


def _schema() -> str:
    return "bin bigint, centre double, lo double, hi double, n bigint, density double"
