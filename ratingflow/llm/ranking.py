"""Gapless numbers within groups of any size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.llm.repeats import unused_name

ROWS_PER_BUCKET = 100_000


def buckets_for(rows: int) -> int:
    """How many buckets hold ``rows`` short rows."""
    return math.ceil(rows / ROWS_PER_BUCKET) or 1


def number_rows(df: DataFrame, group: str, *identity: Column | str, out: str, buckets: Column | int) -> DataFrame:
    """Add ``out``: 0, 1, ... without gaps within each value of ``group``.

    A group's rows are dealt to ``buckets`` by a hash of ``identity``; each bucket is numbered
    alone and begins where the buckets before it end. So a group that holds most of the
    table is still numbered by many tasks. ``df`` is read twice and has to give the same
    rows both times.
    """
    bucket, before, size = (unused_name(df, c) for c in ("bucket", "before", "size"))
    dealt = df.withColumn(bucket, F.pmod(F.xxhash64(*identity), F.lit(buckets)).cast("int"))
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(group, bucket).agg(F.count(F.lit(1)).alias(size))
    begins = sizes.select(group, bucket, F.coalesce(F.sum(size).over(earlier), F.lit(0)).alias(before))
    place = F.row_number().over(Window.partitionBy(group, bucket).orderBy(*identity))
    return (
        dealt.withColumn(out, place).join(begins, [group, bucket])
        .withColumn(out, (F.col(out) - 1 + F.col(before)).cast("long")).select(*df.columns, out)
    )
