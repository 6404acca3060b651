"""The latest of several ratings that an account gave a film.

All ratings of a pair meet in one task, so they are shuffled once. Only a pair with a large part
of all rows, which must consist of copies, loses these before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["user_id", "item_id"]
# A pair with more than this part of the rows is a frequent one.
FREQUENT = 0.01


def frequent_pairs(ratings: DataFrame) -> list[int]:
    """Hashes of the pairs that have more than ``FREQUENT`` of the rows."""
    pairs = ratings.select(F.xxhash64(*PAIR).alias("pair"))
    # A superset: no frequent value is missing, but others may be in it.
    (perhaps,) = pairs.freqItems(["pair"], FREQUENT).first()
    row = pairs.agg(F.count(F.lit(1)), *(F.count_if(F.col("pair") == p) for p in perhaps)).first()
    return [p for p, n in zip(perhaps, row[1:]) if n > FREQUENT * row[0] and n > 1]


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per account and film: its latest rating, the highest of that instant, and how many there are.

    ``ratings`` has user_id, item_id, rating and ts; copies count once. Adds first_ts and n_ratings.
    """
    rows, frequent = ratings, frequent_pairs(ratings)
    if frequent:
        often = F.xxhash64(*PAIR).isin(frequent)
        rows = ratings.where(~often).unionByName(ratings.where(often).distinct())
    latest = rows.repartition(*PAIR).distinct().groupBy(*PAIR).agg(
        F.max(F.struct("ts", "rating")).alias("last"), F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("n_ratings")
    )
    return latest.select(*PAIR, "last.rating", "last.ts", "first_ts", "n_ratings")
