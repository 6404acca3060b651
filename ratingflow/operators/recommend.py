"""The best films an account hasn't rated yet, without scoring every pair.

Within one account the order of films doesn't depend on the account, so all films have one
order. An account's list is what its ratings leave free at the top of that order. Nearly every
account finds enough free places among the first hundred films; only the others look further, at
ten times as many films each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from ratingflow.workspace import run_dir, write_table

FIRST_PLACES, WIDER = 100, 10


def free_places(taken: DataFrame, accounts: DataFrame, places: int) -> DataFrame:
    """Runs of places from 1 to ``places`` that an account has not taken.

    ``taken`` holds distinct (user_id, place). One row per run: user_id, begin and end (places),
    and before (free places in front of the run). Every account has a last row, perhaps an empty run.
    """
    stops = taken.unionByName(accounts.select("user_id", F.lit(places + 1).cast("long").alias("place")))
    order = Window.partitionBy("user_id").orderBy("place")
    previous = F.coalesce(F.lag("place").over(order), F.lit(0))
    # All but the free ones of the places up to the previous stop are stops themselves.
    before = previous - (F.row_number().over(order) - 1)
    return stops.select("user_id", (previous + 1).alias("begin"), (F.col("place") - 1).alias("end"), before.alias("before"))


def top_unrated(history: DataFrame, films: DataFrame, k: int, first_places: int = FIRST_PLACES) -> DataFrame:
    """Each account's ``k`` first films among those it has no row for: runs of places.

    ``films`` (item_id, place) numbers the films from 1 in the common order, best first. Returns
    user_id, begin, end and before as ``free_places`` does, cut to ``k`` places per account.
    """
    spark = history.sparkSession
    base = run_dir(spark, "unrated")
    n_films = films.count()
    accounts = write_table(history.select("user_id").distinct(), f"{base}/accounts")
    places, found = min(first_places, n_films), None
    while True:
        head = films.where(F.col("place") <= places)
        rated = history.select("user_id", "item_id")
        if found is not None:
            rated = rated.join(broadcast_if_small(accounts), "user_id", "left_semi")
        taken = rated.join(F.broadcast(head) if places <= MAX_BROADCAST_ROWS else head, "item_id").select("user_id", "place").distinct()
        runs = write_table(free_places(taken, accounts, places), f"{base}/{places}")
        runs = runs.where((F.col("before") < k) & (F.col("end") >= F.col("begin")))
        runs = runs.withColumn("end", F.least("end", F.col("begin") + k - 1 - F.col("before")))
        if places == n_films:
            return runs if found is None else found.union(runs)
        free = runs.groupBy("user_id").agg(F.sum(F.col("end") - F.col("begin") + 1).alias("free"))
        served = free.where(F.col("free") == k).select("user_id")
        done = runs.join(served, "user_id", "left_semi")
        found = done if found is None else found.union(done)
        accounts = write_table(accounts.join(served, "user_id", "left_anti"), f"{base}/short_of_{places}")
        if accounts.isEmpty():
            return found
        places = min(places * WIDER, n_films)
