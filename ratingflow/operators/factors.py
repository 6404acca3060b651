"""Matrix factorisation of what an additive model leaves unexplained.

Alternating least squares finds a vector for every user and every film whose inner products come
near the residuals. Repeated ratings of a film by one account are averaged first, so even an
account with a large share of all rows brings at most one value per film.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.ranking import global_row_number
from ratingflow.workspace import write_table

# The largest id that the factorisation takes.
MAX_ID = (1 << 31) - 1


def _numbered(values: DataFrame, column: str, path: str) -> DataFrame:
    """Each distinct value of ``column`` with a number that the factorisation takes."""
    numbers = write_table(global_row_number(values.select(column).distinct(), [F.col(column)], "number"), path)
    if (numbers.agg(F.max("number")).first()[0] or 0) > MAX_ID:
        raise ValueError(f"more than {MAX_ID} different values of {column}")
    return numbers.select(column, F.col("number").cast("int").alias(f"{column}_number"))


def fit_factors(rows: DataFrame, value: str, out_dir: str, rank: int, penalty: float, rounds: int = 10, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """One vector per user and one per film of ``rows`` (user_id, item_id, ``value``), both written.

    Returns (user_id, user_factors) and (item_id, item_factors).
    """
    pairs = write_table(rows.groupBy("user_id", "item_id").agg(F.avg(value).alias("value")), f"{out_dir}/pairs")
    users, films = (_numbered(pairs, c, f"{out_dir}/{c}_numbers") for c in ("user_id", "item_id"))
    numbered = pairs.join(users, "user_id").join(films, "item_id")
    model = ALS(
        userCol="user_id_number", itemCol="item_id_number", ratingCol="value", rank=rank, regParam=penalty, maxIter=rounds, seed=seed
    ).fit(numbered)
    tables = []
    for numbers, found, name in ((users, model.userFactors, "user"), (films, model.itemFactors, "item")):
        factors = numbers.join(found, numbers[f"{name}_id_number"] == found["id"], "left")
        none = F.array_repeat(F.lit(0.0), rank)
        vectors = factors.select(f"{name}_id", F.coalesce(F.col("features").cast("array<double>"), none).alias(f"{name}_factors"))
        tables.append(write_table(vectors, f"{out_dir}/{name}_factors"))
    return tables[0], tables[1]


def inner_product(a: str, b: str) -> Column:
    """The inner product of two vectors; 0 where one is missing."""
    products = F.zip_with(a, b, lambda x, y: x * y)
    return F.coalesce(F.aggregate(products, F.lit(0.0), lambda total, x: total + x), F.lit(0.0))
