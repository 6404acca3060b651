"""Connected components of a graph given as an edge table, however large a component is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.workspace import run_dir, write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to
    its smallest one, then its smaller neighbours. Each step only takes a minimum per node
    and joins it back, so no node's neighbours are ever gathered in one place. The smallest
    node of a component has no row of its own neighbourhood to keep, hence the last union.
    """
    spark = edges.sparkSession
    base = run_dir(spark, "components")
    edges = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("node <> to").distinct()
    edges = write_table(edges, f"{base}/0")
    step, before, now = 0, None, _mark(edges)
    while now != before:
        step += 1
        both = edges.union(edges.select("to", "node"))
        smallest = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
        larger = both.join(smallest, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = write_table(larger.distinct(), f"{base}/{step}-larger")
        smallest = edges.groupBy("node").agg(F.min("to").alias("least"))
        joined = edges.join(smallest, "node")
        smaller = joined.select(F.col("to").alias("node"), F.col("least").alias("to")).union(smallest).where("node <> to")
        edges = write_table(smaller.distinct(), f"{base}/{step}-smaller")
        before, now = now, _mark(edges)
    roots = edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return edges.select("node", F.col("to").alias("component")).union(roots)


def _mark(edges: DataFrame) -> tuple:
    """Differs between different edge sets."""
    code = F.xxhash64("node", "to")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.shiftright(code, 20)), F.bit_xor(code)).first())
