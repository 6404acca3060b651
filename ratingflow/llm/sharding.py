"""Sharding by a k-d tree over document metadata.

The corpus is split at the weighted median of the metadata dimension in which its documents
lie furthest apart, then each half again, until every leaf has its share of the bytes. A
shard so holds documents that resemble each other, and a reader that wants long texts or a
few sources opens few shards.

Medians are found on histograms of a 60-bit key, 15 bits at a time: 20 bits place a document
along the dimension, 25 come from its text and 15 from its id. Documents with equal texts get
the same place in every dimension, so they share a shard. Only a group that takes more than a
small part of a shard is split where a border passes through it, and even one that holds a
third of the corpus is split evenly.

Defined results: a null text has no bytes; a null in a dimension counts as 0; an empty table
gives an empty result; repeated rows are placed like any others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingflow.llm.ranking import buckets_for, number_rows
from ratingflow.llm.repeats import unused_name
from ratingflow.workspace import run_dir, write_table

_CELL_BITS, _TEXT_BITS, _ID_BITS, _DIGIT_BITS = 20, 25, 15, 15
# A split may miss its share of the bytes by this part of them.
PRECISION = 1e-5
# Equal texts that take less than this part of a shard are never split.
WHOLE_GROUP = 0.02


def _code(value: str, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(value), 64 - bits)


def unit(value: Column | str) -> Column:
    """A number from 0 to 1 for a category: equal values get the same."""
    return F.shiftrightunsigned(F.xxhash64(value), 12) / float(1 << 52)


def kd_tree_shards(
    docs: DataFrame, dimensions: dict[str, Column], doc_id: str, text: str, target_bytes: int | None = None, shards: int | None = None
) -> DataFrame:
    """Place every document in a shard of about ``target_bytes``, or in one of ``shards`` equal ones.

    ``dimensions`` maps names to numbers from 0 to 1. Returns doc_id, size (bytes of the text,
    and one), text_crc32, the dimensions, shard, and slot (the place in the shard, from 0). An id or
    dimension that has the name of another of these columns gets an underscore behind it.
    """
    spark = docs.sparkSession
    names = [f"dimension_{i}" for i in range(len(dimensions))]
    base = run_dir(spark, "shards")
    content = F.coalesce(F.col(text), F.lit(""))
    size = (F.octet_length(content) + 1).cast("long")
    rows = write_table(
        docs.select(
            F.col(doc_id).alias("id"), size.alias("size"), F.crc32(content.cast("binary")).alias("text_crc32"), F.xxhash64(content).alias("text_code"),
            *(F.coalesce(v.cast("double"), F.lit(0.0)).alias(k) for k, v in zip(names, dimensions.values())), F.lit(0).alias("shard"),
        ),
        f"{base}/0",
    )
    rows = _places_by_text(rows, names, f"{base}/by_text")
    n_rows, total = rows.agg(F.count(F.lit(1)), F.sum("size")).first()
    wanted = {0: shards or max(1, math.ceil((total or 0) / target_bytes))}  # leaves below each node
    level = 0
    while n_rows and max(wanted.values()) > 1:
        level += 1
        rows, wanted = _split(rows, names, wanted, f"{base}/{level}")
    placed = number_rows(rows.drop("text_code"), "shard", "id", "text_crc32", out="slot", buckets=buckets_for(n_rows))
    for inner, name in {"id": doc_id, **dict(zip(names, dimensions))}.items():
        placed = placed.withColumnRenamed(inner, unused_name(placed.drop(inner), name))
    return placed


def _places_by_text(rows: DataFrame, dimensions: list[str], path: str) -> DataFrame:
    """Give documents with equal texts the smallest of their values in each dimension."""
    copies = rows.groupBy("text_code").agg(F.count(F.lit(1)).alias("copies"), *(F.min(d).alias(f"least_{d}") for d in dimensions))
    copies = write_table(copies.where("copies > 1"), path)  # so that the join can split a large group
    joined = rows.join(copies, "text_code", "left")
    return joined.select(*(F.coalesce(f"least_{c}", c).alias(c) if c in dimensions else c for c in rows.columns))


def _split(rows: DataFrame, dimensions: list[str], wanted: dict[int, int], path: str) -> tuple[DataFrame, dict[int, int]]:
    """Split every node that still has several leaves; a node's number is its first leaf's.

    The driver holds a few numbers per node, and there are no more nodes than shards.
    """
    spark = rows.sparkSession
    spreads = rows.groupBy("shard").agg(
        F.sum("size").alias("bytes"), *(f(d).alias(f"{f.__name__}_{d}") for d in dimensions for f in (F.min, F.max))
    )
    plans, whole = [], {}
    for node in spreads.collect():
        leaves = wanted[node.shard]
        if leaves > 1:
            widest = max(dimensions, key=lambda d: node[f"max_{d}"] - node[f"min_{d}"])
            low, high = node[f"min_{widest}"], node[f"max_{widest}"]
            goal = node.bytes * (leaves // 2) // leaves
            plans.append((node.shard, dimensions.index(widest), low, (high - low) or 1.0, goal, node.bytes * PRECISION))
            whole[node.shard] = node.bytes / leaves * WHOLE_GROUP
    plan = spark.createDataFrame(plans, "shard int, axis int, low double, width double, goal long, slack double")
    along = F.element_at(F.array(*dimensions), F.col("axis") + 1)
    cell = ((along - F.col("low")) / F.col("width") * ((1 << _CELL_BITS) - 1)).cast("long")
    key = (
        F.shiftleft(cell, _TEXT_BITS + _ID_BITS)
        + F.shiftleft(F.shiftrightunsigned("text_code", 64 - _TEXT_BITS), _ID_BITS)
        + _code("id", _ID_BITS)
    )
    keyed = rows.join(F.broadcast(plan.select("shard", "axis", "low", "width")), "shard", "left").withColumn("key", key)

    # Each node's border: documents with smaller keys go left.
    border: dict[int, int] = {}
    open_nodes = [(shard, 0, goal, slack) for shard, _, _, _, goal, slack in plans]
    bits = _CELL_BITS + _TEXT_BITS + _ID_BITS
    while open_nodes:
        bits -= _DIGIT_BITS
        at = spark.createDataFrame(open_nodes, "shard int, prefix long, goal long, slack double")
        inside = keyed.join(F.broadcast(at), "shard").where(F.shiftright("key", bits + _DIGIT_BITS) == F.col("prefix"))
        histogram = inside.groupBy("shard", "goal", "slack", F.shiftright("key", bits).alias("digit")).agg(F.sum("size").alias("bytes"))
        before = F.sum("bytes").over(Window.partitionBy("shard").orderBy("digit")) - F.col("bytes")
        median = histogram.withColumn("before", before).where("before <= goal AND goal < before + bytes")
        found = median.select("shard", "digit", (F.col("goal") - F.col("before")).alias("goal"), "slack", "bytes").collect()
        open_nodes = []
        for node in found:
            # Once only ids are left to split by, the rest are documents with equal texts.
            if bits and node.bytes > max(node.slack, whole[node.shard] if bits == _ID_BITS else 0):
                open_nodes.append((node.shard, node.digit, node.goal, node.slack))
            else:
                border[node.shard] = (node.digit + (2 * node.goal > node.bytes)) << bits
    borders = spark.createDataFrame(
        [(shard, key, shard + wanted[shard] // 2) for shard, key in border.items()], "shard int, border long, right int"
    )
    right = F.col("key") >= F.col("border")
    split = keyed.join(F.broadcast(borders), "shard", "left").withColumn(
        "shard", F.when(right, F.col("right")).otherwise(F.col("shard"))
    )
    halves = {shard: wanted[shard] // 2 for shard in border} | {
        shard + wanted[shard] // 2: wanted[shard] - wanted[shard] // 2 for shard in border
    }
    return write_table(split.select(*rows.columns), path), {shard: 1 for shard in wanted} | halves


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """All documents in eight shards of equal bytes, near in length, source and language."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    dimensions = {
        "length": F.least(F.log2(F.octet_length("text") + 1) / 24, F.lit(1.0)),
        "source_code": unit("source"),
        "lang_code": unit("lang"),
    }
    placed = kd_tree_shards(docs, dimensions, "doc_id", "text", shards=shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
