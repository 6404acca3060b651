"""From raw documents to packed training sequences.

Five stages, each a function (spark, docs, tables_dir) to a DataFrame: drop documents that
break the quality rules, keep one document of each class of near duplicates, cut passages
that repeat across the corpus, drop documents that contain benchmark items, and pack the rest.
Every stage's result is written before the next reads it, so a lost executor costs one stage
at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm import decontamination, near_duplicates, packing, quality, substring
from ratingflow.llm.repeats import unused_name
from ratingflow.workspace import run_dir, write_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that break no rule, from hosts that mostly break none."""
    return quality.judge_documents(docs).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each class of near duplicates: the one with the smallest id, or without an id if none has one.

    Ids may repeat or be missing, so documents are told apart by a 64-bit hash of id and text;
    rows that agree in both are one document.
    """
    row = unused_name(docs, "row")
    marked = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    classes = near_duplicates.near_duplicate_classes(marked, row).distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))
    firsts = classes.join(marked.select(row, "doc_id").distinct(), row).groupBy("class_id").agg(first.alias("first"))
    firsts = write_table(firsts.select(f"first.{row}"), run_dir(spark, "firsts"))
    once = marked.groupBy(row).agg(F.min(F.struct(*docs.columns)).alias("kept"))
    return once.join(firsts, row, "left_semi").select("kept.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without their repeated passages; those with nothing else go."""
    cut = substring.remove_repeated_passages(docs).where("n_words > n_removed")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids and their places in the training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_table(stage(spark, docs, tables_dir), run_dir(spark, f"corpus-{number}"))
    return docs
