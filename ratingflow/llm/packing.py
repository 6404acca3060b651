"""Packing documents into training sequences of a fixed number of tokens.

Only the lengths matter for packing, and there are no more different lengths than tokens in
a sequence. So the plan is made on the number of documents of each length: a bin is filled
greedily with the longest documents that fit, then its smallest document gives way to the two
unpacked ones that fill the gap best, and the same bin is repeated as long as its lengths
last. The plan's size depends on the sequence length, not on the corpus. Documents find
their places by their number among those of equal length.

Defined results: a null text is empty and holds just the end token; only documents longer
than a sequence are cut; documents of equal length are interchangeable. Repeated rows are packed
like any others; an empty table gives an empty result.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm.ranking import number_rows
from ratingflow.llm.repeats import unused_name
from ratingflow.llm.tokens import token_pieces
from ratingflow.workspace import run_dir, write_table

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
# Tokens of equally long pieces that one task numbers at a time.
BUCKET_TOKENS = 8 << 20


def plan_bins(counts: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the documents of each length go, given how many there are (``counts[length]``).

    Returns runs (length, from, to, sequence, offset): the documents numbered from ... to - 1
    of that length go to consecutive sequences from ``sequence`` on, at ``offset`` in each.
    """
    left = counts.astype(np.int64).copy()
    used = np.zeros(capacity + 1, np.int64)
    lengths = np.arange(capacity + 1)
    runs, sequence = [], 0

    def longest() -> np.ndarray:
        """For each gap, the longest unpacked document that fits."""
        return np.maximum.accumulate(np.where(left > 0, lengths, 0))

    fits = longest()
    while fits[capacity]:
        filled, gap = [], capacity
        while length := int(fits[gap]):
            filled.append(length)
            gap -= length
            left[length] -= 1
            if not left[length]:
                fits = longest()
        room = gap + filled[-1]  # the smallest was added last
        first = np.flatnonzero(left[:room])
        second = fits[np.where(left[first] > 1, room - first, np.minimum(room - first, first - 1))]
        total = np.where(second > 0, first + second, 0)
        if len(total) and total.max() > filled[-1]:
            best = total.argmax()
            left[filled.pop()] += 1
            filled += [int(first[best]), int(second[best])]
            np.subtract.at(left, filled[-2:], 1)
        uses = {length: filled.count(length) for length in filled}
        times = 1 + min(int(left[length]) // n for length, n in uses.items())
        offset = 0
        for length in filled:
            runs.append((length, int(used[length]), int(used[length]) + times, sequence, offset))
            used[length] += times
            offset += length
        for length, n in uses.items():
            left[length] -= n * (times - 1)
        sequence += times
        fits = longest()
    return runs


def pack(pieces: DataFrame, *identity: str, capacity: int = SEQUENCE_TOKENS, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences of ``capacity`` as possible.

    ``identity`` names the columns that tell pieces apart. Columns of ``pieces`` that are called
    sequence_id or offset are replaced; all others stay.
    """
    spark = pieces.sparkSession
    columns = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    number, run = unused_name(pieces, "number"), unused_name(pieces, "run")
    pieces = write_table(pieces, run_dir(spark, "pieces"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy(length).count().collect():  # at most one row per possible length
        counts[row[0]] = row[1]
    # A piece may carry its ids, so buckets are measured in tokens rather than rows.
    buckets = F.lit(counts * np.arange(capacity + 1) // BUCKET_TOKENS + 1)
    numbered = number_rows(pieces, length, *identity, out=number, buckets=F.get(buckets, F.col(length).cast("int")))
    plan = spark.createDataFrame(plan_bins(counts, capacity), "size long, begin long, until long, first long, offset long")
    at = F.col(run)
    place = (F.col(length) == at["size"]) & (F.col(number) >= at["begin"]) & (F.col(number) < at["until"])
    # The plan's size is bounded by the sequence length.
    placed = numbered.join(F.broadcast(plan.select(F.struct("*").alias(run))), place)
    return placed.select(*columns, (at["first"] + F.col(number) - at["begin"]).alias("sequence_id"), at["offset"].alias("offset"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The token ids of all documents, packed."""
    return pack(token_pieces(docs, tokenizer, SEQUENCE_TOKENS, END_TOKEN), "doc_id", "piece")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = token_pieces(docs, default_tokenizer(), SEQUENCE_TOKENS, END_TOKEN)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "doc_id", "piece")
