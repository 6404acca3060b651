"""Removal of word passages that occur more than once in a corpus.

Every window of a fixed number of consecutive words gets a Rabin-Karp hash, the hashes are
counted over the whole corpus, and windows found twice or more merge into the longest
intervals they cover together, which are cut from the texts. All occurrences go, the first
included; windows are judged on the input, not on what earlier cuts leave.

Defined results: a null text stays null and has no words; a text shorter than one window
keeps all its words; repeated rows are repeated texts, so their windows go. Two different
windows share a 64-bit hash with a chance of about n^2 / 2^65 over n windows in the corpus. An empty table
gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingflow.llm.repeats import KeyExchange, group_number, text_bytes, unused_name
from ratingflow.llm.texts import SPACE_CLASS, Texts, slices, strings

WINDOW_WORDS = 35


def remove_repeated_passages(docs: DataFrame, text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with every repeated passage of at least ``window`` words cut from ``text``.

    Adds ``n_words`` and ``n_removed`` (words of the input text, and those cut), replacing
    columns of these names. The white space around the remaining words stays as it was.
    """
    docs = docs.drop("n_words", "n_removed")
    size = text_bytes(docs, text)
    part = unused_name(docs, "part")
    groups = docs.withColumn(part, group_number(size, *docs.columns[:1], text))
    # A word and the space after it take five bytes or more on average in prose.
    exchange = KeyExchange(size // 5)
    at = groups.columns.index(text)
    schema = T.StructType([*docs.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def distinct_windows(rows: pa.Table) -> np.ndarray:
        return np.unique(_windows(rows.column(at), window))

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        column = rows.column(at)
        keys, key_of, copies = np.unique(_windows(column, window), return_inverse=True, return_counts=True)
        repeated = (exchange.flags(keys, answers) | (copies > 1))[key_of]
        done, texts, words, removed = 0, [], [], []
        for part_texts in slices(column):
            starts, _ = part_texts.word_windows(window)
            gone = covered(starts[repeated[done : done + len(starts)]], window, len(part_texts.word_spans[0]))
            done += len(starts)
            texts.append(without_words(part_texts, gone))
            words.append(np.diff(part_texts.first_word))
            removed.append(np.diff(np.concatenate([[0], np.cumsum(gone)])[part_texts.first_word]))
        kept = pa.chunked_array(texts, pa.string()).combine_chunks()
        kept = pa.compute.if_else(column.combine_chunks().is_valid(), kept, None)
        out = rows.set_column(at, text, kept).select(range(len(schema) - 2))
        return out.append_column("n_words", pa.array(np.concatenate(words), pa.int64())).append_column(
            "n_removed", pa.array(np.concatenate(removed), pa.int64())
        )

    answers = exchange.shared(groups, part, distinct_windows)
    return groups.groupBy(part).cogroup(answers.groupBy("part")).applyInArrow(
        lambda rows, found: cut(rows, found) if len(rows) else schema_table(schema), schema
    )


def schema_table(schema: T.StructType) -> pa.Table:
    """An empty Arrow table of a Spark schema."""
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema).empty_table()


def _windows(column: pa.ChunkedArray, window: int) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(texts.word_windows(window)[1] for texts in slices(column))])


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` places lie in one of the intervals of ``length`` at ``starts``."""
    depth = np.zeros(total + 1, np.int32)
    depth[starts] += 1
    depth[starts + length] -= 1
    return np.cumsum(depth)[:total] > 0


def without_words(texts: Texts, gone: np.ndarray) -> pa.Array:
    """The texts without the words marked in ``gone`` and the white space after each."""
    starts, _ = texts.word_spans
    first = texts.first_word
    until = np.append(starts[1:], len(texts.data))
    last = first[1:][np.diff(first) > 0] - 1
    until[last] = texts.bounds[1:][np.diff(first) > 0]
    step = np.zeros(len(texts.data) + 1, np.int32)
    np.add.at(step, starts[gone], 1)
    np.add.at(step, until[gone], -1)
    stays = np.cumsum(step)[:-1] == 0
    return strings(texts.data[stays], np.concatenate([[0], np.cumsum(stays)])[texts.bounds])


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words cut, and the SHA-256 of what is left, joined by spaces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), SPACE_CLASS + "+", " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
