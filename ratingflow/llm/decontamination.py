"""Finding benchmark items in training documents, allowing for a few changed words.

An item may differ from a passage by a budget of inserted, deleted or replaced words. Split
into one piece more than the budget, at least one of its pieces must occur unchanged, so
only places with an exact piece are looked at; there Myers' bit-parallel algorithm gives the
smallest edit distance between the item and any passage around the piece. Words are compared
in lower case and without ASCII punctuation; in scripts without spaces, such as Chinese and
Thai, every character counts as a word. Items of few words are searched as they are.

The benchmark is read in blocks of bounded size, and each block is held against every
document, so neither its size nor the corpus' is limited.

Defined results: null and empty texts contain nothing, and items without a word are in no
document. Repeated documents and items give repeated findings. A very short item may be
ordinary language: it is reported, but no reason to drop a document. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm.repeats import text_bytes
from ratingflow.llm.texts import PrefixHash, Texts, mix, plain_words

# Share of an item's words that may differ.
ERROR_RATE = 0.15
# Shorter items have to occur unchanged.
MIN_CHANGED_WORDS = 8
# Of these shorter items, those with fewer letters (in bytes) don't make a document a leak.
MIN_LEAK_BYTES = 24
# Item text held in memory at a time.
BLOCK_BYTES = 8 << 20

_FILTER_BITS = 22
# A character of a script without spaces, or punctuation used in these scripts.
_UNSPACED = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
    r"|[\x{3000}-\x{3003}\x{3008}-\x{3011}\x{3014}-\x{301F}\x{30FB}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
)


def _compared_words(column: pa.Array) -> Iterator[Texts]:
    """Slices of the texts as they are compared."""
    return plain_words(pc.replace_substring_regex(column, _UNSPACED, r" \1 "))


@dataclass
class Item:
    row: int  # place in the block
    words: int
    budget: int
    places: dict[int, int]  # word hash -> bits of the places where the item has it


class PieceIndex:
    """The pieces of a block of items, looked up by their hashes."""

    def __init__(self, items: pa.Array, error_rate: float = ERROR_RATE, min_bytes: int = 0) -> None:
        """Items of fewer than ``MIN_CHANGED_WORDS`` words and ``min_bytes`` bytes are left out."""
        self.items: list[Item] = []
        pieces: dict[int, list[tuple[int, int, int]]] = {}
        row = 0
        for texts in _compared_words(items):
            letters = np.concatenate([[0], np.cumsum(texts.word_spans[1] - texts.word_spans[0])])
            for begin, end in zip(texts.first_word[:-1].tolist(), texts.first_word[1:].tolist()):
                if end > begin and (end - begin >= MIN_CHANGED_WORDS or letters[end] - letters[begin] >= min_bytes):
                    self._add(row, texts.word_hashes[begin:end], error_rate, pieces)
                row += 1
        self.exact = np.array([item.budget == 0 for item in self.items], bool)
        # By length: piece hashes in order, the item and the piece's place in it, and a
        # table of hash prefixes that rules out nearly every other window at once.
        self.pieces = {}
        for length, found in pieces.items():
            found.sort()
            keys = np.array([f[0] for f in found], np.uint64)
            maybe = np.zeros(1 << _FILTER_BITS, bool)
            maybe[keys >> np.uint64(64 - _FILTER_BITS)] = True
            self.pieces[length] = keys, np.array([f[1:] for f in found]), maybe

    def _add(self, row: int, words: np.ndarray, error_rate: float, pieces: dict) -> None:
        budget = int(len(words) * error_rate) if len(words) >= MIN_CHANGED_WORDS else 0
        places: dict[int, int] = {}
        for i, word in enumerate(words.tolist()):
            places[word] = places.get(word, 0) | 1 << i
        cuts = [len(words) * i // (budget + 1) for i in range(budget + 2)]
        hashes = mix(PrefixHash(words)(np.array(cuts[:-1]), np.array(cuts[1:])))
        for begin, end, code in zip(cuts, cuts[1:], hashes.tolist()):
            pieces.setdefault(end - begin, []).append((code, len(self.items), begin))
        self.items.append(Item(row, len(words), budget, places))

    def find(self, texts: Texts) -> Iterator[tuple[int, int, int, int]]:
        """(text, item row, first word around the match, edits) for each item in each text."""
        candidates = [np.zeros((0, 3), np.int64)]
        for length, (keys, pieces, maybe) in self.pieces.items():
            at, codes = texts.word_windows(length)
            some = np.flatnonzero(maybe[codes >> np.uint64(64 - _FILTER_BITS)])
            low, high = np.searchsorted(keys, codes[some], "left"), np.searchsorted(keys, codes[some], "right")
            hits = np.repeat(at[some], high - low)
            which = np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low) + np.arange(len(hits))
            doc = np.searchsorted(texts.first_word, hits, "right") - 1
            candidates.append(np.stack([doc, pieces[which, 0], hits - pieces[which, 1]], axis=1))
        found = np.unique(np.concatenate(candidates), axis=0)
        # Items that may not change are their own only piece: the first place is the match.
        exact = self.exact[found[:, 1]]
        whole = found[exact]
        for doc, number, start in whole[np.diff(whole[:, :2], axis=0, prepend=-1).any(axis=1)].tolist():
            yield doc, self.items[number].row, start - int(texts.first_word[doc]), 0
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for doc, number, start in found[~exact].tolist():
            item, known = self.items[number], best.get((doc, number))
            if known and known[0] == 0:
                continue
            begin = max(start - item.budget, int(texts.first_word[doc]))
            end = min(start + item.words + item.budget, int(texts.first_word[doc + 1]))
            edits = distance(item, texts.word_hashes[begin:end].tolist())
            if edits <= item.budget and (not known or edits < known[0]):
                best[doc, number] = edits, max(start, begin) - int(texts.first_word[doc])
        for (doc, number), (edits, start) in best.items():
            yield doc, self.items[number].row, start, edits


def distance(item: Item, words: list[int]) -> int:
    """Smallest edit distance between the item and any run of ``words`` (Myers, 1999).

    Bit i of ``up`` and ``down`` says whether the distance grows or falls by one from the
    item's first i words to its first i + 1, so a whole column of the table is two integers.
    """
    full, top = (1 << item.words) - 1, 1 << (item.words - 1)
    up, down, score = full, 0, item.words
    best = score
    for word in words:
        equal = item.places.get(word, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up = down | (full & ~(diagonal | up))
        right_down = up & diagonal
        score += bool(right_up & top) - bool(right_down & top)
        best = min(best, score)
        # A passage may begin anywhere: the first row of the table stays at zero.
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up = right_down | (full & ~(diagonal | right_up))
        down = right_up & diagonal
    return best


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Ids and texts of the benchmark, at most about ``BLOCK_BYTES`` at a time."""
    items = benchmark.select(F.col(item_id).alias("id"), F.col(text).alias("text")).where("text IS NOT NULL")
    blocks = max(1, math.ceil(text_bytes(items, "text") / BLOCK_BYTES))
    for i in range(blocks):
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == i).toArrow()
        yield block["id"].combine_chunks(), block["text"].combine_chunks()


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """A row per document and benchmark item in it: where it starts and how many words differ."""
    spark = docs.sparkSession
    types = docs.schema[doc_id].dataType.simpleString(), benchmark.schema[item_id].dataType.simpleString()
    schema = f"doc_id {types[0]}, item_id {types[1]}, start_word long, edits int"
    found = spark.createDataFrame([], schema)
    for ids, items in _blocks(benchmark, item_id, text):
        index = spark.sparkContext.broadcast((ids, PieceIndex(items)))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            ids, pieces = index.value
            for batch in batches:
                done = 0
                for texts in _compared_words(batch.column(1)):
                    hits = np.array([*pieces.find(texts)], np.int64).reshape(-1, 4)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(hits[:, 0] + done)),
                            ids.take(pa.array(hits[:, 1])),
                            pa.array(hits[:, 2]),
                            pa.array(hits[:, 3].astype(np.int32)),
                        ],
                        ["doc_id", "item_id", "start_word", "edits"],
                    )
                    done += len(texts)

        found = found.union(docs.select(doc_id, text).mapInArrow(search, schema))
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the documents that contain a benchmark item, other than a very short one."""
    at = docs.columns.index(text)
    for _, items in _blocks(benchmark, benchmark.columns[0], text):
        index = docs.sparkSession.sparkContext.broadcast(PieceIndex(items, min_bytes=MIN_LEAK_BYTES))

        def clean(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                stays, done = np.ones(len(batch), bool), 0
                for texts in _compared_words(batch.column(at)):
                    stays[[done + hit[0] for hit in index.value.find(texts)]] = False
                    done += len(texts)
                yield batch.filter(pa.array(stays))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_matches(docs, benchmark)
