"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A document is its multiset of five-word shingles. Every shingle emits a Poisson process of
arrivals at a rate equal to its count; each arrival falls into a random register, which
keeps the shingle that arrived first. Two documents then agree in a register with the
probability Jaccard similarity of their shingle weights. A shingle stops as soon as its next
arrival is later than all registers' first ones.

Texts that differ in how often a line repeats have much the same shingles but different
weights, so every document also gets a signature with all weights set to one. That one
estimates the similarity of shingle sets, by which pairs are accepted.

Documents that agree in a whole band of registers are compared with the band's first
document by the Jaccard similarity of their shingle sets. Where a band still spans several
classes, their texts are compared with each other in blocks, so a class is a connected
component of similar pairs and no link is lost. Equal texts are compared once.

Defined results: texts without a word (null, empty, blank) are alone in their classes; texts
of one to four words have a single shingle. Rows that repeat an id are one document. A null
id has a null class. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingflow.llm.components import connected_components
from ratingflow.llm.repeats import KeyExchange, group_number, text_bytes
from ratingflow.llm.texts import PrefixHash, Texts, mix, slices
from ratingflow.workspace import run_dir, write_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At a similarity of 0.8 a pair misses all 25 bands of 5 registers of its unweighted signatures once in 20,000 times.
BANDS, BAND_REGISTERS = 25, 5
# What one side of a comparison within a family of related texts holds at most.
BLOCK_TEXTS, BLOCK_BYTES = 500, 1 << 20


def shingles(texts: Texts, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: text number, hash, and count."""
    at, codes = texts.word_windows(size)
    first = texts.first_word
    words = np.diff(first)
    short = np.flatnonzero((words > 0) & (words < size))
    doc = np.concatenate([np.searchsorted(first, at, "right") - 1, short]).astype(np.uint64)
    codes = np.concatenate([codes, mix(PrefixHash(texts.word_hashes)(first[short], first[short + 1]))])
    _, index, count = np.unique(mix(codes + mix(doc + np.uint64(1))), return_index=True, return_counts=True)
    return doc[index].astype(np.int64), codes[index], count


def signatures(doc: np.ndarray, codes: np.ndarray, weight: np.ndarray, n_docs: int, registers: int) -> np.ndarray:
    """ProbMinHash signatures, one row per document: the shingle that came first in each register."""
    first = np.full(n_docs * registers, np.inf)
    winner = np.zeros(n_docs * registers, np.uint64)
    time = np.zeros(len(codes))
    draws, step = 0, 1
    while len(codes):
        # The next ``step`` arrivals of every shingle that may still win a register.
        number = np.arange(draws, draws + step, dtype=np.uint64) + np.uint64(1)
        random = mix(codes[:, None] + number * np.uint64(0xD1342543DE82EF95))
        gap = -np.log(((random >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weight[:, None]
        arrival = time[:, None] + np.cumsum(gap, axis=1)
        cell = doc[:, None] * registers + (mix(random) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, cell, arrival)
        won = arrival == first[cell]
        winner[cell[won]] = np.broadcast_to(codes[:, None], won.shape)[won]
        time = arrival[:, -1]
        last = first.reshape(n_docs, registers).max(axis=1)
        going = time < last[doc]
        doc, codes, weight, time = doc[going], codes[going], weight[going], time[going]
        draws, step = draws + step, min(draws + step, 64)
    return winner.reshape(n_docs, registers)


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One key per document and band; equal if all registers of the band agree."""
    parts = signature.reshape(len(signature), bands, signature.shape[1] // bands)
    key = np.broadcast_to(mix(np.arange(1, bands + 1, dtype=np.uint64)), parts.shape[:2])
    for i in range(parts.shape[2]):
        key = mix(key + parts[:, :, i])
    return key.view(np.int64)


def candidate_keys(doc: np.ndarray, codes: np.ndarray, weight: np.ndarray, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct band keys of unweighted and weighted signatures, by document, and where each document's begin."""
    keys = band_keys(signatures(doc, codes, np.ones(len(codes)), n_docs, BANDS * BAND_REGISTERS), BANDS)
    both = np.concatenate([keys, keys], axis=1)
    # Without repeated shingles the two signatures are the same.
    uneven = np.unique(doc[weight > 1])
    some = np.isin(doc, uneven)
    weighted = signatures(np.searchsorted(uneven, doc[some]), codes[some], weight[some], len(uneven), BANDS * BAND_REGISTERS)
    both[uneven, BANDS:] = band_keys(weighted, BANDS)
    new = np.concatenate([np.ones_like(keys, bool), both[:, BANDS:] != keys], axis=1)
    return both[new], np.concatenate([[0], np.cumsum(new.sum(axis=1))])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in slices(batch.column(1)):
            doc, codes, weight = shingles(texts)
            some = np.unique(doc)
            keys, begins = candidate_keys(np.searchsorted(some, doc), codes, weight, len(some))
            bounds = texts.bounds.tolist()
            data = memoryview(np.ascontiguousarray(texts.data))
            copy = [hashlib.md5(data[bounds[i] : bounds[i + 1]]).digest() for i in some.tolist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(some + done)),
                    pa.array(copy, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(keys)),
                ],
                ["id", "copy", "bands"],
            )
            done += len(texts)


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs (a, b, text_a, text_b) whose shingle sets are similar enough."""
    for batch in batches:
        sizes = [pa.compute.binary_length(batch.column(i)).to_numpy(zero_copy_only=False) for i in (2, 3)]
        block = np.cumsum(sizes[0].astype(np.int64) + sizes[1]) >> 22
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
        for i, j in zip(edges, edges[1:]):
            rows = batch.slice(i, j - i)
            keys, owner = [], []
            for column in (2, 3):
                (texts,) = slices(rows.column(column), limit=1 << 62)
                doc, codes, _ = shingles(texts)
                keys.append(mix(codes + mix(doc.astype(np.uint64) + np.uint64(1))))
                owner.append(doc)
            count = np.bincount(np.concatenate(owner), minlength=len(rows))
            _, left, _ = np.intersect1d(*keys, assume_unique=True, return_indices=True)
            common = np.bincount(owner[0][left], minlength=len(rows))
            alike = common >= SIMILARITY * (count - common)
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1)], ["a", "b"]).filter(pa.array(alike))


def _in_company(bands: DataFrame) -> DataFrame:
    """The rows (id, band) whose band has several documents, with the band's first one as ``leader``."""
    shared = bands.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader <> last")
    return bands.join(shared.drop("last"), "band")


def _comparable(texts: DataFrame) -> DataFrame:
    """Ids of the texts that can be similar to another one.

    Two texts of similarity s share at least s of the shingles of either. So a text with more
    than 1 - s of its shingles found nowhere else has no partner, however many documents
    share its bands: this sets apart the loose relatives around a large group of copies.
    """
    size = text_bytes(texts, "text")
    exchange = KeyExchange(size // 5)
    groups = texts.withColumn("part", group_number(size, "id"))

    def all_shingles(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Text number and hash of each text's shingles."""
        doc, codes, done = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
        for part in slices(rows["text"]):
            of, code, _ = shingles(part)
            doc.append(of + done)
            codes.append(code)
            done += len(part)
        return np.concatenate(doc), np.concatenate(codes)

    def choose(rows: pa.Table, answers: pa.Table) -> pa.Table:
        doc, codes = all_shingles(rows)
        keys, number, count = np.unique(codes, return_inverse=True, return_counts=True)
        alone = ~(exchange.flags(keys, answers) | (count > 1))[number]
        few = np.bincount(doc[alone], minlength=len(rows)) <= (1 - SIMILARITY) * np.bincount(doc, minlength=len(rows)) + 1e-9
        return rows.select(["id"]).filter(pa.array(few))

    answers = exchange.shared(groups, "part", lambda rows: np.unique(all_shingles(rows)[1]))
    return groups.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(choose, texts.select("id").schema)


def _links_within(rows: pa.Table) -> pa.Table:
    """Pairs of classes (a, b) that a similar pair of texts joins, one text from each side."""
    doc, codes, done = [], [], 0
    for texts in slices(rows["text"]):
        of, code, _ = shingles(texts)
        doc.append(of + done)
        codes.append(code)
        done += len(texts)
    doc = np.concatenate(doc)
    _, number, count = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
    size = np.bincount(doc, minlength=len(rows))
    shared = count[number] > 1
    column = np.unique(number[shared], return_inverse=True)[1]
    doc = doc[shared]
    order = np.argsort(column, kind="stable")
    doc, column = doc[order], column[order]
    left = rows["block"].to_numpy() == rows["first"][0].as_py()
    right = ~left if not left.all() else left
    common = np.zeros((left.sum(), right.sum()), np.float32)
    width = 4096
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        i, j = np.searchsorted(column, [begin, begin + width])
        has = np.zeros((len(rows), width), np.float32)
        has[doc[i:j], column[i:j] - begin] = 1
        common += has[left] @ has[right].T
    either = size[left][:, None] + size[right] - common
    x, y = np.nonzero((common >= SIMILARITY * either - 1e-6) & (common > 0))
    classes = rows.select(["class"]).combine_chunks()["class"]
    pairs = pa.table({"a": classes.take(pa.array(np.flatnonzero(left)[x])), "b": classes.take(pa.array(np.flatnonzero(right)[y]))})
    return pairs.filter(pa.compute.not_equal(pairs["a"], pairs["b"])).group_by(["a", "b"]).aggregate([])


def block_pairs(rows: DataFrame) -> DataFrame:
    """Deal the texts (family, class, id, text) to blocks and send each to the pairs of blocks it takes part in.

    A class too large for one block gets blocks of its own, which are never compared with each
    other: their texts are in one class already. The other classes of a family share blocks.
    So the work grows with the product of a large class and its relatives, not with its square.
    """
    weight = F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum(F.octet_length("text")) / BLOCK_BYTES)
    classes = rows.groupBy("family", "class").agg(weight.alias("weight")).withColumn("own", F.expr("IF(weight > 1, class, NULL)"))
    before = Window.partitionBy("family").orderBy("own").rowsBetween(Window.unboundedPreceding, -1)
    dealt = classes.groupBy("family", "own").agg(F.ceil(F.sum("weight")).cast("int").alias("blocks")).select(
        F.col("family").alias("of"), F.col("own").alias("whose"), "blocks",
        F.coalesce(F.sum("blocks").over(before), F.lit(0)).cast("int").alias("start"),
        F.sum("blocks").over(Window.partitionBy("family")).cast("int").alias("all"),
    )
    classes = classes.join(dealt, (F.col("family") == F.col("of")) & F.col("own").eqNullSafe(F.col("whose")))
    classes = classes.withColumn("skipped", F.expr("IF(own IS NULL, 0, blocks)")).where("all > skipped")
    placed = rows.join(classes.select("family", "class", "start", "blocks", "skipped", "all"), ["family", "class"])
    placed = placed.withColumn("block", F.expr("start + CAST(pmod(xxhash64(id), blocks) AS int)"))
    placed = placed.withColumn("other", F.explode(F.expr("sequence(0, all - skipped - 1)")))
    placed = placed.withColumn("other", F.expr("IF(other < start, other, other + skipped)"))
    return placed.select(
        "class", "family", "text", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")
    )


def _links_between_classes(texts: DataFrame, unsettled: DataFrame, id_type: str) -> DataFrame:
    """Pairs of classes (a, b) with a similar pair of texts, among ``unsettled`` (id, leader, class).

    Texts that share bands, directly or through others, form a family. A family is dealt to
    blocks of bounded size, and a task compares two blocks; only links leave it, never pairs.
    """
    families = connected_components(unsettled.select(F.col("id").alias("a"), F.col("leader").alias("b")))
    members = families.select(F.col("node").alias("id"), F.col("component").alias("family"))
    rows = texts.join(members, "id").join(unsettled.select("id", "class").distinct(), "id")
    rows = write_table(rows.select("id", "class", "family", "text"), run_dir(texts.sparkSession, "families"))
    return block_pairs(rows).groupBy("family", "first", "second").applyInArrow(_links_within, f"a {id_type}, b {id_type}")


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, class_id) for every row of ``docs``; a class is named by its smallest id."""
    base = run_dir(docs.sparkSession, "near_duplicates")
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    sketches = docs.where("id IS NOT NULL").mapInArrow(_sketch, f"id {id_type}, copy binary, bands array<long>")
    sketches = write_table(sketches, f"{base}/sketches")

    # One document stands for all copies of its text.
    firsts = sketches.groupBy("copy").agg(F.min("id").alias("first"))
    bands = sketches.groupBy("copy").agg(F.min(F.struct("id", "bands")).alias("x")).select("x.id", F.explode("x.bands").alias("band"))
    members = write_table(_in_company(bands).drop("leader"), f"{base}/members")
    candidates = members.select("id").distinct()
    texts = write_table(docs.join(candidates, "id", "left_semi").dropDuplicates(["id"]), f"{base}/texts")
    members = write_table(_in_company(members.join(_comparable(texts), "id", "left_semi")), f"{base}/led")

    def similar(pairs: DataFrame) -> DataFrame:
        left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
        right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
        both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
        return both.mapInArrow(_similar, f"a {id_type}, b {id_type}")

    led = members.where("id <> leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
    classes = write_table(connected_components(similar(led)), f"{base}/classes")

    # Bands that span several classes: compare what their first documents didn't settle.
    placed = members.join(classes, members["id"] == classes["node"], "left").select(
        "band", "id", "leader", F.coalesce("component", "id").alias("class")
    )
    open_bands = placed.groupBy("band").agg(F.min("class").alias("x"), F.max("class").alias("y")).where("x <> y").select("band")
    unsettled = write_table(placed.join(open_bands, "band", "left_semi"), f"{base}/unsettled")
    links = _links_between_classes(texts, unsettled, id_type)
    merged = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("merged"))

    final = classes.join(merged, "component", "left").select("node", F.coalesce("merged", "component").alias("class"))
    alone = merged.join(classes, merged["component"] == classes["node"], "left_anti")
    final = final.union(alone.select("component", "merged"))
    found = (
        sketches.select("id", "copy").distinct().join(firsts, "copy")
        .join(final, F.col("first") == F.col("node"), "left")
        .select("id", F.coalesce("class", "first").alias("class_id"))
    )
    return docs.select("id").join(found, "id", "left").select(F.col("id").alias(doc_id), F.coalesce("class_id", "id").alias("class_id"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of near duplicates it belongs to."""
    return near_duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
