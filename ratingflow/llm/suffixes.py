"""Removal of byte strings that occur more than once in a corpus, found by sorting suffixes.

A string of 400 bytes is repeated if a suffix that starts with it has a neighbour, among all
sorted suffixes, that starts with it too. Suffixes are compared through prefix hashes: a
binary search finds how far two of them agree, and the next byte decides; neighbours that
agree far enough are verified byte by byte.

To sort in many tasks, every 400-byte window is filed under its anchor, the 100-byte string
in it with the smallest hash. Equal windows have equal anchors at equal places, so only
suffixes with the same anchor at the same distance need sorting, and windows whose anchor
occurs once in the corpus need none. Equal stretches of text are sorted once.

A short passage may be the anchor of very many documents that have nothing else in common. So
the hashes of whole windows are counted first, and only text between windows whose hash
occurs elsewhere is sorted.

Defined results: a null text has no bytes; texts shorter than a window stay whole; what is
left may end within a character, so it is returned as bytes. Repeated rows are repeated text.
An empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm.repeats import KeyExchange, group_number, text_bytes
from ratingflow.llm.substring import covered, schema_table
from ratingflow.llm.texts import _BYTE_VALUE, PrefixHash, Texts, mix, slices
from ratingflow.workspace import run_dir, write_table

WINDOW_BYTES = 400
ANCHOR_BYTES = 100
# Stretches sorted together come from about this much text.
SORT_BYTES = 512 << 10
# Anchors take many working arrays of eight bytes per byte of text, so few texts go at a time.
TEXT_BYTES, PART_BYTES = 512 << 10, 4 << 20
_PLACE_BITS = 31

_SENT = "bucket int, part int, stretch int, anchor long, lead int, copied boolean, bytes binary"


class Stretches:
    """The runs of neighbouring windows with one anchor, in a slice of texts.

    ``first`` and ``last`` are the run's first and last window, ``lead`` the distance from the
    first to the anchor, ``key`` the anchor's hash, and ``code`` a hash of the whole stretch.
    """

    def __init__(self, texts: Texts, window: int, anchor: int) -> None:
        n, span = len(texts.data), window - anchor + 1
        until = np.repeat(texts.bounds[1:], np.diff(texts.bounds))
        at = np.arange(n)
        grams = np.full(n, np.iinfo(np.uint64).max)
        whole = np.flatnonzero(at + anchor <= until)
        grams[whole] = mix(texts.byte_hash(whole, whole + anchor))
        # The smallest gram of each window, the leftmost of equals: minima over blocks from
        # both sides together cover any stretch of one block's length.
        ranked = (grams >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | at.astype(np.uint64)
        blocks = np.full(-(-(n + span) // span) * span, np.iinfo(np.uint64).max)
        blocks[:n] = ranked
        blocks = blocks.reshape(-1, span)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = np.flatnonzero(at + window <= until)
        place = (np.minimum(behind[starts], ahead[starts + span - 1]) & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
        new = np.flatnonzero(np.diff(place, prepend=-1))
        self.first = starts[new]
        self.last = starts[np.append(new[1:], len(starts)) - 1] if len(new) else self.first
        self.lead = place[new] - self.first
        # Anchors are the smallest hashes: mixed again, they spread over all buckets.
        self.key = mix(grams[place[new]])
        self.code = mix(texts.byte_hash(self.first, self.last + window) + mix(self.key + self.lead.astype(np.uint64)))
        del texts.byte_hash  # eight times as large as the text

    def keep(self, some: np.ndarray) -> None:
        """Forget the other stretches."""
        for name in ("first", "last", "lead", "key", "code"):
            setattr(self, name, getattr(self, name)[some])

    def windows(self) -> np.ndarray:
        """Where the windows of all stretches start, in order."""
        count = self.last - self.first + 1
        return np.repeat(self.first - np.cumsum(count) + count, count) + np.arange(count.sum())

    def trim(self, texts: Texts, marks: np.ndarray, window: int) -> None:
        """Let each stretch begin and end with a marked window; forget those without any."""
        at = self.windows()[marks]
        owner = np.repeat(np.arange(len(self.key)), self.last - self.first + 1)[marks]
        some, begin, count = np.unique(owner, return_index=True, return_counts=True)
        self.keep(some)
        self.lead = self.lead - (at[begin] - self.first)
        self.first, self.last = at[begin], at[begin + count - 1]
        self.code = mix(texts.byte_hash(self.first, self.last + window) + mix(self.key + self.lead.astype(np.uint64)))
        del texts.byte_hash


def common_length(hashes: PrefixHash, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes from ``a`` and from ``b`` on are equal, up to ``limit``: a binary search."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), limit)
    while (low < high).any():
        middle = (low + high + 1) // 2
        equal = hashes(a, a + middle) == hashes(b, b + middle)
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    return low


def sort_suffixes(data: np.ndarray, hashes: PrefixHash, starts: np.ndarray, begin: np.ndarray, end: np.ndarray, limit: int) -> np.ndarray:
    """Mergesort of suffixes by their first ``limit`` bytes within segments.

    Suffix i belongs to the segment from ``begin[i]`` to ``end[i]``. All runs of one width
    merge at once: an element's new place is its own in its run, plus the number of elements
    before it in the neighbouring run, which a binary search finds.
    """
    order, at, width = starts.copy(), np.arange(len(starts)), 1
    while width < (end - begin).max(initial=0):
        run = (at - begin) // width
        other = begin + (run ^ 1) * width
        low, high = np.minimum(other, end), np.minimum(other + width, end)
        base = low.copy()
        while len(todo := np.flatnonzero(low < high)):
            middle = (low[todo] + high[todo]) // 2
            a, b = order[todo], order[middle]
            same = common_length(hashes, a, b, limit)
            inside = np.minimum(same, limit - 1)
            # Of equal suffixes, those of the left run stay first.
            before = np.where(same < limit, data[b + inside] < data[a + inside], run[todo] % 2 == 1)
            low[todo[before]] = middle[before] + 1
            high[todo[~before]] = middle[~before]
        place = begin + run // 2 * 2 * width + (at - begin) % width + low - base
        merged = np.empty_like(order)
        merged[place] = order
        order, width = merged, 2 * width
    return order


def _repeated_windows(rows: pa.Table, window: int) -> pa.Table:
    """For each stretch of a bucket, the bits of its windows that occur elsewhere."""
    blobs = rows["bytes"].combine_chunks().cast(pa.large_binary())
    bounds = np.frombuffer(blobs.buffers()[1], np.int64)[blobs.offset : blobs.offset + len(blobs) + 1]
    data = np.frombuffer(blobs.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    hashes = PrefixHash(_BYTE_VALUE[data])
    anchor, lead = rows["anchor"].to_numpy(), rows["lead"].to_numpy()
    code = mix(hashes(bounds[:-1], bounds[1:]) + mix(anchor.view(np.uint64) + lead.astype(np.uint64)))
    _, one, number, count = np.unique(code, return_index=True, return_inverse=True, return_counts=True)
    all_repeated = (count > 1) | (np.bincount(number, rows["copied"].to_numpy(zero_copy_only=False)) > 0)

    # Windows of the distinct stretches, by anchor and distance from it. A stretch that is
    # alone with its anchor has nothing to be compared with.
    whole = np.diff(bounds)[one] - window + 1
    group = np.unique(anchor[one], return_inverse=True)[1]
    rivals = np.flatnonzero(np.bincount(group, minlength=1)[group] > 1)
    windows = whole[rivals]
    owner = np.repeat(rivals, windows)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    group = group[owner] * (2 * window) + lead[one][owner] - step + window
    order = np.argsort(group, kind="stable")
    edges = np.flatnonzero(np.diff(group[order], prepend=-1, append=-1))
    size = np.diff(edges)
    keep = np.repeat(size > 1, size)
    order, size = order[keep], size[size > 1]
    end = np.repeat(np.cumsum(size), size)
    begin = end - np.repeat(size, size)
    starts = bounds[one][owner] + step
    window_at = np.zeros(len(data), np.int32)
    window_at[starts] = np.arange(len(starts))
    suffixes = sort_suffixes(data, hashes, starts[order], begin, end, window)
    repeated = all_repeated[owner]
    a, b = suffixes[:-1], suffixes[1:]
    near = (begin[:-1] == begin[1:]) & (hashes(a, a + window) == hashes(b, b + window)) if len(a) else np.zeros(0, bool)
    a, b = a[near], b[near]
    for i in range(0, len(a), 4096):  # the hashes agree; do the bytes?
        x, y = (s[i : i + 4096, None] + np.arange(window) for s in (a, b))
        same = (data[x] == data[y]).all(axis=1)
        repeated[window_at[a[i : i + 4096][same]]] = True
        repeated[window_at[b[i : i + 4096][same]]] = True
    bits = [np.packbits(np.full(n, r)).tobytes() for n, r in zip(whole, all_repeated)]
    for i, r in zip(rivals, np.split(repeated, np.cumsum(windows)[:-1])):
        bits[i] = np.packbits(r).tobytes()
    return pa.table({"part": rows["part"], "stretch": rows["stretch"], "bits": pa.array(bits, pa.binary()).take(pa.array(number))})


def remove_repeated_bytes(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW_BYTES, anchor: int = ANCHOR_BYTES
) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every text: sizes, cuts, and the bytes left."""
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    size = text_bytes(docs, "text")
    groups = docs.withColumn("part", group_number(size, "id", "text", group_bytes=PART_BYTES))
    exchange = KeyExchange(size // (window - anchor) * 2)
    window_exchange = KeyExchange(size)
    buckets = max(1, math.ceil(size / SORT_BYTES))
    schema = docs.selectExpr(
        f"id AS {doc_id}", "0L AS n_bytes", "0L AS n_removed", "0L AS n_spans", "CAST(text AS binary) AS kept"
    ).schema

    def stretches(rows: pa.Table) -> list[tuple[Texts, Stretches]]:
        return [(texts, Stretches(texts, window, anchor)) for texts in slices(rows["text"], TEXT_BYTES)]

    def anchors(rows: pa.Table) -> np.ndarray:
        return np.unique(np.concatenate([np.zeros(0, np.uint64), *(s.key for _, s in stretches(rows))]))

    def anchored(rows: pa.Table, answers: pa.Table) -> tuple[list[tuple[Texts, Stretches]], np.ndarray]:
        """The stretches whose anchor occurs elsewhere, and the hashes of their windows."""
        found = stretches(rows)
        key = np.concatenate([np.zeros(0, np.uint64), *(s.key for _, s in found)])
        keys, number, count = np.unique(key, return_inverse=True, return_counts=True)
        some = (exchange.flags(keys, answers.filter(pc.equal(answers["kind"], "anchors"))) | (count > 1))[number]
        codes, done = [np.zeros(0, np.uint64)], 0
        for texts, runs in found:
            n = len(runs.key)
            runs.keep(some[done : done + n])
            at = runs.windows()
            codes.append(mix(texts.byte_hash(at, at + window)))
            del texts.byte_hash
            done += n
        return found, np.concatenate(codes)

    def chosen(rows: pa.Table, answers: pa.Table) -> tuple:
        """The stretches between windows that occur elsewhere; of equal ones, the first, their number and count."""
        found, codes = anchored(rows, answers)
        keys, number, count = np.unique(codes, return_inverse=True, return_counts=True)
        more = (window_exchange.flags(keys, answers.filter(pc.equal(answers["kind"], "windows"))) | (count > 1))[number]
        done = 0
        for texts, runs in found:
            n = int((runs.last - runs.first + 1).sum())
            runs.trim(texts, more[done : done + n], window)
            done += n
        code = np.concatenate([np.zeros(0, np.uint64), *(s.code for _, s in found)])
        return found, *np.unique(code, return_index=True, return_inverse=True, return_counts=True)[1:]

    def send(key: tuple[pa.Scalar, ...], rows: pa.Table, answers: pa.Table) -> pa.Table:
        found, one, _, count = chosen(rows, answers)
        begins = np.cumsum([0, *(len(s.key) for _, s in found)])
        which = np.searchsorted(begins, one, "right") - 1
        sent = []
        for i, (s, at, copies) in enumerate(zip(which.tolist(), (one - begins[which]).tolist(), count.tolist())):
            texts, runs = found[s]
            code = int(runs.key[at])
            blob = texts.data[runs.first[at] : runs.last[at] + window].tobytes()
            signed = code - (1 << 64) if code >> 63 else code
            sent.append((code * buckets >> 64, key[0].as_py(), i, signed, int(runs.lead[at]), copies > 1, blob))
        types = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.bool_(), pa.binary()]
        columns = zip(*sent) if sent else [[]] * len(types)
        names = ["bucket", "part", "stretch", "anchor", "lead", "copied", "bytes"]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names)

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(rows):
            return schema_table(schema)
        found, _, number, _ = chosen(rows, answers)
        told = answers.filter(pc.equal(answers["kind"], "stretches"))
        bits = dict(zip(told["bucket"].to_pylist(), told["more"].to_pylist()))
        done, columns = 0, [[], [], [], []]
        for texts, runs in found:
            starts = [np.zeros(0, np.int64)]
            for i in range(len(runs.key)):
                n = runs.last[i] - runs.first[i] + 1
                starts.append(runs.first[i] + np.flatnonzero(np.unpackbits(np.frombuffer(bits[number[done + i]], np.uint8), count=n)))
            done += len(runs.key)
            gone = covered(np.concatenate(starts), window, len(texts.data))
            opens = gone & ~np.append(False, gone[:-1])
            opens[texts.bounds[:-1][texts.bounds[:-1] < len(gone)]] = gone[texts.bounds[:-1][texts.bounds[:-1] < len(gone)]]
            left = texts.data[~gone].tobytes()
            ends = np.concatenate([[0], np.cumsum(~gone)])[texts.bounds].tolist()
            columns[0].append(np.diff(texts.bounds))
            for column, marks in zip(columns[1:3], (gone, opens)):
                column.append(np.diff(np.concatenate([[0], np.cumsum(marks)])[texts.bounds]))
            columns[3] += [left[i:j] for i, j in zip(ends, ends[1:])]
        counts = [pa.array(np.concatenate(c), pa.int64()) for c in columns[:3]]
        return pa.table([rows["id"], *counts, pa.array(columns[3], pa.binary())], schema.names)

    def answered(kind: str, answers: DataFrame, number: str = "bucket", bits: str = "more") -> DataFrame:
        return answers.select("part", F.lit(kind).alias("kind"), F.col(number).alias("bucket"), F.col(bits).alias("more"))

    base = run_dir(docs.sparkSession, "suffixes")
    known = write_table(answered("anchors", exchange.shared(groups, "part", anchors)), f"{base}/anchors")
    windows = window_exchange.shared(groups, "part", lambda rows, answers: np.unique(anchored(rows, answers)[1]), known)
    known = known.union(write_table(answered("windows", windows), f"{base}/windows"))
    sent = groups.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(send, _SENT)
    told = sent.groupBy("bucket").applyInArrow(lambda rows: _repeated_windows(rows, window), "part int, stretch int, bits binary")
    answers = known.union(answered("stretches", told, "stretch", "bits"))
    return groups.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(cut, schema)


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, bytes and spans cut, and the SHA-256 of what is left."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
