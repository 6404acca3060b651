"""Token ids of whole corpora, with every distinct word tokenized once per worker.

Corpora repeat their words, and a byte-pair tokenizer treats each run of letters or of
punctuation alone, so a batch is cut into such runs, only unknown ones go through the
tokenizer, and the ids of all others come from a table kept by the Python worker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ratingflow.llm.texts import PrefixHash, Texts, _BYTE_VALUE, mix, slices

# Known runs are forgotten beyond this number, which takes about 100 MB.
MAX_KNOWN = 2_000_000
# The tokenizer's own results take about a kilobyte per run, so it gets few at a time.
LEARN_RUNS = 2_000

_SPACE, _ALNUM, _MARK, _OTHER = range(4)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[[32, *range(9, 14)]] = _SPACE
_KIND[[b for b in range(128) if chr(b).isalnum()]] = _ALNUM
# An apostrophe may belong to the letters after it, other ASCII marks never do.
_KIND[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'"]] = _MARK
_LOWER = np.array([ord(chr(b).lower()) if b < 128 else b for b in range(256)], np.uint8)


class Vocabulary:
    """A tokenizer that lowers case and drops white space, with the runs it has seen."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Of two that begin alike the tokenizer takes the longer one.
        self.special = re.compile(b"|".join(re.escape(x.encode()) for x in sorted(special, key=len, reverse=True)) or b"(?!)")
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._forget()

    def _forget(self) -> None:
        self.tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # sorted keys, where their ids begin, how many
        self.ids = np.zeros(1 << 20, self.kind)
        self.used = 0

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each key begin, -1 if it is unknown, and how many there are."""
        at, length = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
        for known, begin, size in self.tables:
            place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            hit = known[place] == keys
            at[hit], length[hit] = begin[place[hit]], size[place[hit]]
        return at, length

    def _learn(self, keys: np.ndarray, runs: list[str]) -> None:
        lengths = []
        for i in range(0, len(runs), LEARN_RUNS):
            encoded = [e.ids for e in self.tokenizer.encode_batch(runs[i : i + LEARN_RUNS], add_special_tokens=False)]
            lengths += map(len, encoded)
            ids = np.fromiter(chain.from_iterable(encoded), self.kind)
            if self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), self.kind)])
            self.ids[self.used : self.used + len(ids)] = ids
            self.used += len(ids)
        length = np.array(lengths, np.int32)
        table = keys, self.used - length.sum() + np.cumsum(length) - length, length
        # Tables double in size from the last to the first, so a run is moved few times.
        while self.tables and 2 * len(table[0]) > len(self.tables[-1][0]):
            table = [np.concatenate(x) for x in zip(self.tables.pop(), table)]
            order = np.argsort(table[0])
            table = tuple(x[order] for x in table)
        self.tables.append(table)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text begins; n + 1 entries."""
        starts, ends, codes = _runs(texts, self._special_spans(texts))
        keys, first, number = np.unique(codes, return_index=True, return_inverse=True)
        if sum(len(t[0]) for t in self.tables) > MAX_KNOWN:
            self._forget()
        at, length = self._find(keys)
        new = first[at < 0]
        if len(new):
            data = texts.data.tobytes()
            self._learn(keys[at < 0], [data[i:j].decode() for i, j in zip(starts[new].tolist(), ends[new].tolist())])
            at, length = self._find(keys)
        at, length = at[number], length[number]
        until = np.cumsum(length)
        ids = self.ids[np.repeat(at - (until - length), length) + np.arange(until[-1] if len(until) else 0)]
        return ids, np.concatenate([[0], until])[np.searchsorted(starts, texts.bounds)]

    def _special_spans(self, texts: Texts) -> np.ndarray:
        """Start and end of the strings that the tokenizer keeps whole, such as its end-of-text mark."""
        found = [m.span() for m in self.special.finditer(texts.data.tobytes())]
        spans = np.array(found, np.int64).reshape(-1, 2)
        text = np.searchsorted(texts.bounds, spans[:, 0], "right")
        return spans[spans[:, 1] <= texts.bounds[np.minimum(text, len(texts))]]


def _runs(texts: Texts, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every run that the tokenizer treats alone.

    Runs end at white space, and between ASCII letters or digits and ASCII marks. Runs of
    ASCII alone are hashed in lower case. The spans ``whole`` are runs of their own.
    """
    n = len(texts.data)
    kind = np.full(n + 1, _SPACE, np.uint8)
    kind[:n] = _KIND[texts.data]
    cut = np.ones(n + 1, bool)
    cut[1:] = (kind[1:] != kind[:-1]) & (kind[1:] != _OTHER) & (kind[:-1] != _OTHER) | (kind[1:] == _SPACE) | (kind[:-1] == _SPACE)
    for i, j in whole.tolist():
        cut[i + 1 : j] = False
    cut[whole] = True
    cut[texts.bounds] = True
    edges = np.flatnonzero(cut)
    solid = kind[edges[:-1]] != _SPACE
    starts, ends = edges[:-1][solid], edges[1:][solid]
    foreign = np.concatenate([[0], np.cumsum(texts.data >= 128)])
    mixed = foreign[ends] > foreign[starts]
    step = np.zeros(n + 1, np.int8)
    step[starts[mixed]] += 1
    step[ends[mixed]] -= 1
    data = np.where(np.cumsum(step[:n]) > 0, texts.data, _LOWER[texts.data])
    return starts, ends, mix(PrefixHash(_BYTE_VALUE[data])(starts, ends) + (ends - starts).astype(np.uint64))


@lru_cache(maxsize=2)
def _vocabulary(definition: str) -> Vocabulary:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core already
    return Vocabulary(definition)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of every document, cut into pieces of at most ``capacity``.

    ``tokenizer`` is the path of a tokenizer's JSON file on this machine, ``end`` the id put
    after each document. Returns doc_id, piece (from 0), start (ids before it in the
    document), length, and ids (unsigned 32-bit, little-endian). A null text is empty.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(definition.value)
        for batch in batches:
            done = 0
            for texts in slices(batch.column(1)):
                ids, bounds = vocabulary.encode(texts)
                ids = np.insert(ids.astype("<u4"), bounds[1:], end)
                bounds = bounds + np.arange(len(bounds))
                pieces = -(-np.diff(bounds) // capacity)
                doc = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                until = np.append(bounds[doc] + start, len(ids))
                blobs = pa.Array.from_buffers(
                    pa.large_binary(), len(doc), [None, pa.py_buffer(until * 4), pa.py_buffer(np.ascontiguousarray(ids))]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc + done)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(np.diff(until)), blobs.cast(pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"],
                )
                done += len(texts)

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(encode, f"doc_id {kind}, piece int, start long, length long, ids binary")
