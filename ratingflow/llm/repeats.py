"""Finding keys that occur more than once in a corpus of texts.

Texts are dealt into groups of bounded size. Every group sends its distinct 64-bit keys,
sorted, to buckets that each own one range of the key space; a bucket counts how many
groups sent each key and answers every group with one bit per key. Copies inside a group
are merged before anything is sent, so a key held by a third of all texts reaches its
bucket once per group only, and the answers take an eighth of a byte per key.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text bytes in one group, and key bytes in one bucket: what one task holds at a time.
GROUP_BYTES = 8 << 20
BUCKET_BYTES = 24 << 20

_SENT = "bucket int, part int, keys binary"
_ANSWER = "part int, bucket int, more binary"


def text_bytes(texts: DataFrame, text: str) -> int:
    """Total UTF-8 size of a text column."""
    return texts.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0


def unused_name(df: DataFrame, wish: str) -> str:
    """A column name like ``wish`` that ``df`` doesn't have yet."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def group_number(size: int, *keys: Column | str, group_bytes: int = GROUP_BYTES) -> Column:
    """Deal rows evenly to as many groups as ``size`` bytes of text need."""
    return F.pmod(F.xxhash64(*keys), F.lit(max(1, math.ceil(size / group_bytes)))).cast("int")


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys by byte plane: their leading bytes repeat and compress well."""
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(blob: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(blob, np.uint8).reshape(8, -1).T).view("<u8").ravel()


class KeyExchange:
    """One exchange of about ``n_keys`` keys between groups and buckets."""

    def __init__(self, n_keys: int, bucket_bytes: int = BUCKET_BYTES) -> None:
        buckets = max(1, math.ceil(8 * n_keys / bucket_bytes))
        self.borders = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)

    def _ends(self, keys: np.ndarray) -> list[int]:
        return [0, *np.searchsorted(keys, self.borders).tolist(), len(keys)]

    def shared(self, groups: DataFrame, part: str, keys_of: Callable[..., np.ndarray], told: DataFrame | None = None) -> DataFrame:
        """Ask for the groups of column ``part`` which of their keys other groups have too.

        ``keys_of`` turns a group's rows into its distinct keys in ascending order. The
        result has a row (part, bucket, more) per group and bucket, read by ``flags``. With
        ``told``, ``keys_of`` also gets the rows of that table that have the group's ``part``.
        """

        def packed(key: tuple[pa.Scalar, ...], keys: np.ndarray) -> pa.Table:
            ends = self._ends(keys)
            sent = [(b, _pack(keys[i:j])) for b, (i, j) in enumerate(zip(ends, ends[1:])) if j > i]
            return pa.table({
                "bucket": pa.array([b for b, _ in sent], pa.int32()),
                "part": pa.array([key[0].as_py()] * len(sent), pa.int32()),
                "keys": pa.array([k for _, k in sent], pa.binary()),
            })

        if told is None:
            sent = groups.groupBy(part).applyInArrow(lambda key, rows: packed(key, keys_of(rows)), _SENT)
        else:
            both = groups.groupBy(part).cogroup(told.groupBy("part"))
            sent = both.applyInArrow(lambda key, rows, more: packed(key, keys_of(rows, more)), _SENT)
        return sent.groupBy("bucket").applyInArrow(_count, _ANSWER)

    def flags(self, keys: np.ndarray, answers: pa.Table) -> np.ndarray:
        """For each of a group's sorted keys: does another group have it too?"""
        ends = self._ends(keys)
        more = np.zeros(len(keys), bool)
        for bucket, bits in zip(answers["bucket"].to_pylist(), answers["more"]):
            i, j = ends[bucket], ends[bucket + 1]
            more[i:j] = np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), count=j - i)
        return more


def _count(rows: pa.Table) -> pa.Table:
    """A bucket's answer to every group: which of its keys came from several groups."""
    ends = np.cumsum([len(k.as_buffer()) // 8 for k in rows["keys"]])
    keys = np.empty(ends[-1], np.uint64)
    for end, sent in zip(ends.tolist(), rows["keys"]):
        part = _unpack(sent.as_buffer())
        keys[end - len(part) : end] = part
    order = np.argsort(keys)
    keys = keys[order]
    same = keys[1:] == keys[:-1]
    more = np.zeros(len(keys), bool)
    more[order[1:][same]] = True
    more[order[:-1][same]] = True
    return pa.table({
        "part": rows["part"],
        "bucket": rows["bucket"],
        "more": pa.array([np.packbits(m).tobytes() for m in np.split(more, ends[:-1])], pa.binary()),
    })
