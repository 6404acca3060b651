"""Short codes for embeddings: each part of a vector is replaced by its nearest codebook entry.

Codebooks are fitted by a few rounds of moving every entry to the mean of the parts nearest to
it. All arithmetic is on integers, so codebooks and codes don't depend on the order of rows or
on how Spark deals them out.

The parts at one position are sorted along a Hilbert curve, so neighbours resemble each other,
and cut into flat blocks. A block stores its parts end to end, the smallest and largest value
of each component (its box) and the parts' sum. In each round the distances from the box to all
entries tell which entries can be nearest to any part of the block, and only those are compared.
If a single entry is left, the block's sum is all that is needed; this makes copies cheap.

Defined results: a vector that is null or empty, or holds a null or a value that isn't finite, is
left out, as is one of another length than the vector with the smallest id. Values beyond the
range of the integers used are cut to it. Repeated rows are coded like any others; of equal ids,
the smaller vector enters the first codebook first, null ids last. With fewer vectors than
entries there are as many entries as vectors. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm.vectors import flat, unflat
from ratingflow.workspace import run_dir, write_table

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
BLOCK_ROWS = 128
HILBERT_BITS = 4  # per component
# Squared distances of up to 8,000 such components fit 64 bits.
LARGEST = 1 << 24

_BLOCK = "part int, low binary, high binary, total binary, rows binary, parts binary"


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve through a grid, as rows of bytes in lexicographic order.

    ``cells`` has a row per point and a column per dimension, with values below 2^``bits``.
    """
    x = cells.T.astype(np.int64)
    for level in reversed(range(1, bits)):  # turn each subcube so that the curve runs on across its border
        below = (1 << level) - 1
        for axis in x:
            upper = (axis >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(upper, below, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros_like(x[0])
    for level in range(1, bits):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    planes = np.stack([x >> level & 1 for level in reversed(range(bits))])  # bit, dimension, point
    return np.packbits(planes.reshape(-1, x.shape[1]).astype(np.uint8), axis=0).T


def _parts(batches: Iterator[pa.RecordBatch], n_parts: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """Every part of every vector (row, integers), with its place on the curve."""
    for batch in batches:
        vectors = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
        for part, values in enumerate(np.split(vectors, n_parts, axis=1)):
            cells = (values.astype(np.int64) - low) * (1 << HILBERT_BITS) // (high - low + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(values), part, np.int32)), flat(hilbert_places(cells, HILBERT_BITS)), batch.column(0), flat(values)],
                ["part", "place", "row", "integers"],
            )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a sorted stream (part, row, integers) into flat blocks."""
    for batch in batches:
        part, row = (batch.column(i).to_numpy() for i in (0, 1))
        values = unflat(batch.column(2), np.int32)
        out = []
        for p in np.unique(part):
            at = np.flatnonzero(part == p)
            for i in range(at[0], at[-1] + 1, BLOCK_ROWS):
                block = values[i : min(i + BLOCK_ROWS, at[-1] + 1)]
                out.append((int(p), block.min(axis=0).tobytes(), block.max(axis=0).tobytes(), block.sum(axis=0, dtype=np.int64).tobytes(),
                            row[i : i + len(block)].tobytes(), block.tobytes()))
        names = ["part", "low", "high", "total", "rows", "parts"]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "part" else pa.binary()) for n, c in zip(names, zip(*out))], names)


def shortlist(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The entries that can be nearest to a point of the box, in order."""
    under, over = low - entries, entries - high
    nearest = (np.maximum(np.maximum(under, over), 0) ** 2).sum(axis=1)
    furthest = (np.maximum(-under, -over) ** 2).sum(axis=1)
    return np.flatnonzero(nearest <= furthest.min())


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the first of its nearest entries, and the squared distance; exact on integers."""
    largest = max(int(np.abs(points).max()), int(np.abs(entries).max()))
    # Floating point is faster, and exact while every sum stays below 2^53.
    kind = np.float64 if 4 * points.shape[1] * largest**2 < 1 << 53 else np.int64
    x, c = points.astype(kind), entries.astype(kind)
    distances = (c * c).sum(axis=1) - 2 * (x @ c.T)
    code = distances.argmin(axis=1)
    return code, (distances[np.arange(len(x)), code] + (x * x).sum(axis=1)).astype(np.int64)


def _each_block(batch: pa.RecordBatch, codebooks: np.ndarray):
    """(part, sum, rows, parts, shortlist) of every block."""
    for part, low, high, total, rows, parts in zip(batch.column(0).to_pylist(), *(batch.column(i) for i in range(1, 6))):
        low, high = (np.frombuffer(x.as_buffer(), np.int32).astype(np.int64) for x in (low, high))
        points = np.frombuffer(parts.as_buffer(), np.int32).reshape(-1, len(low))
        yield part, np.frombuffer(total.as_buffer(), np.int64), np.frombuffer(rows.as_buffer(), np.int64), points, shortlist(low, high, codebooks[part])


def _sums(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number and sum of the parts nearest to each entry, one row per entry that has any."""
    counts, sums = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
    for batch in batches:
        for part, total, rows, points, near in _each_block(batch, codebooks):
            if len(near) == 1:
                counts[part, near[0]] += len(rows)
                sums[part, near[0]] += total
            else:
                code = near[nearest_entries(points, codebooks[part, near])[0]]
                np.add.at(counts[part], code, 1)
                np.add.at(sums[part], code, points)
    part, entry = np.nonzero(counts)
    found = sums[part, entry]
    offsets = np.arange(len(part) + 1, dtype=np.int32) * codebooks.shape[2]
    yield pa.RecordBatch.from_arrays(
        [pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(counts[part, entry]),
         pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))],
        ["part", "entry", "n", "total"],
    )


def _codes(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, _, rows, points, near in _each_block(batch, codebooks):
            code, error = nearest_entries(points, codebooks[part, near])
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), pa.array(np.full(len(rows), part, np.int32)), pa.array(near[code].astype(np.int32)), pa.array(error)],
                ["row", "part", "entry", "error"],
            )


def compress_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
    entries: int = ENTRIES, rounds: int = ROUNDS, scale: float = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """Code every vector, and return the codes and the codebooks (part, entry, component).

    The codes have the columns of ``vectors`` without ``vector``, and code (two hex digits per
    part) and code_error (the squared distance to what the code stands for, in units of 1 / scale).
    ``parts`` must divide the vectors' length.
    """
    spark = vectors.sparkSession
    base = run_dir(spark, "codes")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST))).cast("int"))
    others = F.struct(*(c for c in vectors.columns if c.lower() != vector.lower()))
    kept = write_table(
        vectors.where(sound & (F.size(vector) > 0))
        .select(F.monotonically_increasing_id().alias("row"), others.alias("others"), whole.alias("integers")),
        f"{base}/integers",
    )
    first_id = F.col(f"others.{vec_id}")
    order = [first_id.isNull(), first_id, F.col("integers")]
    first = kept.orderBy(*order).limit(1).select("integers").collect()
    if not first:
        none = F.lit(None)
        return kept.select("others.*", none.cast("string").alias("code"), none.cast("long").alias("code_error")), np.zeros((parts, 0, 0), np.int64)
    length = len(first[0].integers)
    if length % parts:
        raise ValueError(f"vectors of length {length} can't be cut into {parts} equal parts")
    kept = kept.where(F.size("integers") == length)
    start = np.array([r.integers for r in kept.orderBy(*order).limit(entries).select("integers").collect()], np.int64)
    codebooks = np.stack(np.split(start, parts, axis=1))

    low, high = kept.agg(F.min(F.array_min("integers")), F.max(F.array_max("integers"))).first()
    cut = kept.select("row", "integers").mapInArrow(lambda b: _parts(b, parts, low, high), "part int, place binary, row long, integers binary")
    order = ["part", "place", "row"]
    lines = cut.repartitionByRange(*order).sortWithinPartitions(*order).select("part", "row", "integers")
    blocks = write_table(lines.mapInArrow(_blocks, _BLOCK), f"{base}/blocks")
    for _ in range(rounds):
        found = blocks.mapInArrow(lambda b, c=codebooks: _sums(b, c), "part int, entry int, n long, total array<long>")
        totals = [F.sum(F.col("total")[i]) for i in range(length // parts)]
        codebooks = codebooks.copy()
        for part, entry, n, *total in found.groupBy("part", "entry").agg(F.sum("n"), *totals).collect():
            codebooks[part, entry] = np.array(total) // n

    coded = blocks.mapInArrow(lambda b: _codes(b, codebooks), "row long, part int, entry int, error long")
    digits = [F.lpad(F.lower(F.hex(F.max(F.when(F.col("part") == p, F.col("entry"))))), 2, "0") for p in range(parts)]
    coded = coded.groupBy("row").agg(F.concat(*digits).alias("code"), F.sum("error").alias("code_error"))
    return kept.select("row", "others").join(coded, "row").select("others.*", "code", "code_error"), codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each and of its label as a whole."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    codes, codebooks = compress_vectors(embeddings)
    codes = write_table(codes, run_dir(spark, "coded"))
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("code_error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", F.col("code_error").alias("error"), "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    )
