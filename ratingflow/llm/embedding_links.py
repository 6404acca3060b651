"""Near-duplicate embeddings, found by sorting along random projections.

Every vector gets a few keys, each the signs of its projections on 32 random directions. In
one pass per key the vectors are sorted by it, so vectors that point the same way come to lie
near each other, and every vector is compared with the ones just before it. Passes use other
directions, so a pair that one pass keeps apart, or that a border between two tasks divides,
meets in another. Passes carry the vectors in one byte per component and allow for what the
rounding may hide; whatever they find is then checked in double precision.

Vectors that the passes connect form a candidate class, and links are counted inside classes.
Members within half the threshold's angle of the class's mean direction are all linked to each
other, so a class of near copies is counted without comparing its pairs, however large it is.
Only the members further out are compared with the whole class, in blocks. The work of these
blocks grows with the number of such members times the size of their class.

Defined results: a vector that is null, empty or zero, or holds a null or a value that isn't
finite, links with nothing, nor does one without a label. Vectors of different lengths don't
link. Repeated rows are vectors of their own that link with each other; where ids repeat or are
missing, one row of each component is still kept. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm.components import connected_components
from ratingflow.llm.vectors import flat, matrices, unflat
from ratingflow.workspace import run_dir, write_table

MIN_COSINE = 0.93
PASSES = 10
KEY_BITS = 32
# A vector is compared with at least this many before it in each pass, and at most twice as many.
WINDOW = 512
# Rows on each side of one block of exact comparisons.
BLOCK = 2048
SEED = 7

_SKETCH = "row long, label_code long, length int, keys array<long>, code binary, scale float, lost float"
_FOUND = "row long, n long, other long"


def unit(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; none may be zero."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)  # squares of huge or tiny values stay in range
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _directions(length: int, passes: int) -> np.ndarray:
    return np.random.default_rng([SEED, length]).standard_normal((length, passes * KEY_BITS))


def _sketches(batches: Iterator[pa.RecordBatch], passes: int) -> Iterator[pa.RecordBatch]:
    """Each vector's sort keys, its one-byte components, and how far those may be off."""
    for batch in batches:
        for at, matrix in matrices(batch.column(2)):
            some = matrix.any(axis=1)
            at, units = at[some], unit(matrix[some])
            if not len(at):
                continue
            signs = (units @ _directions(units.shape[1], passes) > 0).reshape(len(at), passes, KEY_BITS)
            keys = np.packbits(signs, axis=2).view(">u4").astype(np.int64).reshape(-1)
            scale = np.abs(units).max(axis=1) / 127
            code = np.rint(units / scale[:, None]).astype(np.int8)
            lost = np.sqrt(((units - code * scale[:, None]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)),
                 pa.array(np.full(len(at), units.shape[1], np.int32)),
                 pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * passes, pa.array(keys)),
                 flat(code), pa.array(scale.astype(np.float32)), pa.array(lost.astype(np.float32))],
                ["row", "label_code", "length", "keys", "code", "scale", "lost"],
            )


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few edges that connect the same nodes as all edges (a, b): each node with its component's first."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    first, before = np.arange(len(nodes)), None
    while before is None or (first != before).any():
        before = first.copy()
        low = np.minimum(first[left], first[right])
        np.minimum.at(first, left, low)
        np.minimum.at(first, right, low)
        first = first[first]
    moved = first != np.arange(len(nodes))
    return nodes[moved], nodes[first[moved]]


def _neighbours(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Connect similar vectors among neighbours of a sorted stream (length, pass, label_code, row, lost, scale, code)."""
    last = None
    for batch in batches:
        lengths, *columns = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(6))
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            whole = unflat(batch.column(6).slice(at[0], len(at)), np.int8)
            for i in range(0, len(at), WINDOW):
                part = [c[at[i : i + WINDOW]] for c in columns]
                part.append(whole[i : i + WINDOW] * part.pop()[:, None])
                both = part
                if last is not None and last[4].shape[1] == part[4].shape[1]:
                    both = [np.concatenate(x) for x in zip(last, part)]
                # What rounding may have taken from the cosine is added to it.
                lost = part[3][:, None] * (1 + both[3]) + both[3] + 1e-5
                near = part[4] @ both[4].T + lost >= least
                x, y = np.nonzero(near)
                met = (part[2][x] != both[2][y]) & (part[0][x] == both[0][y]) & (part[1][x] == both[1][y])
                a, b = forest(part[2][x[met]], both[2][y[met]])
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
                last = [c[-WINDOW:] for c in both]


def candidate_edges(vectors: DataFrame, passes: int = PASSES, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Edges (a, b) that connect rows of ``vectors`` (row, label_code, vector) that may be similar."""
    spark = vectors.sparkSession
    sketches = write_table(vectors.mapInArrow(lambda b: _sketches(b, passes), _SKETCH), run_dir(spark, "sketches"))
    order = ["length", "pass", "label_code", "key", "row"]
    every = sketches.select("*", F.posexplode("keys").alias("pass", "key")).drop("keys")
    lines = every.repartitionByRange(*order).sortWithinPartitions(*order)
    lines = lines.select("length", "pass", "label_code", "row", "lost", "scale", "code")
    return lines.mapInArrow(lambda b: _neighbours(b, min_cosine), "a long, b long")


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, matrix in matrices(batch.column(2)):
            units = unit(matrix)
            offsets = np.arange(len(at) + 1, dtype=np.int32) * matrix.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(pa.array(at)) for i in (0, 1)), pa.ListArray.from_arrays(offsets, pa.array(units.ravel()))],
                ["row", "class", "unit"],
            )


def _dot(a: Column | str, b: Column | str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _compared(cell: pa.Table, least: float) -> pa.Table:
    """Exact links between the rows that ask and all rows, for every block in the cell."""
    cell = cell.sort_by([("class", "ascending"), ("block", "ascending"), ("slice", "ascending")])
    keys = np.stack([cell[k].to_numpy() for k in ("class", "block", "slice")])
    starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
    row, asks, near_mean = (cell[k].to_numpy(zero_copy_only=False) for k in ("row", "asks", "near_mean"))
    found = [(np.zeros(0, np.int64),) * 3]
    for i, j in zip(starts.tolist(), [*starts[1:].tolist(), len(row)]):
        units = cell["unit"].slice(i, j - i).combine_chunks()
        units = units.flatten().to_numpy().reshape(j - i, -1)
        ask, all_ = np.flatnonzero(asks[i:j]), np.flatnonzero(~asks[i:j])
        rows, others = row[i:j][ask], row[i:j][all_]
        linked = (units[ask] @ units[all_].T >= least) & (rows[:, None] != others)
        x, y = np.nonzero(linked)
        found.append((rows, linked.sum(axis=1), rows))
        # A row that asks counts its links itself; the others learn of them here.
        inner = near_mean[i:j][all_]
        found.append((others[inner], linked[:, inner].sum(axis=0), others[inner]))
        a, b = forest(rows[x], others[y])
        found.append((a, np.zeros(len(a), np.int64), b))
    row, n, other = (np.concatenate(x) for x in zip(*found))
    some = (n > 0) | (row != other)
    return pa.table({"row": row[some], "n": n[some].astype(np.int64), "other": other[some]})


def count_links(members: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Exact links inside classes: rows (row, n, other), where n sums to a row's links and (row, other) connect them.

    ``members`` has row, class and vector; a class holds vectors of one length.
    """
    spark = members.sparkSession
    base = run_dir(spark, "links")
    units = write_table(members.select("row", "class", "vector").mapInArrow(_units, "row long, class long, unit array<double>"), f"{base}/units")
    means = units.groupBy("class").agg(vector_to_array(Summarizer.mean(array_to_vector("unit"))).alias("mean"))
    means = write_table(means, f"{base}/means")  # a table of its own, so that Spark can split a large class in the join
    # Two vectors within half the angle of a third are within the angle of each other.
    half = math.cos(math.acos(min_cosine) / 2) + 1e-9
    near_mean = _dot("unit", "mean") >= half * F.sqrt(_dot("mean", "mean"))
    placed = write_table(units.join(means, "class").select("row", "class", "unit", near_mean.alias("near_mean")), f"{base}/placed")
    inner = F.when(F.col("near_mean"), F.col("row"))
    classes = placed.groupBy("class").agg(F.count(F.lit(1)).alias("n"), F.count(inner).alias("n_inner"), F.min(inner).alias("first"))
    blocks = F.ceil((F.col("n") - F.col("n_inner")) / BLOCK).cast("int")
    classes = write_table(
        classes.select("class", "n_inner", "first", blocks.alias("blocks"), F.ceil(F.col("n") / BLOCK).cast("int").alias("slices"), "n"),
        f"{base}/classes",
    )
    close = placed.where("near_mean").join(classes, "class").select("row", (F.col("n_inner") - 1).alias("n"), F.col("first").alias("other"))

    apart = placed.join(classes.where("blocks > 0").select("class", "blocks", "slices"), "class")
    of = lambda parts: F.pmod(F.xxhash64("row"), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    asking = apart.where("NOT near_mean").select("*", F.lit(True).alias("asks"), of("blocks").alias("block"), every("slices").alias("slice"))
    asked = apart.select("*", F.lit(False).alias("asks"), of("slices").alias("slice"), every("blocks").alias("block"))
    sent = classes.agg(F.sum(F.col("n") * F.col("blocks") + (F.col("n") - F.col("n_inner")) * F.col("slices"))).first()[0] or 0
    cell = F.pmod(F.xxhash64("class", "block", "slice"), F.lit(math.ceil(sent / BLOCK) or 1))
    compared = (
        asking.unionByName(asked).select(cell.alias("cell"), "class", "block", "slice", "row", "asks", "near_mean", "unit")
        .groupBy("cell").applyInArrow(lambda rows: _compared(rows, min_cosine), _FOUND)
    )
    return write_table(close.union(compared), f"{base}/found")


def linked_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
    min_cosine: float = MIN_COSINE, passes: int = PASSES,
) -> DataFrame:
    """Each vector's links to others of its label, and the component that links connect.

    Returns ``vec_id``, n_links, component_id (the component's smallest id) and kept (true for
    one row of each component, that with the smallest id).
    """
    spark = vectors.sparkSession
    rows = write_table(
        vectors.select(F.monotonically_increasing_id().alias("row"), F.col(vec_id).alias("id"), F.col(label).alias("label"),
                       F.col(vector).alias("vector")),
        run_dir(spark, "vectors"),
    )
    labelled = rows.where("label IS NOT NULL").select("row", F.xxhash64("label").alias("label_code"), "vector")
    edges = candidate_edges(labelled, passes, min_cosine)
    classes = connected_components(edges).select(F.col("node").alias("row"), F.col("component").alias("class"))
    found = count_links(classes.join(rows, "row"), min_cosine)
    links = found.groupBy("row").agg(F.sum("n").alias("n_links"))
    components = connected_components(found.select(F.col("row").alias("a"), F.col("other").alias("b")))
    named = rows.select("row", "id").join(components.withColumnRenamed("node", "row"), "row")
    first = F.min(F.struct(F.col("id").isNull(), F.col("id").alias("id"), F.col("row").alias("row")))
    firsts = named.groupBy("component").agg(first.alias("first"))
    grouped = named.join(firsts, "component").select("row", "first").join(links, "row")
    return rows.select("row", "id").join(grouped, "row", "left").select(
        F.col("id").alias(vec_id),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
    )


def duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between the embeddings of a label with a cosine of 0.93 or more."""
    return linked_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
