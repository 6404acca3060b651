"""Films liked by the same accounts: exact counts for every pair of films, block by block.

The film-by-film matrix of common accounts is cut into blocks. A task holds one block and
streams the accounts past it, adding one for each pair of films an account likes. Pairs are never
written or shuffled, so an account that likes every film costs no more memory than any other;
what is shuffled is each account's list of films, once for every block it touches. Each block
then keeps the best partners of its films only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.operators.ranking import global_row_number
from ratingflow.workspace import run_dir, write_table

# Films on each side of a block; its counts take 16 MB.
BLOCK_FILMS = 2048
# Pairs counted at a time.
STEP_PAIRS = 1 << 22
# Bytes of lists that a task puts together before it passes them on.
SEND_BYTES = 32 << 20
# Scores are compared in steps of a millionth.
SCORE_STEPS = 1_000_000

_PART = "block long, kind int, left binary, right binary"
_PARTNER = "film long, other long, n_both long, points long"


def _lines(out: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
    block, left, right = zip(*out)
    return pa.RecordBatch.from_arrays(
        [pa.array(block, pa.int64()), pa.array([2] * len(block), pa.int32()), pa.array(left, pa.binary()), pa.array(right, pa.binary())],
        ["block", "kind", "left", "right"],
    )


def _lists(batches: Iterator[pa.RecordBatch], n_blocks: int) -> Iterator[pa.RecordBatch]:
    """Each account's films (film numbers), sent to every block of the matrix where it has a pair.

    All accounts of a batch share a row per block: the films on its two sides, each as the
    account's place in the batch times ``BLOCK_FILMS``, plus the film's place in the block.
    """
    for batch in batches:
        films = batch.column(0)
        account = np.repeat(np.arange(len(films)), np.diff(films.offsets.to_numpy()))
        film = films.flatten().to_numpy()
        sides = []
        for side in range(n_blocks):
            at = film % n_blocks == side
            sides.append(account[at] * BLOCK_FILMS + film[at] // n_blocks)
        out, size = [], 0
        for i, left in enumerate(sides):
            for j, right in enumerate(sides[i:], i):
                if len(left) and len(right):
                    out.append((i * n_blocks + j, left.tobytes(), right.tobytes()))
                    size += left.nbytes + right.nbytes
                if size >= SEND_BYTES:
                    # All blocks together need as many copies of the lists as the matrix has blocks on a side.
                    yield _lines(out)
                    out, size = [], 0
        if out:
            yield _lines(out)


def count_pairs(counts: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add one to ``counts`` for each pair of films that an account has on both sides."""
    order = np.argsort(right // BLOCK_FILMS, kind="stable")
    right = right[order]
    accounts, of = right // BLOCK_FILMS, left // BLOCK_FILMS
    begin, end = np.searchsorted(accounts, of, "left"), np.searchsorted(accounts, of, "right")
    pairs = np.cumsum(end - begin)
    i = 0
    while i < len(left):
        j = max(i + 1, int(np.searchsorted(pairs, (pairs[i - 1] if i else 0) + STEP_PAIRS, "right")))
        n = end[i:j] - begin[i:j]
        place = np.repeat(begin[i:j] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        np.add.at(counts.ravel(), np.repeat(left[i:j] % BLOCK_FILMS, n) * counts.shape[1] + right[place] % BLOCK_FILMS, 1)
        i = j


def _best(counts: np.ndarray, left: np.ndarray, right: np.ndarray, k: int, damping: float) -> tuple[np.ndarray, ...]:
    """(row, column, count, points) of the ``k`` best partners in each row of a block."""
    points = np.floor(counts / (np.sqrt(left[:, None] * right) + damping) * SCORE_STEPS + 0.5).astype(np.int64)
    # Of equal scores the film with the smaller number comes first.
    rank = np.where(counts > 0, points * BLOCK_FILMS + (BLOCK_FILMS - 1 - np.arange(len(right))), -1)
    k = min(k, len(right))
    top = np.argpartition(-rank, k - 1, axis=1)[:, :k]
    row = np.repeat(np.arange(len(left)), k)
    column = top.ravel()
    some = rank[row, column] >= 0
    row, column = row[some], column[some]
    return row, column, counts[row, column], points[row, column]


def _partners(batches: Iterator[pa.RecordBatch], n_blocks: int, k: int, damping: float) -> Iterator[pa.RecordBatch]:
    """Best partners from a stream (block, kind, left, right) sorted by block and kind."""
    now, sizes, counts = None, [], None

    def finished() -> Iterator[pa.RecordBatch]:
        i, j = divmod(now, n_blocks)
        if i == j:
            np.fill_diagonal(counts, 0)
        for a, b, matrix in [(i, j, counts)] + ([(j, i, counts.T)] if i != j else []):
            left, right = (sizes if a == i else sizes[::-1]) if i != j else sizes * 2
            row, column, n, points = _best(matrix, left, right, k, damping)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row * n_blocks + a), pa.array(column * n_blocks + b), pa.array(n), pa.array(points)],
                ["film", "other", "n_both", "points"],
            )

    for batch in batches:
        for block, kind, left, right in zip(*(batch.column(i) for i in range(4))):
            if block.as_py() != now:
                if counts is not None:
                    yield from finished()
                now, sizes, counts = block.as_py(), [], None
            left = np.frombuffer(left.as_buffer(), np.int64)
            if kind.as_py() < 2:
                sizes.append(left)  # how many accounts like each film of this side
                continue
            if counts is None:
                counts = np.zeros((len(sizes[0]), len(sizes[-1])), np.int64)
            count_pairs(counts, left, np.frombuffer(right.as_buffer(), np.int64))
    if counts is not None:
        yield from finished()


def _packed(numbers: np.ndarray) -> bytes:
    return np.ascontiguousarray(numbers, np.int64).tobytes()


def _side_sizes(batches: Iterator[pa.RecordBatch], n_blocks: int) -> Iterator[pa.RecordBatch]:
    """Send the film sizes of each side (side, sizes) to every block it belongs to."""
    for batch in batches:
        out = []
        for side, sizes in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            data = _packed(np.array(sizes))
            out += [(side * n_blocks + j, 0, data) for j in range(side, n_blocks)]
            out += [(i * n_blocks + side, 1, data) for i in range(side)]
        block, kind, data = zip(*out) if out else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(block, pa.int64()), pa.array(kind, pa.int32()), pa.array(data, pa.binary()), pa.nulls(len(out), pa.binary())],
            ["block", "kind", "left", "right"],
        )


def common_partners(likes: DataFrame, k: int, damping: float) -> DataFrame:
    """For each film of ``likes`` (user_id, item_id) the ``k`` films most often liked with it.

    Repeated rows count once. A pair liked by n_both accounts scores
    n_both / (sqrt(n(a) * n(b)) + ``damping``). Returns item_id, rank, other_item_id, n_both, score.
    """
    spark = likes.sparkSession
    base = run_dir(spark, "partners")
    likes = write_table(likes.select("user_id", "item_id").distinct(), f"{base}/likes")
    films = likes.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    films = write_table(global_row_number(films, [F.col("item_id")], "number").withColumn("number", F.col("number") - 1), f"{base}/films")
    n_blocks = -(-films.count() // BLOCK_FILMS) or 1
    side: Column = F.col("number") % n_blocks

    # A side's films in the order of their places, as number = place * n_blocks + side.
    sides = films.groupBy(side.alias("side")).agg(F.sort_array(F.collect_list(F.struct("number", "n"))).alias("films")).select("side", "films.n")
    sizes = sides.mapInArrow(lambda b: _side_sizes(b, n_blocks), _PART)
    lists = likes.join(films.select("item_id", "number"), "item_id").groupBy("user_id").agg(F.collect_list("number").alias("films"))
    lines = sizes.union(lists.select("films").mapInArrow(lambda b: _lists(b, n_blocks), _PART))
    lines = lines.repartition("block").sortWithinPartitions("block", "kind")
    found = write_table(lines.mapInArrow(lambda b: _partners(b, n_blocks, k, damping), _PARTNER), f"{base}/found")

    best = Window.partitionBy("film").orderBy(F.desc("points"), F.asc("other"))
    top = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    a, b = (films.select(F.col("number").alias(c), F.col("item_id").alias(i), F.col("n").alias(f"n_{c}")) for c, i in (("film", "item_id"), ("other", "other_item_id")))
    score = F.col("n_both") / (F.sqrt(F.col("n_film").cast("double") * F.col("n_other")) + F.lit(float(damping)))
    return top.join(a, "film").join(b, "other").select("item_id", F.col("rank").cast("int").alias("rank"), "other_item_id", "n_both", score.alias("score"))
