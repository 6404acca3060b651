"""The trie of conversations that begin alike, to plan what cached prefixes would save.

A node stands for one sequence of opening turns; its members are the conversations that begin
with it. Conversations are sorted by their turns' hashes, so those that begin alike lie together,
and cut into shards. Each shard indexes (position, turn) to a bitset of its conversations; from
the root down, the members of a node intersected with the postings of their next turns give its
children. Nodes that several shards found are then merged by a hash of their turns.

What a node sums over its subtree comes from running totals: the nodes first met by a stretch of
the sorted conversations are exactly those below it, so no level has to wait for another.

A common opening, or one conversation copied many times, spreads over shards like any others.
One conversation is held as 16 bytes per turn by one task.

Defined results: a null role or text is empty; null positions come first, and turns that share a
position are ordered by their hash; a repeated row is one more turn. Turns without a conversation
belong to none and are left out. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.workspace import run_dir, write_table

SHARD_ROWS = 2048
ROOT = bytes(16)
# A conversation's place among all: the task that held it, and its number there.
TASK_BITS = 32

_NODE = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("size", pa.int64()), ("conv_id", pa.int64()),
    ("n_convs", pa.int64()), ("first", pa.int64()), ("last", pa.int64()), ("ends", pa.string()),
])


def _places(bits: int) -> np.ndarray:
    """The positions of a bitset's ones."""
    data = np.frombuffer(bits.to_bytes(bits.bit_length() + 7 >> 3, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(data, bitorder="little"))


def shard_nodes(ids: np.ndarray, paths: list[list[bytes]], sizes: list[list[int]], start: int = 0) -> Iterator[tuple]:
    """All nodes of one shard, given its conversations' ids, turn hashes and turn sizes."""
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ending: dict[int, int] = defaultdict(int)
    for i, path in enumerate(paths):
        for position, turn in enumerate(path):
            postings[position, turn] |= 1 << i
        ending[len(path)] |= 1 << i
    todo = [(ROOT, None, 0, 0, (1 << len(paths)) - 1)]
    while todo:
        node, parent, depth, size, members = todo.pop()
        places, ends = _places(members), members & ending[depth]
        ended = ",".join(map(str, ids[_places(ends)].tolist())) if ends else None
        yield node, parent, depth, size, int(ids[places].min()), len(places), start + int(places[0]), start + int(places[-1]), ended
        left = members & ~ends
        while left:
            i = (left & -left).bit_length() - 1
            turn = paths[i][depth]
            child = members & postings[depth, turn]
            left &= ~child
            todo.append((hashlib.md5(node + turn).digest(), node, depth + 1, sizes[i][depth], child))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of a sorted stream (conv_id, turn hashes, turn sizes), shard by shard."""
    start = TaskContext.get().partitionId() << TASK_BITS
    for batch in batches:
        for i in range(0, batch.num_rows, SHARD_ROWS):
            ids, paths, sizes = batch.slice(i, SHARD_ROWS).columns
            rows = list(zip(*shard_nodes(ids.to_numpy(), paths.to_pylist(), sizes.to_pylist(), start)))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(rows, _NODE)], schema=_NODE)
            start += len(ids)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lists joined by commas, from a stream (node, list) sorted by node and place."""
    node, digest, done = None, None, []
    for batch in batches:
        for key, ends in zip(*(c.to_pylist() for c in batch.columns)):
            if key == node:
                digest.update(b",")
            else:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(ends.encode())
        yield pa.RecordBatch.from_pydict({"node": pa.array([k for k, _ in done], pa.binary()), "ends_sha256": pa.array([d for _, d in done], pa.string())})
        done = []
    if digest:
        yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [digest.hexdigest()]})


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's turns in order, as hashes and text sizes: (conv_id, path, sizes)."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    # The role's length keeps a role's end and a text's beginning apart.
    code = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    hashed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.struct("turn", code.alias("code"), F.octet_length(text).alias("size")).alias("step")
    )
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(None).cast(hashed.schema["step"].dataType).alias("step"))
        hashed = hashed.union(ids)
    steps = hashed.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return steps.select("conv_id", F.col("steps.code").alias("path"), F.col("steps.size").alias("sizes"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of ``turns`` (conv_id, turn, role, text); ids are whole numbers.

    ``conversations`` (conv_id) may add conversations that have no turns. Returns per node:
    node and parent (hashes of their turns; the root's parent is null), conv_id (the smallest
    member), depth, parent_conv_id, n_convs (members), n_children, n_leaves (childless nodes in
    the subtree, itself included), saved_tokens (what caching saves in the subtree: each node's
    text size in bytes for all members but one), and ends_sha256 (of the ids, ascending, of the
    members that end here, joined by commas).
    """
    spark = turns.sparkSession
    base = run_dir(spark, "trie")
    paths = write_table(conversation_paths(turns, conversations), f"{base}/paths")
    lines = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    kinds = "node binary, parent binary, depth long, size long, conv_id long, n_convs long, first long, last long, ends string"
    found = write_table(lines.mapInArrow(_shards, kinds), f"{base}/found")

    merged = found.groupBy("node").agg(
        *(F.first(c).alias(c) for c in ("parent", "depth", "size")), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.min("first").alias("first"), F.max("last").alias("last"),
    )
    nodes = write_table(merged, f"{base}/merged")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    saved = (F.col("n_convs") - 1) * F.col("size")
    nodes = write_table(
        nodes.join(children, "node", "left").withColumns({"n_children": F.coalesce("n_children", F.lit(0)), "saved": saved}), f"{base}/nodes"
    )

    # A subtree's total: everything up to its last member, less everything before the node itself.
    leaf = (F.col("n_children") == 0).cast("long")
    begins = nodes.select("node", F.col("first").alias("place"), "depth", leaf.alias("leaf"), "saved", F.lit(-1).alias("sign"))
    ends = nodes.select("node", F.col("last").alias("place"), F.lit(None), F.lit(0), F.lit(0), F.lit(1))
    events = begins.union(ends).withColumn("task", F.shiftright("place", TASK_BITS))
    totals = begins.groupBy(F.shiftright("place", TASK_BITS).alias("task")).agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    so_far = Window.partitionBy("task").orderBy("place", F.col("depth").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    before = totals.select("task", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("leaf", "saved")))
    running = events.select("node", "task", "sign", *(F.sum(c).over(so_far) - F.when(F.col("sign") < 0, F.col(c)).otherwise(0) for c in ("leaf", "saved")))
    running = running.toDF("node", "task", "sign", "leaf", "saved").join(before, "task", "left")
    sums = running.groupBy("node").agg(
        *(F.sum(F.col("sign") * (F.col(c) + F.coalesce(f"{c}_before", F.lit(0)))).alias(out) for c, out in (("leaf", "n_leaves"), ("saved", "saved_tokens")))
    )

    ending = found.where("ends IS NOT NULL").select("node", "first", "ends").repartition("node").sortWithinPartitions("node", "first")
    digests = ending.select("node", "ends").mapInArrow(_digests, "node binary, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.drop("saved").join(sums, "node").join(digests, "node", "left").join(parents, "parent", "left")
        .select("node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
