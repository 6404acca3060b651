"""Reproducible stratified draws and cold-start-safe hold-out splits.

The draw is stratified on the rating: breaks are the distinct values among the
minimum, the three quartiles and the maximum; strata are the right-closed intervals
between consecutive breaks, the first one also holding the minimum. In a stratum of
``n`` rows the ``ceil(n * p)`` rows with the smallest seeded MD5 (see
``functions.hashing.draw_hash``) are drawn.

Ranking a stratum with a window would sort a quarter of the table in one task, so
the draw works on counts instead:

1. count rows per (stratum, first 16 bits of the hash) -- a table of at most
   4 x 65536 rows after map-side combining -- and take running sums over it;
2. every row whose 16-bit bucket lies wholly before or after the cut is decided by
   one broadcast join with that small table;
3. the undecided rows (about 1/65536 of the table) are written and ranked directly
   when they are few (checked first); otherwise they are settled the same way on the
   next hash digits, then on the whole hash, then on the file they are written in,
   each level writing and reading only what the one before left open. So even a huge
   group of identical copies straddling the cut is split across files and never
   ranked in one task.

The rows are hashed and written once; counts, quartile breaks and the cut come
from two columns of that table, and every reader labels rows by a broadcast join
with the cut.

Identical rows hash alike and are interchangeable, so which copies are drawn does
not change the result.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.functions.hashing import draw_hash, hex_prefix_int
from ratingflow.operators.joins import broadcast_if_small
from ratingflow.workspace import run_dir, write_narrow, write_table

# Rows per file of the staged draw; bounds the last ranking step of a copy group.
STAGE_ROWS_PER_FILE = 2_000_000
# So many undecided rows are ranked at once.
DIRECT_ROWS = 1_000_000


def stratum_of(label: str, breaks: list[float]) -> Column:
    """Stratum number, 1 for the interval holding the minimum, counting upward."""
    expr = F.lit(1)
    for b in breaks[1:-1]:
        expr = expr + F.when(F.col(label) > F.lit(b), 1).otherwise(0)
    return expr.cast("int")


def _need(n: Column, p: float) -> Column:
    """ceil(n * p) in decimal arithmetic, so 30 * 0.1 is exactly 3."""
    return F.ceil(n.cast("decimal(20,0)") * F.lit(Decimal(str(p)))).cast("long")


def _cut(counts: DataFrame, groups: list[str], level: str) -> DataFrame:
    """Per (groups, level value): whether all, none or part of its rows are drawn.

    ``counts`` has c (rows) and need (rows to draw from the whole group).
    """
    w_run = Window.partitionBy(*groups).orderBy(level).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = counts.withColumn("cum", F.sum("c").over(w_run))
    before = F.col("cum") - F.col("c")
    return run.select(
        *groups,
        level,
        F.when(F.col("cum") <= F.col("need"), F.lit("all"))
        .when(before >= F.col("need"), F.lit("none"))
        .otherwise(F.lit("part"))
        .alias("state"),
        (F.col("need") - before).alias("rest"),
    )


def _settle(rows: DataFrame, groups: list[str], levels: list[str], path: str) -> DataFrame:
    """Draw ``rest`` rows of each group, in lexicographic order of ``levels``.

    ``rows`` is a written table. Every level but the last narrows it down to the rows
    whose values straddle the cut.
    """
    decided = []
    while len(levels) > 1 and rows.count() > DIRECT_ROWS:
        level, *levels = levels
        counts = rows.groupBy(*groups, level).agg(F.count(F.lit(1)).alias("c"), F.first("rest").alias("need"))
        labelled = write_table(rows.drop("rest").join(_cut(counts, groups, level), groups + [level]), f"{path}_{level}")
        decided.append(labelled.where("state <> 'part'").withColumn("drawn", F.col("state") == "all").drop("state", "rest"))
        rows = labelled.where("state = 'part'").drop("state")
        groups = groups + [level]
    order = Window.partitionBy(*groups).orderBy(*levels)
    out = rows.withColumn("drawn", F.row_number().over(order) <= F.col("rest")).drop("rest")
    for d in decided:
        out = d.unionByName(out)
    return out


def weighted_breaks(counts: DataFrame, label: str, weight: str = "c") -> list[float]:
    """Quartile breaks from a table of (label value, count): exact, interpolated."""
    row = counts.agg(
        F.min(label).alias("lo"),
        F.percentile(F.col(label), [0.25, 0.5, 0.75], F.col(weight)).alias("q"),
        F.max(label).alias("hi"),
    ).first()
    if row is None or row["lo"] is None:
        return []
    return sorted({float(row["lo"]), *(float(q) for q in row["q"]), float(row["hi"])})


def stratified_draw(rows: DataFrame, p: float, seed: int, stage_path: str, label: str = "rating",
                    breaks: list[float] | None = None) -> DataFrame:
    """Mark the seeded stratified sample: adds ``stratum`` and ``drawn`` to every row.

    ``rows`` must hold user_id, item_id, ts and the label. The rows are hashed and
    written once under ``stage_path``; the counts, the quartile breaks and the cut
    are computed from two columns of that table, and the result reads it back with
    the cut broadcast (one row per stratum and 16-bit bucket).
    """
    keep = rows.columns
    # Only the hash's first 16 bits are stored; the few undecided rows recompute it all.
    hashed = rows.withColumn("hash_hi", hex_prefix_int(draw_hash(seed), 1))
    stage = write_table(hashed, stage_path, max_records_per_file=STAGE_ROWS_PER_FILE)

    by_value = write_narrow(stage.groupBy(label, "hash_hi").agg(F.count(F.lit(1)).alias("c")), f"{stage_path}_counts")
    if breaks is None:
        breaks = weighted_breaks(by_value, label)
    stratum = stratum_of(label, breaks)
    counts = by_value.groupBy(stratum.alias("stratum"), "hash_hi").agg(F.sum("c").alias("c"))
    counts = counts.withColumn("need", _need(F.sum("c").over(Window.partitionBy("stratum")), p))
    cut = write_table(_cut(counts, ["stratum"], "hash_hi"), f"{stage_path}_cut")

    positioned = stage.select(
        "*",
        F.xxhash64(F.col("_metadata.file_path")).alias("stage_file"),
        F.col("_metadata.row_index").alias("stage_row"),
    )
    labelled = positioned.withColumn("stratum", stratum).join(F.broadcast(cut), ["stratum", "hash_hi"])
    cols = keep + ["stratum", "drawn"]
    open_rows = (
        labelled.where(F.col("state") == "part").drop("state")
        .withColumn("draw_hash", draw_hash(seed))
        .withColumn("hash_lo", hex_prefix_int("draw_hash", 5))
    )
    open_rows = write_table(open_rows, f"{stage_path}_open")
    levels = ["hash_lo", "draw_hash", "stage_file", "stage_row"]
    resolved = write_table(_settle(open_rows, ["stratum", "hash_hi"], levels, f"{stage_path}_open").select(*cols), f"{stage_path}_resolved")
    decided = labelled.where(F.col("state") != "part").withColumn("drawn", F.col("state") == "all")
    return decided.select(*cols).unionByName(resolved)


def coverage_flags(marked: DataFrame, keys: list[str]) -> DataFrame:
    """Drawn rows with one ``covered_<key>`` flag per key: does an undrawn row share it (null matches null).

    The few values that only drawn rows have are found first, so the rows needn't be shuffled.
    """
    spark = marked.sparkSession
    base = run_dir(spark, "uncovered_keys")
    drawn = marked.where(F.col("drawn"))
    for key in keys:
        flag, value = f"covered_{key}", f"_k_{key}"
        cold = marked.groupBy(F.col(key).alias(value)).agg(F.bool_and("drawn").alias("cold")).where("cold")
        cold = broadcast_if_small(write_narrow(cold.select(value, F.lit(False).alias(flag)), f"{base}/{key}"))
        drawn = drawn.join(cold, drawn[key].eqNullSafe(cold[value]), "left").drop(value)
        drawn = drawn.withColumn(flag, F.coalesce(F.col(flag), F.lit(True)))
    return drawn


def holdout(marked: DataFrame, keys: list[str], cold: str, path: str,
            columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split a marked draw into train and test and write them in one pass.

    A drawn row is test when every key value also occurs among undrawn rows. Other
    drawn rows move to train (``cold="train"``) or are dropped (``cold="drop"``).
    The table at ``path`` is partitioned by ``side``, so ``side=train`` and
    ``side=test`` are the two tables; the returned DataFrames read them. ``columns``
    limits what is written (default: every column but ``drawn``). The rows of an account are
    written together, so sums per account are nearly complete before they are shuffled.
    """
    if cold not in ("train", "drop"):
        raise ValueError(f"cold must be 'train' or 'drop', not {cold!r}")
    cols = columns or [c for c in marked.columns if c != "drawn"]
    flagged = coverage_flags(marked, keys)
    all_covered = F.lit(True)
    for key in keys:
        all_covered = all_covered & F.col(f"covered_{key}")
    drawn_side = F.when(all_covered, F.lit("test")).otherwise(F.lit("train" if cold == "train" else "dropped"))
    sides = (
        marked.where(~F.col("drawn")).select(*cols, F.lit("train").alias("side"))
        .unionByName(flagged.select(*cols, drawn_side.alias("side")))
    )
    if cold == "drop":
        sides = sides.where(F.col("side") != "dropped")
    written = write_narrow(sides.hint("rebalance", "user_id"), path, partition_by=["side"])
    train = written.where(F.col("side") == "train").drop("side")
    test = written.where(F.col("side") == "test").drop("side")
    return train, test
