"""Cross-validation of additive models: the fits of all folds and penalties from one shuffle per key.

The models are those of ``operators.effects``: three effects in sequence, each fold's model on the rows
of the other folds. The first effect follows from counts and sums per fold. Then the rows of each value of
the second key meet once, which gives its effects and what they leave of every row, so no table of effects
at every penalty is shuffled or written. What is left is summed up by the third key, whose values are
few; squared errors follow from these sums: sum((e - b)^2) = sum(e^2) - 2 b sum(e) + n b^2.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.effects import HEAVY_SHARE, MAX_BROADCAST_BYTES, join_effects
from ratingflow.operators.nearest import snap
from ratingflow.workspace import write_narrow

# The rows of a second key's value with more rows than this aren't brought into one task.
MANY_ROWS = 50_000


@dataclass
class FoldModels:
    """What the models of all folds have in common; ``means`` are the mean labels outside each fold."""
    folds: list[int]
    means: list[float]
    lambdas: np.ndarray

    def left(self, rows: pa.Table, i: int) -> np.ndarray:
        """What mean and first effect of model ``i`` leave of the rows' labels, at every penalty."""
        n, gap = (_numbers(rows, f"{c}_{i}")[:, None] for c in ("n", "gap"))
        return _numbers(rows, "label")[:, None] - self.means[i] - np.nan_to_num(gap * (n / (n + self.lambdas)))

    def sums(self, rows: pa.Table, i: int, left: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and sums of the rows that model ``i`` is fitted on, for each run of equal keys."""
        fitted = _numbers(rows, "fold") != self.folds[i]
        return np.add.reduceat(fitted.astype(np.int64), starts), np.add.reduceat(left * fitted[:, None], starts, axis=0)


def _numbers(rows: pa.Table, column: str) -> np.ndarray:
    return rows.column(column).to_numpy().astype(float)


def _starts(rows: pa.Table) -> np.ndarray:
    """Where runs of equal keys begin; nulls are equal."""
    code = rows.column("key").combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
    return np.flatnonzero(np.r_[True, code[1:] != code[:-1]])


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by key, cut so that no key is in two of them."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rest = rows if rest is None else pa.concat_tables([rest, rows])
        last = int(_starts(rest)[-1]) if len(rest) else 0
        if last:
            yield rest.slice(0, last)
            rest = rest.slice(last)
    if rest is not None and len(rest):
        yield rest


def _key_sums(batches: Iterator[pa.RecordBatch], models: FoldModels) -> Iterator[pa.RecordBatch]:
    """(key, model, n, sums) for the keys of every batch."""
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        starts = _starts(rows)
        keys = rows.column("key").combine_chunks().take(pa.array(starts))
        for i in range(len(models.folds)):
            n, sums = models.sums(rows, i, models.left(rows, i), starts)
            yield pa.RecordBatch.from_arrays([keys, pa.array([i] * len(n), pa.int32()), pa.array(n), pa.array(list(sums))], ["key", "model", "n", "sums"])


def _errors(batches: Iterator[pa.RecordBatch], models: FoldModels, known: dict | None) -> Iterator[pa.RecordBatch]:
    """(model, held, last, n, e, q): number, sums and sums of squares of what two effects leave, for the whole task.

    ``known`` has the sums of keys whose rows are spread over tasks.
    """
    total: dict[tuple, np.ndarray] = {}
    values_type = None
    tables = _whole_keys(batches) if known is None else (pa.Table.from_batches([b]) for b in batches if len(b))
    for rows in tables:
        starts = _starts(rows)
        run = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(rows)]))
        last = rows.column("last").combine_chunks().dictionary_encode(null_encoding="encode")
        values_type = last.type.value_type
        values, fold = last.dictionary.to_pylist(), _numbers(rows, "fold")
        for i, of in enumerate(models.folds):
            e = models.left(rows, i)
            if known is None:
                n, sums = models.sums(rows, i, e, starts)
            else:
                found = [known[k, i] for k in rows.column("key").take(pa.array(starts)).to_pylist()]
                n, sums = np.array([f[0] for f in found]), np.array([f[1] for f in found])
            # A key without rows to fit on has no effect.
            e -= (sums / np.where(n[:, None] > 0, n[:, None] + models.lambdas, 1.0))[run]
            group = 2 * last.indices.to_numpy() + (fold == of)
            order = np.argsort(group, kind="stable")
            group, e = group[order], e[order]
            begin = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            n = np.diff(np.r_[begin, len(group)])[:, None]
            parts = np.hstack([n, np.add.reduceat(e, begin, axis=0), np.add.reduceat(e * e, begin, axis=0)])
            for g, part in zip(group[begin], parts):
                key = (i, bool(g % 2), values[g // 2])
                total[key] = total[key] + part if key in total else part
    if total:
        model, held, last = zip(*total)
        sums = np.array(list(total.values()))
        e, q = np.hsplit(sums[:, 1:], 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array(model, pa.int32()), pa.array(held), pa.array(last, values_type), pa.array(sums[:, 0].astype(np.int64)), pa.array(list(e)), pa.array(list(q))],
            ["model", "held", "last", "n", "e", "q"],
        )


def fold_errors(rows: DataFrame, keys: list[str], lambdas: list[float], out_dir: str, fold: str = "fold",
                label: str = "rating") -> list[float]:
    """RMSE at every penalty over all ``rows``, each predicted by the model of the other folds.

    ``keys`` are the key columns of the three effects; values of the last one are snapped to the nearest
    value that the model knows. Missing effects count 0.
    """
    first, second, last = keys
    rows = rows.select(F.col(first).alias("first"), F.col(second).alias("key"), F.col(last).alias("last"), F.col(label).alias("label"), F.col(fold).alias("fold"))
    totals = {r[0]: (r[1], r[2]) for r in rows.groupBy("fold").agg(F.count(F.lit(1)), F.sum("label")).collect()}
    n_rows, total = (sum(t[i] for t in totals.values()) for i in (0, 1))
    if len(totals) < 2:
        raise ValueError("cross-validation needs rows in two folds or more")
    folds = sorted(totals)
    means = [(total - totals[f][1]) / (n_rows - totals[f][0]) for f in folds]
    models = FoldModels(folds, means, np.array(lambdas, float))
    each = range(len(folds))

    # First effect: each fold's number of rows and mean label in the other folds.
    own = [F.count_if(F.col("fold") == f).alias(f"c_{i}") for i, f in enumerate(folds)]
    own += [F.coalesce(F.sum(F.when(F.col("fold") == f, F.col("label"))), F.lit(0.0)).alias(f"t_{i}") for i, f in enumerate(folds)]
    effects = rows.groupBy(F.col("first").alias("k")).agg(*own)
    count, every = (sum(F.col(f"{c}_{i}") for i in each) for c in "ct")
    rest = [F.nullif(count - F.col(f"c_{i}"), F.lit(0)) for i in each]
    gaps = [((every - F.col(f"t_{i}")) / rest[i] - means[i]).alias(f"gap_{i}") for i in each]
    effects = write_narrow(effects.select("k", count.alias("count"), *(rest[i].alias(f"n_{i}") for i in each), *gaps), f"{out_dir}/first")
    values = [f"{c}_{i}" for i in each for c in ("n", "gap")]
    small = effects.count() * (8 * len(values) + 32) <= MAX_BROADCAST_BYTES

    def with_first(part: DataFrame) -> DataFrame:
        return join_effects(part, "first", effects, "k", values, "count", HEAVY_SHARE * n_rows, small).drop("first")

    # Second effect. The sums of keys with very many rows are made in parts.
    many = rows.groupBy(F.col("key").alias("k")).agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > MANY_ROWS)
    many = write_narrow(many.select("k", F.lit(True).alias("many")), f"{out_dir}/many")
    marked = rows.join(F.broadcast(many), rows["key"].eqNullSafe(many["k"]), "left").drop("k")
    spread, light = with_first(marked.where("many").drop("many")), marked.where("many IS NULL").drop("many")
    # A small table is joined after the shuffle, so that rows are narrow in it.
    light = with_first(light.repartition("key")) if small else with_first(light).repartition("key")

    key_type, last_type = (rows.schema[c].dataType.simpleString() for c in ("key", "last"))
    sums = spread.mapInArrow(lambda b: _key_sums(b, models), f"key {key_type}, model int, n long, sums array<double>")
    slots = range(len(lambdas))
    sums = sums.groupBy("key", "model").agg(F.sum("n"), F.array(*(F.sum(F.col("sums")[j]) for j in slots)))
    known = {(r[0], r[1]): (r[2], np.array(r[3])) for r in sums.collect()}

    # Third effect and errors, from sums over its values.
    schema = f"model int, held boolean, last {last_type}, n long, e array<double>, q array<double>"
    parts = light.sortWithinPartitions("key").mapInArrow(lambda b: _errors(b, models, None), schema)
    if known:
        parts = parts.unionByName(spread.mapInArrow(lambda b: _errors(b, models, known), schema))
    left = parts.groupBy("model", "held", "last").agg(
        F.sum("n").alias("n"), *(F.sum(F.col(c)[j]).alias(f"{c}{j}") for c in "eq" for j in slots)
    )
    left = write_narrow(left, f"{out_dir}/left")

    squares = np.zeros(len(lambdas))
    for i in each:
        held, fitted = (left.where((F.col("model") == i) & (F.col("held") == side)) for side in (True, False))
        third = fitted.select(F.col("last").alias("k"), *((F.col(f"e{j}") / (F.col("n") + F.lit(lam))).alias(f"b{j}") for j, lam in enumerate(lambdas)))
        held = snap(held, fitted, "last", "nearest")
        held = held.join(F.broadcast(third), held["nearest"].eqNullSafe(third["k"]), "left")
        b = [F.coalesce(F.col(f"b{j}"), F.lit(0.0)) for j in slots]
        squares += held.agg(*(F.sum(F.col(f"q{j}") - 2 * b[j] * F.col(f"e{j}") + F.col("n") * b[j] * b[j]) for j in slots)).first()
    return [float(x) for x in np.sqrt(squares / n_rows)]
