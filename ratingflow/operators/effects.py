"""Sequential additive bias models (global mean plus shrunk per-key effects).

For ordered keys ``k1 .. km`` and penalty ``lam``::

    mu        = mean rating over train
    b_j[v]    = sum(rating - mu - b_1[k_1] - ... - b_{j-1}[k_{j-1}]) / (n_j[v] + lam)
    predict   = mu + b_1[k_1] + ... + b_m[k_m]

over the train rows whose ``k_j`` equals ``v`` (null keys form one group). It is one
sequential pass, not a joint least-squares fit, so key order matters; ``lam = 0``
gives plain mean effects. ``pyspark.ml`` ALS or ridge regression compute something
else.

Many penalties are fitted at once: every effect table holds an array with one slot
per penalty, so each stage is a single aggregation with one sum per slot, and a
41-point sweep costs as many passes as there are effects, not 41 refits. Effect
tables are written to the run folder as soon as they are fitted, which cuts the
lineage of later stages.

Rows are never shuffled with such arrays on them. A first effect follows from two numbers
per key at every penalty, and a table too large to broadcast meets counts of its keys instead of rows:
the sums over rows add up from the sums that each earlier effect has on its own.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingflow.operators.numbers import number_values, to_numbers, to_values
from ratingflow.workspace import write_narrow, write_table

# Broadcast an effect table when its estimated size stays below this many bytes.
MAX_BROADCAST_BYTES = 128 * 1024 * 1024
# A key with at least this part of the train rows is heavy; there can't be more than 1,000 such keys.
HEAVY_SHARE = 1e-3
# Rows are shuffled by a key as they are if none of its values has a larger part of them.
EVEN_SHARE = 1e-2
# The rows of a heavy key are dealt out to so many places of a shuffle.
SPREAD = 100
# Rows of more keys than this are brought together by key before their sums are made.
MANY_KEYS = 10_000


def join_effects(rows: DataFrame, column: str, effects: DataFrame, key: str, values: list[str], count: str,
                 heavy_from: float, small: bool) -> DataFrame:
    """Left join ``values`` of the table ``effects`` on ``column <=> key``.

    A small table is broadcast. Of a large one the heavy keys, those whose ``count`` reaches
    ``heavy_from``, are repeated ``SPREAD`` times and their rows dealt out evenly among the copies,
    so one account with a tenth of all ratings doesn't end up in one task.
    """
    if small:
        found = F.broadcast(effects.select(key, *values))
        return rows.join(found, rows[column].eqNullSafe(found[key]), "left").drop(key)
    heavy = effects.where(F.col(count) >= heavy_from).select(F.col(key).alias("heavy_key"), F.lit(True).alias("heavy"))
    out = rows.join(F.broadcast(heavy), rows[column].eqNullSafe(heavy["heavy_key"]), "left")
    # Follows from the row and its place, so a task that runs again deals its rows out alike.
    dealt = F.pmod(F.xxhash64(*rows.columns, F.spark_partition_id()), F.lit(SPREAD)).cast("int")
    out = out.withColumn("row_salt", F.when(F.col("heavy"), dealt).otherwise(0)).drop("heavy_key", "heavy")
    salts = F.when(F.col(count) >= heavy_from, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    found = effects.select(key, *values, F.explode(salts).alias("salt"))
    out = out.join(found, out[column].eqNullSafe(found[key]) & (out["row_salt"] == found["salt"]), "left")
    return out.select(*rows.columns, *values)


@dataclass
class Stage:
    name: str
    key: str
    table: DataFrame  # columns k_<j>, n_<j>, b_<j> (array<double>, one slot per penalty)
    rows: int
    index: int
    # Of a first effect fitted for many penalties: each key's mean label less the global mean.
    gap: str | None = None

    def values(self) -> list[str]:
        """The columns of ``table`` that give the effect at every slot."""
        return [self.gap, self.n] if self.gap else [self.b]

    def slots(self, lambdas: list[float]) -> list[Column]:
        """The effect at every slot, from the columns ``values``; null for an unknown key."""
        if self.gap:
            return [F.col(self.gap) * (F.col(self.n) / (F.col(self.n) + F.lit(lam))) for lam in lambdas]
        return [F.col(self.b)[i] for i in range(len(lambdas))]

    def is_small(self, slots: int) -> bool:
        """Whether the columns ``values`` can be broadcast."""
        return self.rows * (8 * (2 if self.gap else slots) + 32) <= MAX_BROADCAST_BYTES

    @property
    def k(self) -> str:
        return f"k_{self.index}"

    @property
    def b(self) -> str:
        return f"b_{self.index}"

    @property
    def n(self) -> str:
        return f"n_{self.index}"


@dataclass
class AdditiveModel:
    mu: float
    n_train: int
    lambdas: list[float]
    stages: list[Stage]
    label: str = "rating"

    # ------------------------------------------------------------------ lookup
    def _attach(self, df: DataFrame, lookup: dict[str, str] | None, counted: tuple[str, ...] = ()) -> DataFrame:
        """Join every effect table to ``df``: large tables first, while rows are narrow.

        Effects named in ``counted`` bring their number of train rows, too.
        """
        lookup = lookup or {}
        order = sorted(self.stages, key=lambda s: s.is_small(len(self.lambdas)))
        out = df
        for st in order:
            column = lookup.get(st.name, st.key)
            small = st.is_small(len(self.lambdas))
            values = st.values() + ([st.n] if st.name in counted and st.n not in st.values() else [])
            out = join_effects(out, column, st.table, st.k, values, st.n, HEAVY_SHARE * self.n_train, small)
        return out

    def _slot_predictions(self, cold_start: str) -> list[Column]:
        preds = []
        slots = [st.slots(self.lambdas) for st in self.stages]
        for i in range(len(self.lambdas)):
            total = F.lit(self.mu)
            for of_stage in slots:
                b = of_stage[i]
                total = total + (F.coalesce(b, F.lit(0.0)) if cold_start == "zero" else b)
            preds.append(total)
        return preds

    def predict(self, df: DataFrame, lookup: dict[str, str] | None = None, cold_start: str = "zero",
                slot: int = 0, output: str = "prediction", support: dict[str, str] | None = None) -> DataFrame:
        """Add ``output``: mu plus the row's effects at penalty slot ``slot``.

        ``lookup`` maps an effect name to the column of ``df`` used to look it up
        (e.g. a snapped age). A missing effect counts 0 (``cold_start="zero"``) or
        makes the prediction null (``"null"``). Predictions are not clipped. ``support`` maps an
        effect name to a column to add: how many train rows the row's key has, 0 if it is new.
        """
        if cold_start not in ("zero", "null"):
            raise ValueError("cold_start must be 'zero' or 'null'")
        one = self.at(slot)
        support = support or {}
        joined = one._attach(df, lookup, tuple(support))
        pred = one._slot_predictions(cold_start)[0]
        counts = {support[st.name]: F.coalesce(st.n, F.lit(0)) for st in self.stages if st.name in support}
        return joined.withColumns({output: pred} | counts).drop(*[c for st in self.stages for c in (st.b, st.n)])

    def rmse_curve(self, df: DataFrame, lookup: dict[str, str] | None = None) -> DataFrame:
        """``(lambda, rmse)`` over the rows of ``df`` for every fitted penalty, one pass."""
        used = dict.fromkeys((lookup or {}).get(st.name, st.key) for st in self.stages)
        joined = self._attach(df.select(self.label, *used), lookup)
        preds = self._slot_predictions("zero")
        y = F.col(self.label)
        aggs = [F.sqrt(F.avg(F.pow(p - y, 2))).alias(f"r{i}") for i, p in enumerate(preds)]
        row = joined.agg(*aggs)
        pairs = F.array(*[
            F.struct(F.lit(float(lam)).alias("lambda"), F.col(f"r{i}").alias("rmse"))
            for i, lam in enumerate(self.lambdas)
        ])
        return row.select(F.inline(pairs))

    def prefix(self, k: int) -> "AdditiveModel":
        """The model of the first ``k`` effects: a sequential fit's stages are its prefixes' fits."""
        return AdditiveModel(self.mu, self.n_train, self.lambdas, self.stages[:k], self.label)

    def at(self, slot: int) -> "AdditiveModel":
        """The model at one penalty: scoring then joins one number per key, not the whole grid."""
        stages = [
            replace(st, table=st.table.select(st.k, st.n, F.array(F.col(st.b)[slot]).alias(st.b)), gap=None)
            for st in self.stages
        ]
        return AdditiveModel(self.mu, self.n_train, [self.lambdas[slot]], stages, self.label)

    # ----------------------------------------------------------------- output
    def effects(self, slot: int = 0) -> DataFrame:
        """Long form: ('mu', null, mu, n_train), then (effect, key_value, b, n) per key value."""
        spark = self.stages[0].table.sparkSession if self.stages else None
        schema = "effect string, key_value string, b double, n bigint"
        if spark is None:
            raise ValueError("model has no stages")
        out = spark.createDataFrame([("mu", None, float(self.mu), int(self.n_train))], schema)
        for st in self.stages:
            out = out.unionByName(
                st.table.select(
                    F.lit(st.name).alias("effect"),
                    key_text(st.table.schema[st.k].dataType, F.col(st.k)).alias("key_value"),
                    F.col(st.b)[slot].alias("b"),
                    F.col(st.n).cast("long").alias("n"),
                )
            )
        return out

    def effect_table(self, name: str, slot: int = 0) -> DataFrame:
        """One effect as ``(key, b, n)`` with the key in its own type."""
        st = next(s for s in self.stages if s.name == name)
        return st.table.select(F.col(st.k).alias(st.key), F.col(st.b)[slot].alias("b"),
                               F.col(st.n).alias("n"))


def key_text(dtype: T.DataType, col: Column) -> Column:
    """Key value as text: integers in decimal, dates as YYYY-MM-DD, text unchanged."""
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def fit_additive(train: DataFrame, effects: list[tuple[str, str]], lambdas: list[float] | float,
                 out_dir: str, label: str = "rating", start: AdditiveModel | None = None) -> AdditiveModel:
    """Fit effects in order on ``train`` for one or many penalties.

    ``effects`` lists ``(name, key column)`` pairs in fitting order. Effect tables
    are written under ``out_dir/<name>``. Rows with a null label are rejected.
    ``start`` is an already fitted model of the first effects on the same rows and
    penalties; only the remaining effects are then fitted.
    """
    if isinstance(lambdas, (int, float)):
        lambdas = [float(lambdas)]
    lambdas = [float(x) for x in lambdas]
    keys = [k for _, k in effects]
    rows = train.select(label, *dict.fromkeys(keys))
    if start is not None:
        done = [(st.name, st.key) for st in start.stages]
        if done != effects[:len(done)] or start.lambdas != lambdas:
            raise ValueError("start must fit the leading effects at the same penalties")
        model = start.prefix(len(done))
    else:
        stats = rows.agg(F.avg(label).alias("mu"), F.count(F.lit(1)).alias("n"),
                         F.count(label).alias("n_label")).first()
        if stats["n"] == 0:
            raise ValueError("cannot fit on an empty training table")
        if stats["n_label"] != stats["n"]:
            raise ValueError(f"training table has {stats['n'] - stats['n_label']} null labels")
        model = AdditiveModel(mu=float(stats["mu"]), n_train=int(stats["n"]), lambdas=lambdas, stages=[],
                              label=label)
    for j, (name, key) in enumerate(effects):
        if j < len(model.stages):
            continue
        if not model.stages:
            # From exact sums, so keys with equal mean ratings get equal effects.
            agg = rows.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("mean"))
            gap = F.col("mean") - model.mu
            if len(lambdas) > 1:
                model.stages = [_write_gaps(agg, name, key, gap, j, out_dir, lambdas)]
            else:
                model.stages = [_write_stage(agg, name, key, F.array(gap * (F.col("n") / (F.col("n") + F.lit(lambdas[0])))), j, out_dir)]
            continue
        agg = _sums_left(rows, key, label, [model.mu] * len(lambdas), model.stages, lambdas)
        b = F.array(*[F.col(f"s{i}") / (F.col("n") + F.lit(lam)) for i, lam in enumerate(lambdas)])
        model.stages = model.stages + [_write_stage(agg, name, key, b, j, out_dir)]
    return model


def _sums_left(rows: DataFrame, key: str, label: str, means: list[float], stages: list[Stage], lambdas: list[float],
               period: str | None = None, cutoffs: list[int] | None = None) -> DataFrame:
    """Per value of ``key``: n rows, and s<i>, the sum of what ``means`` and the effects ``stages`` leave of their labels.

    With ``cutoffs`` slot i has only the rows whose ``period`` lies before cutoff i, and n<i> is their number.
    """
    def seen(i: int, value: Column) -> Column:
        return value if cutoffs is None else F.when(F.col(period) < cutoffs[i], value)

    small = [st for st in stages if st.is_small(len(means))]
    joined = rows
    for st in small:
        joined = join_effects(joined, st.key, st.table, st.k, st.values(), st.n, 0, True)
    left = [F.col(label) - F.lit(mean) for mean in means]
    for st in small:
        left = [x - F.coalesce(b, F.lit(0.0)) for x, b in zip(left, st.slots(lambdas))]
    sums = [F.sum(seen(i, x)).alias(f"s{i}") for i, x in enumerate(left)]
    if cutoffs is not None:
        sums += [F.count(seen(i, F.lit(1))).alias(f"n{i}") for i in range(len(means))]
    total = joined.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"), *sums)
    numbers = None
    if len(small) < len(stages) and isinstance(rows.schema[key].dataType, T.StringType):
        # Pairs are shuffled with a text's number instead of the text.
        numbers = number_values(rows, key)
        rows = to_numbers(rows, key, numbers)
    for st in stages:
        if st in small:
            continue
        # However many rows a pair of keys has, it is joined once.
        pair = rows.select(F.col(st.key).alias("other"), F.col(key).alias("key"), *([period] if period else []))
        most, n_rows, nulls = st.table.agg(F.max(st.n), F.sum(st.n), F.count_if(F.col(st.k).isNull())).first()
        same = F.col("other").eqNullSafe(F.col(st.k))
        if not nulls and most <= EVEN_SHARE * n_rows:
            # One shuffle serves both the count and the join.
            pair, same = pair.repartition("other"), F.col("other") == F.col(st.k)
        pairs = pair.groupBy(*pair.columns).agg(F.count(F.lit(1)).alias("count"))
        pairs = pairs.join(st.table.select(st.k, *st.values()), same, "left")
        if rows.select(F.approx_count_distinct(key)).first()[0] > MANY_KEYS:
            pairs = pairs.hint("rebalance", "key")
        sums = [F.sum(seen(i, -F.col("count") * F.coalesce(b, F.lit(0.0)))).alias(f"s{i}") for i, b in enumerate(st.slots(lambdas))]
        part = pairs.groupBy("key").agg(*sums)
        if numbers is not None:
            part = to_values(part, "key", numbers)
        every = total.unionByName(part, allowMissingColumns=True)
        total = every.groupBy("key").agg(*(F.sum(c).alias(c) for c in total.columns[1:]))
    return total


def write_settings(model: AdditiveModel, out_dir: str) -> None:
    """Write what scoring needs besides the effect tables, beside them: the model is then complete."""
    spark = model.stages[0].table.sparkSession
    settings = [(model.mu, model.lambdas[0], model.n_train)]
    write_table(spark.createDataFrame(settings, "mu double, lambda double, n_train bigint"), f"{out_dir}/settings")


def read_additive(spark: SparkSession, out_dir: str, effects: list[tuple[str, str]], label: str = "rating") -> AdditiveModel:
    """The model of one penalty that ``fit_additive`` and ``write_settings`` left in ``out_dir``."""
    mu, lam, n_train = spark.read.parquet(f"{out_dir}/settings").first()
    stages = []
    for j, (name, key) in enumerate(effects):
        table = spark.read.parquet(f"{out_dir}/{name}")
        stages.append(Stage(name=name, key=key, table=table, rows=table.count(), index=j))
    return AdditiveModel(mu, n_train, [lam], stages, label)


def fit_by_cutoff(rows: DataFrame, effects: list[tuple[str, str]], period: str, cutoffs: list[int], means: list[float],
                  lam: float, out_dir: str, label: str = "rating") -> list[Stage]:
    """Fit one model per cutoff on the rows whose ``period`` lies before it, all in one pass per effect.

    ``means`` are the mean labels before each cutoff. The effects' tables have one slot per cutoff;
    it is null for a key without rows before the cutoff.
    """
    stages: list[Stage] = []
    slots = range(len(cutoffs))
    for j, (name, key) in enumerate(effects):
        agg = _sums_left(rows, key, label, means, stages, [lam] * len(cutoffs), period, cutoffs)
        b = F.array(*(F.when(F.col(f"n{i}") > 0, F.col(f"s{i}") / (F.col(f"n{i}") + F.lit(lam))) for i in slots))
        stages.append(_write_stage(agg, name, key, b, j, out_dir))
    return stages


def _write_stage(agg: DataFrame, name: str, key: str, b: Column, index: int, out_dir: str) -> Stage:
    table = agg.select(F.col("key").alias(f"k_{index}"), F.col("n").alias(f"n_{index}"), b.alias(f"b_{index}"))
    written = write_narrow(table, f"{out_dir}/{name}")
    return Stage(name=name, key=key, table=written, rows=written.count(), index=index)


def _write_gaps(agg: DataFrame, name: str, key: str, gap: Column, index: int, out_dir: str, lambdas: list[float]) -> Stage:
    """Write a first effect as two numbers per key; the effects at all penalties follow from them on read."""
    table = agg.select(F.col("key").alias(f"k_{index}"), F.col("n").alias(f"n_{index}"), gap.alias(f"gap_{index}"))
    written = write_narrow(table, f"{out_dir}/{name}")
    stage = Stage(name=name, key=key, table=written, rows=written.count(), index=index, gap=f"gap_{index}")
    stage.table = written.withColumn(stage.b, F.array(*stage.slots(lambdas)))
    return stage


def evaluate(scored: DataFrame, prediction: str = "prediction", label: str = "rating") -> DataFrame:
    """n, n_missing (null predictions), rmse and mae over the rows with a prediction."""
    p, y = F.col(prediction), F.col(label)
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(p.isNull()).alias("n_missing"),
        F.sqrt(F.avg(F.pow(p - y, 2))).alias("rmse"),
        F.avg(F.abs(p - y)).alias("mae"),
    )


def predict_all(models: list[tuple[AdditiveModel, dict[str, str] | None]], rows: DataFrame) -> DataFrame:
    """Add ``p0``, ``p1``, ...: the predictions of several models, each at its first penalty.

    Each model comes with its ``lookup`` (see ``AdditiveModel.predict``). The effects that all
    models look up by one column are put into one table first, so ``rows`` is read once and
    joined once per column, however many models there are. Missing effects count 0.
    """
    columns: dict[str, list[tuple[int, Stage]]] = {}
    for i, (model, lookup) in enumerate(models):
        for st in model.stages:
            columns.setdefault((lookup or {}).get(st.name, st.key), []).append((i, st))
    terms: list[list[str]] = [[] for _ in models]
    joins = []
    for c, (column, parts) in enumerate(columns.items()):
        every = None
        for i, st in parts:
            part = st.table.select(F.col(st.k).alias("effect_key"), F.col(st.n).alias("effect_n"), F.lit(i).alias("model"), F.col(st.b)[0].alias("b"))
            every = part if every is None else every.unionByName(part)
            terms[i].append(f"b_{c}_{i}")
        names = [f"b_{c}_{i}" for i, _ in parts]
        merged = every.groupBy("effect_key").agg(
            F.max("effect_n").alias("effect_n"), *(F.max(F.when(F.col("model") == i, F.col("b"))).alias(n) for (i, _), n in zip(parts, names))
        )
        small = sum(st.rows for _, st in parts) * (8 * len(parts) + 32) <= MAX_BROADCAST_BYTES
        joins.append((small, column, merged, names))
    out = rows
    heavy_from = HEAVY_SHARE * max((model.n_train for model, _ in models), default=0)
    # Large tables first, while rows are narrow.
    for small, column, merged, names in sorted(joins, key=lambda j: j[0]):
        out = join_effects(out, column, merged, "effect_key", names, "effect_n", heavy_from, small)
    predictions = {}
    for i, (model, _) in enumerate(models):
        total = F.lit(model.mu)
        for term in terms[i]:
            total = total + F.coalesce(F.col(term), F.lit(0.0))
        predictions[f"p{i}"] = total
    return out.withColumns(predictions).drop(*(t for of_model in terms for t in of_model))
