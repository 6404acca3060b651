"""Regression trees for what an additive model leaves unexplained.

Gradient boosting adds small trees one after the other, each for the error of those before it; a
random forest averages deep trees grown on different parts of the rows. Both are trained on
histograms that Spark sums over all rows, so no task or driver holds the training table.

A histogram tells only so many steps of an input apart. Rows that lie in the same steps of every input
are therefore summed up before, once, instead of at each level of each tree. A small table, whose rows
hardly ever agree in all steps, is used as it is.
"""

from __future__ import annotations

from math import inf

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.workspace import write_table

# Leaves with fewer rows would mostly fit noise.
MIN_LEAF_ROWS = 50
# Steps of an input that the trees tell apart.
STEPS = 32
# At most so many rows are summed up as one, so that a forest's trees still see different parts of them.
SUMMED_ROWS = 50


def input_steps(rows: DataFrame, inputs: list[str]) -> Bucketizer:
    """Cuts every input into steps with about equally many rows; few different values are all kept apart."""
    counts = rows.agg(*(F.approx_count_distinct(c).alias(c) for c in inputs)).first()
    few = [c for c in inputs if counts[c] < STEPS]
    many = [c for c in inputs if c not in few]
    borders = dict(zip(many, rows.approxQuantile(many, [i / STEPS for i in range(1, STEPS)], 0.001))) if many else {}
    if few:
        borders |= rows.agg(*(F.collect_set(c).alias(c) for c in few)).first().asDict()
    splits = [[-inf, *sorted({float(x) for x in borders[c]}), inf] for c in inputs]
    return Bucketizer(splitsArray=splits, inputCols=inputs, outputCols=[f"{c}_step" for c in inputs])


def sum_up(rows: DataFrame, places: list[str], value: str) -> DataFrame:
    """Rows with equal ``places`` as one with their mean ``value`` and their number as ``weight``."""
    summed = rows.groupBy(*places).agg(F.avg(value).alias(value), F.count(F.lit(1)).alias("n"))
    parts = F.ceil(F.col("n") / SUMMED_ROWS).cast("int")
    copies = F.explode(F.array_repeat(F.lit(1), parts)).alias("copy")
    return summed.select(*places, value, (F.col("n") / parts).alias("weight"), copies).drop("copy")


def fit_trees(rows: DataFrame, inputs: list[str], value: str, out_dir: str, seed: int = 1) -> list:
    """Models for ``add_tree_outputs``: how inputs are described, then a boosted model and a forest.

    Both predict ``value`` from the numeric columns ``inputs``, none of which may be null. All are
    written to ``out_dir``.
    """
    rows = write_table(rows.select(*inputs, value), f"{out_dir}/rows")
    n_rows = rows.count()
    steps = input_steps(rows, inputs)
    summed = write_table(sum_up(steps.transform(rows), steps.getOutputCols(), value), f"{out_dir}/summed")
    if 2 * summed.count() <= n_rows:
        rows, before, columns = summed, [steps], steps.getOutputCols()
        leaves = {"weightCol": "weight", "minWeightFractionPerNode": min(MIN_LEAF_ROWS / n_rows, 0.49)}
    else:
        before, columns, leaves = [], inputs, {"minInstancesPerNode": MIN_LEAF_ROWS}
    assembler = VectorAssembler(inputCols=columns, outputCol="inputs")
    described = write_table(assembler.transform(rows).select("inputs", value, *(["weight"] if before else [])), f"{out_dir}/inputs")
    common = {"featuresCol": "inputs", "labelCol": value, "maxBins": STEPS, "seed": seed} | leaves
    learners = {
        "boosted": GBTRegressor(maxDepth=4, maxIter=15, stepSize=0.3, predictionCol="boosted", **common),
        "forest": RandomForestRegressor(maxDepth=7, numTrees=20, subsamplingRate=0.5, predictionCol="forest", **common),
    }
    models = [PipelineModel([*before, assembler])]
    models[0].write().save(f"{out_dir}/description")
    for name, learner in learners.items():
        model = learner.fit(described)
        model.write().save(f"{out_dir}/{name}")
        models.append(model)
    return models


def add_tree_outputs(rows: DataFrame, inputs: list[str], models: list) -> DataFrame:
    """``rows``, which have the columns ``inputs``, with the output column of each model."""
    out = rows
    for model in models:
        out = model.transform(out)
    return out.select(*rows.columns, "boosted", "forest")
