"""Every model fitted on one feature at a time, for all features at once.

A one-feature model sees that feature's value on each step of the window.
Instead of one fit per feature and model, every pass over the samples serves
all features:

* the discriminant needs counts, sums and cross products per feature and
  class: one pass, exact;
* the balanced logistic regression is solved by Newton's method, each step one
  pass that sums the gradients and curvatures of all features;
* trees split at the edges of bins, so samples that fall into the same bins on
  all steps are one cell with a count per class.  A task takes the cells of a
  feature, at most ``CELLS`` or so however many samples there are, and grows
  its forests and boosted trees from histograms of class weights and residuals.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.expressions import argmax, flatten_window
from flowlens.operators import models

BINS = 32
#: The bins of all steps together make about so many cells; longer windows have fewer bins a step.
CELLS = 4096
NEWTON_STEPS = 100
SWEEP_MODELS = ["discriminant", "logistic", "boosted", *[name for name, *_ in models.FORESTS]]


def _windows(batch: pd.DataFrame, features: int) -> np.ndarray:
    """Values by feature, sample and step of samples with a flat window ``xs``."""
    return np.stack(batch["xs"].to_numpy()).astype(float).reshape(len(batch), -1, features).transpose(2, 0, 1)


def _flat(samples: DataFrame, *columns: str) -> DataFrame:
    return samples.select(*columns, "label", flatten_window(F.col("features")).alias("xs"))


# ---------------------------------------------------------------------------
# Discriminant and logistic regression.


def discriminant_params(train: DataFrame, features: int, steps: int, classes: int) -> np.ndarray:
    """Scores' coefficients by feature, class and step, the constant last."""

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, rows in batch.groupby("label"):
                x = _windows(rows, features)
                yield pd.DataFrame(
                    {"j": range(features), "label": label, "n": len(rows), "s": list(x.sum(axis=1)),
                     "xx": list(np.einsum("jnt,jnu->jtu", x, x).reshape(features, -1))}
                )

    totals = (
        _flat(train).mapInPandas(moments, "j int, label int, n long, s array<double>, xx array<double>")
        .groupBy("j", "label")
        .agg(F.sum("n").alias("n"), *(Summarizer.sum(array_to_vector(F.col(c))).alias(c) for c in ("s", "xx")))
        .orderBy("j", "label")
        .toPandas()
    )
    params = np.zeros((features, classes, steps + 1))
    params[:, :, -1] = -np.inf
    for j, rows in totals.groupby("j"):
        sums = np.array([v.toArray() for v in rows["s"]])
        products = np.array([v.toArray() for v in rows["xx"]]).reshape(-1, steps, steps)
        coef, const = models.discriminant_from_moments(rows["n"].to_numpy(float), sums, products)
        params[j, rows["label"]] = np.column_stack([coef, const])
    return params


def _class_chances(x: np.ndarray, params: np.ndarray) -> np.ndarray:
    """Softmax of linear scores by feature, sample and class; a single row of parameters is class 1 against 0."""
    scores = np.einsum("jnt,jkt->jnk", x, params[:, :, :-1]) + params[:, None, :, -1]
    if params.shape[1] == 1:
        scores = np.concatenate([np.zeros_like(scores), scores], axis=2)
    scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    return scores / scores.sum(axis=2, keepdims=True)


def logistic_params(train: DataFrame, features: int, steps: int, classes: int) -> np.ndarray:
    """Balanced logistic regressions with an L2 penalty of 1/2 on all but the constants, by feature.

    Two classes have one row of coefficients each, more have one per class.
    A step that raises a feature's loss is halved until it does not.
    """
    outputs = 1 if classes == 2 else classes
    size = outputs * (steps + 1)
    rows = models.balanced_weights(train).select("label", "w", flatten_window(F.col("features")).alias("xs"))
    ridge = np.ones((outputs, steps + 1))
    ridge[:, -1] = 0.0
    ridge = ridge.ravel()

    def derivatives(batches: Iterator[pd.DataFrame], params: np.ndarray) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _windows(batch, features)
            chances = _class_chances(x, params)
            w, y = batch["w"].to_numpy(), np.eye(classes)[batch["label"].to_numpy()]
            loss = -(w * np.log(np.maximum((chances * y).sum(axis=2), 1e-300))).sum(axis=1)
            p, y = chances[:, :, -outputs:], y[:, -outputs:]
            x = np.concatenate([x, np.ones((*x.shape[:2], 1))], axis=2)
            slope = np.einsum("n,jnk,jnt->jkt", w, y - p, x).reshape(features, size)
            spread = np.einsum("jnk,kl->jnkl", p, np.eye(outputs)) - np.einsum("jnk,jnl->jnkl", p, p)
            curve = np.einsum("n,jnkl,jnt,jnu->jktlu", w, spread, x, x, optimize=True).reshape(features, -1)
            yield pd.DataFrame({"j": range(features), "loss": loss, "slope": list(slope), "curve": list(curve)})

    def totals(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shaped = params.reshape(features, outputs, steps + 1)
        found = (
            rows.mapInPandas(lambda it: derivatives(it, shaped), "j int, loss double, slope array<double>, curve array<double>")
            .groupBy("j")
            .agg(F.sum("loss").alias("loss"), *(Summarizer.sum(array_to_vector(F.col(c))).alias(c) for c in ("slope", "curve")))
            .orderBy("j")
            .collect()
        )
        loss = np.array([r["loss"] for r in found]) + 0.5 * (params**2 @ ridge)
        slope = np.array([r["slope"].toArray() for r in found]) - params * ridge
        return loss, slope, np.array([r["curve"].toArray() for r in found]).reshape(features, size, size) + np.diag(ridge)

    best = np.zeros((features, size))
    lowest, slope, curve = totals(best)
    step = np.einsum("jab,jb->ja", np.linalg.pinv(curve, hermitian=True), slope)
    for _ in range(NEWTON_STEPS):
        if np.abs(step).max() <= 1e-9 * max(1.0, np.abs(best).max()):
            break
        loss, slope, curve = totals(best + step)
        better = loss <= lowest + 1e-12 * np.abs(lowest)
        best[better] += step[better]
        lowest[better] = loss[better]
        onward = np.einsum("jab,jb->ja", np.linalg.pinv(curve, hermitian=True), slope)
        step = np.where(better[:, None], onward, step / 2)
    else:
        warnings.warn("some one-feature logistic regressions did not converge", stacklevel=2)
    return best.reshape(features, outputs, steps + 1)


def linear_predictions(test: DataFrame, params: dict[str, np.ndarray], features: int, keep: Sequence[str]) -> DataFrame:
    """Class probabilities of linear models for every test row and feature."""
    types = ", ".join(f"{name} {test.schema[name].dataType.simpleString()}" for name in keep)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _windows(batch, features)
            for name, coefficients in params.items():
                chances = _class_chances(x, coefficients)
                for j in range(features):
                    yield batch.drop(columns="xs").assign(model=name, j=j, probability=list(chances[j]))

    return _flat(test, *keep).mapInPandas(score, f"{types}, label int, model string, j int, probability array<double>")


# ---------------------------------------------------------------------------
# Trees on binned values.


def leaf_means(
    bins: np.ndarray, weight: np.ndarray, sums: np.ndarray, depth: int, tried: int, rng: np.random.Generator
) -> np.ndarray:
    """For every cell the mean of its leaf in a tree grown on all of them.

    ``bins`` holds a cell's bin on each step, ``weight`` and ``sums`` its
    weight and weighted targets.  A node splits where that lowers the squared
    error most, which for class indicators is the Gini impurity, on one of
    ``tried`` steps drawn at random.
    """
    means = np.zeros_like(sums)
    nodes = [(np.arange(len(bins)), depth)]
    while nodes:
        cells, left = nodes.pop()
        total, mass = sums[cells].sum(axis=0), weight[cells].sum()
        means[cells] = total / mass if mass > 0 else 1.0 / sums.shape[1]
        best, split = (total**2).sum() / mass + 1e-9 if mass > 0 else math.inf, None
        if left and mass > 0:
            for step in rng.permutation(bins.shape[1])[:tried]:
                place = bins[cells, step]
                below = np.cumsum(np.bincount(place, weight[cells]))[:-1]
                parts = np.stack([np.cumsum(np.bincount(place, s))[:-1] for s in sums[cells].T], axis=1)
                inside = (below > 1e-12) & (mass - below > 1e-12)
                if not inside.any():
                    continue
                low, high = np.where(inside, below, 1.0), np.where(inside, mass - below, 1.0)
                gain = np.where(inside, (parts**2).sum(axis=1) / low + ((total - parts) ** 2).sum(axis=1) / high, -math.inf)
                if gain.max() > best:
                    best, split = gain.max(), place <= gain.argmax()
        if split is not None:
            nodes += [(cells[split], left - 1), (cells[~split], left - 1)]
    return means


def forest_chances(bins: np.ndarray, counts: np.ndarray, trees: int, depth: int, rule: str, seed: int) -> np.ndarray:
    """Class probabilities per cell of a class-balanced random forest."""
    rng = np.random.default_rng(seed)
    steps = bins.shape[1]
    tried = max(1, math.ceil(math.sqrt(steps) if rule == "sqrt" else math.log2(steps)))
    present = counts.sum(axis=0)
    balance = np.divide(present.sum(), np.count_nonzero(present) * present, out=np.zeros(len(present)), where=present > 0)
    total = np.zeros(counts.shape)
    for _ in range(trees):
        drawn = rng.poisson(counts) * balance
        total += leaf_means(bins, drawn.sum(axis=1), drawn, depth, tried, rng)
    return total / trees


def boosted_chances(bins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Class probabilities per cell of gradient boosting, set up as in the model comparison.

    The first tree learns the classes as 1 and -1, the others the residuals of
    the log loss, and a leaf gives their mean.  More than two classes have
    a model each against the rest.
    """
    rng = np.random.default_rng(models.SEED)
    n, classes = counts.sum(axis=1), counts.shape[1]
    chances = []
    for k in [1] if classes == 2 else range(classes):
        is_class, others = counts[:, k], n - counts[:, k]
        score = np.zeros(len(n))
        for turn in range(models.BOOST_ROUNDS):
            up, down = (1.0, -1.0) if turn == 0 else (4.0 / (1.0 + np.exp(2.0 * score)), -4.0 / (1.0 + np.exp(-2.0 * score)))
            residuals = (is_class * up + others * down)[:, None]
            fitted = leaf_means(bins, n, residuals, models.BOOST_DEPTH, bins.shape[1], rng)[:, 0]
            score += fitted if turn == 0 else models.BOOST_STEP * fitted
        chances.append(1.0 / (1.0 + np.exp(-2.0 * score)))
    if classes == 2:
        return np.column_stack([1.0 - chances[0], chances[0]])
    return np.column_stack(chances) / np.sum(chances, axis=0)[:, None]


def _cells(samples: DataFrame, edges: DataFrame, features: int, keep: Sequence[str]) -> DataFrame:
    """One row per sample and feature with ``cell``, the bins of its steps."""
    single = samples.select(*keep, "label", "features", F.explode(F.sequence(F.lit(0), F.lit(features - 1))).alias("j"))
    values = F.transform("features", lambda step: F.get(step, F.col("j")))

    def bins(value: Column, steps: Column) -> Column:
        return F.size(F.filter(steps, lambda edge: edge < value))

    # One row of edges per feature.
    return single.join(F.broadcast(edges), "j").select(*keep, "label", "j", F.zip_with(values, "edges", bins).alias("cell"))


def tree_predictions(
    train: DataFrame, test: DataFrame, features: int, steps: int, classes: int, keep: Sequence[str]
) -> DataFrame:
    """Class probabilities of the forests and boosted trees for every test row and feature."""
    bins = max(2, min(BINS, math.floor(CELLS ** (1 / steps) + 1e-9)))
    values = train.select(F.posexplode("features").alias("t", "step")).select("t", F.posexplode("step").alias("j", "v"))
    cuts = values.groupBy("j", "t").agg(
        F.array_distinct(F.percentile_approx("v", [i / bins for i in range(1, bins)], 10_000)).alias("cuts")
    )
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("t", "cuts"))), lambda step: step["cuts"])
    edges = cuts.groupBy("j").agg(in_order.alias("edges"))
    fit, scored = _cells(train, edges, features, []), _cells(test, edges, features, keep)
    # Cells that only test rows fall into take part with no weight.
    cells = (
        fit.select("j", "cell", "label", F.lit(1).alias("n"))
        .union(scored.select("j", "cell", "label", F.lit(0)))
        .groupBy("j", "cell")
        .agg(*(F.sum(F.when(F.col("label") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(classes)))
    )

    def grow(feature: pd.DataFrame) -> pd.DataFrame:
        feature = feature.sort_values("cell", key=lambda cell: cell.map(tuple))
        places = np.stack(feature["cell"].to_numpy())
        counts = feature[[f"n{k}" for k in range(classes)]].to_numpy(float)
        grown = {"boosted": boosted_chances(places, counts)}
        for name, trees, depth, rule in models.FORESTS:
            grown[name] = forest_chances(places, counts, trees, depth, rule, models.SEED + int(feature["j"].iloc[0]))
        return pd.concat([feature[["j", "cell"]].assign(model=name, probability=list(p)) for name, p in grown.items()])

    chances = cells.groupBy("j").applyInPandas(grow, "j int, cell array<int>, model string, probability array<double>")
    return scored.join(chances, ["j", "cell"]).select(*keep, "label", "model", "j", "probability")


# ---------------------------------------------------------------------------
# The sweep.


def sweep_predictions(train: DataFrame, test: DataFrame, names: Sequence[str], classes: int, keep: Sequence[str]) -> DataFrame:
    """(target = feature name, model, keep..., label, prediction, probability) on the test rows."""
    first = train.select(F.size("features").alias("steps")).first()
    if first is None:
        raise ValueError("there are no training samples")
    shape = len(names), first["steps"], classes
    params = {"discriminant": discriminant_params(train, *shape), "logistic": logistic_params(train, *shape)}
    columns = [*keep, "label", "model", "j", "probability"]
    predictions = linear_predictions(test, params, len(names), keep).select(*columns).union(
        tree_predictions(train, test, *shape, keep).select(*columns)
    )
    feature = F.element_at(F.array(*map(F.lit, names)), F.col("j") + 1)
    return predictions.withColumn("target", feature).withColumn("prediction", argmax(F.col("probability"))).drop("j")
