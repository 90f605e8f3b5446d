"""Direction classifiers fitted and scored on Spark.

Samples arrive as rows with a step x feature window; the window is
flattened time-major into an MLlib vector.  Every model is fitted on the
training rows only and applied to the test rows, giving one prediction row
per test sample with ``prediction`` and a ``probability`` array that sums
to 1.

Fits are distributed: the MLlib estimators aggregate over partitions, and
the closed-form discriminant reduces each partition to per-class sums and
cross products with numpy before one small grouped aggregate.  Only model
parameters (sized by the feature count, never by the row count) reach the
driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from multiprocessing.pool import ThreadPool
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from flowlens.functions.expressions import argmax, flatten_window
from flowlens.operators.boosting import BoostedTrees
from flowlens.operators.evaluation import class_weights
from flowlens.operators.forest import BINS, DeepForest, bin_edges, binned_blocks, joined_bytes, split_gains
from flowlens.session import shared_root

SEED = 42

# Random forest variants compared in the study: (name, trees, depth, feature rule).
# A depth of 30 stands in for "unlimited".
FORESTS = [
    ("forest_111", 111, 30, "sqrt"),
    ("forest_72", 72, 4, "log2"),
    ("forest_63", 63, 4, "sqrt"),
]

#: MLlib fits forests up to this depth, whose trees stay small however many rows there are.
SHALLOW = 8

BOOST_ROUNDS = 111
BOOST_DEPTH = 6
BOOST_STEP = 0.3

ADABOOST_ROUNDS = 55


def vectorize(samples: DataFrame, order: str = "time_major") -> DataFrame:
    """Add ``x``: the flattened window as an MLlib dense vector."""
    return samples.withColumn("x", array_to_vector(flatten_window(F.col("features"), order)))


#: Training rows are dealt into so many partitions, and into more where these would hold over ROWS_PER_TASK.
FIT_PARTITIONS = 8
ROWS_PER_TASK = 20_000


def spread(rows: DataFrame) -> DataFrame:
    """Training rows dealt by a hash of their window, in the same partitions and order on every machine.

    Forests draw their samples partition by partition, so the partitions
    must follow from the data alone for a fit to be repeatable.
    """
    partitions = max(FIT_PARTITIONS, -(-rows.count() // ROWS_PER_TASK))
    order = F.xxhash64("features", "label")
    return rows.repartition(partitions, order).sortWithinPartitions(order)


def concurrently(spark: SparkSession, jobs: Sequence[Callable[[], object]], parallelism: int) -> list:
    """Results of the jobs in order, ``parallelism`` of them running at a time.

    An iterative fit is a chain of short passes that leave most cores idle,
    so independent fits share the cluster.
    """
    with ThreadPool(parallelism) as pool:
        return pool.map(inheritable_thread_target(spark)(lambda job: job()), jobs, chunksize=1)


def balanced_weights(train: DataFrame) -> DataFrame:
    """Add ``w``: n / (K * n_k) for the row's class."""
    # One row per class present: a broadcast bounded by the class count.
    weights = class_weights(train).select("label", F.col("weight").alias("w"))
    return train.join(F.broadcast(weights), "label")


def _finish(scored: DataFrame, keep: Sequence[str], probability: Column) -> DataFrame:
    """Rows (keep..., label, prediction, probability) from a probability column."""
    out = scored.select(*keep, "label", probability.alias("probability"))
    return out.withColumn("prediction", argmax(F.col("probability"))).select(
        *keep, "label", "prediction", "probability"
    )


def _binary_prediction(scored: DataFrame, keep: Sequence[str], probability: Column) -> DataFrame:
    """As ``_finish`` for two classes, class 1 needing p > 0.5."""
    out = scored.select(*keep, "label", probability.alias("probability"))
    return out.withColumn(
        "prediction", (F.element_at("probability", 2) > 0.5).cast("int")
    ).select(*keep, "label", "prediction", "probability")


# ---------------------------------------------------------------------------
# Logistic regression and linear SVM.


def logistic(train: DataFrame, test: DataFrame, classes: int, keep: Sequence[str]) -> DataFrame:
    """Class-balanced L2 logistic regression with an unpenalised intercept.

    Minimises 0.5 |w|^2 + sum_i weight_i * logloss_i.  Two classes are
    solved by Newton's method; for more, MLlib minimises
    (1/W) sum_i weight_i * logloss_i + (reg/2) |w|^2 with W the total weight,
    so reg = 1 / W gives the same optimum (features not standardised).
    """
    weighted = balanced_weights(train)
    if classes == 2:
        return _newton_logistic(weighted, test, keep)
    total = weighted.agg(F.sum("w")).first()[0]
    model = LogisticRegression(
        featuresCol="x",
        labelCol="label",
        weightCol="w",
        regParam=1.0 / total,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        family="binomial" if classes == 2 else "multinomial",
        maxIter=500,
        tol=1e-10,
    ).fit(weighted)
    scored = model.transform(test)
    probability = vector_to_array(F.col("probability"))
    if classes == 2:
        return _binary_prediction(scored, keep, probability)
    return _finish(scored, keep, probability)


def _newton_logistic(weighted: DataFrame, test: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Binary case: the same optimum by Newton's method, about ten passes
    over the training rows instead of hundreds of quasi-Newton ones."""
    flat = flatten_window(F.col("features"))
    dim = int(weighted.select(F.size(flat).alias("d")).first()["d"]) + 1
    penalty = np.ones(dim)
    penalty[-1] = 0.0  # the intercept is not penalised
    beta = newton_logit(
        weighted, F.concat(flat, F.array(F.lit(1.0))), dim, max_iter=100, tol=1e-9, weight=F.col("w"), penalty=penalty
    ).coefficients
    eta = _dot(flat, beta[:-1]) + F.lit(float(beta[-1]))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    return _binary_prediction(test.withColumn("_p", p), keep, F.array(F.lit(1.0) - F.col("_p"), F.col("_p")))


def _platt(train_scores: DataFrame) -> tuple[float, float]:
    """Fit p = sigmoid(a * margin + b) on (margin, label) training rows."""
    calibrator = LogisticRegression(
        featuresCol="m", labelCol="positive", regParam=0.0, maxIter=200, tol=1e-10
    ).fit(train_scores.withColumn("m", array_to_vector(F.array("margin"))))
    return float(calibrator.coefficients[0]), float(calibrator.intercept)


def linear_svm(train: DataFrame, test: DataFrame, classes: int, keep: Sequence[str]) -> DataFrame:
    """Hinge-loss linear classifier (C = 1) with Platt-calibrated probabilities.

    C = 1 on a summed hinge loss equals MLlib's mean hinge loss with
    reg = 1 / n.  Several classes use one-vs-rest machines whose calibrated
    probabilities are normalised to sum to 1.
    """
    n = train.count()
    targets = [1] if classes == 2 else list(range(classes))
    calibrated: list[Column] = []
    scored_test = test
    for k in targets:
        rows = train.withColumn("positive", (F.col("label") == k).cast("double"))
        model = LinearSVC(
            featuresCol="x", labelCol="positive", regParam=1.0 / n, maxIter=500, tol=1e-8,
            standardization=False, rawPredictionCol=f"_raw{k}", predictionCol=f"_pred{k}",
        ).fit(rows)
        margins = model.transform(rows).select(
            F.element_at(vector_to_array(F.col(f"_raw{k}")), 2).alias("margin"), "positive"
        )
        a, b = _platt(margins)
        scored_test = model.transform(scored_test).withColumn(
            f"_p{k}",
            F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(a) * F.element_at(vector_to_array(F.col(f"_raw{k}")), 2) + F.lit(b)))),
        ).drop(f"_raw{k}", f"_pred{k}")
        calibrated.append(F.col(f"_p{k}"))
    if classes == 2:
        p = calibrated[0]
        return _binary_prediction(scored_test, keep, F.array(F.lit(1.0) - p, p))
    total = sum(calibrated[1:], calibrated[0])
    return _finish(scored_test, keep, F.array(*[c / total for c in calibrated]))


# ---------------------------------------------------------------------------
# Trees.  MLlib's forest fits keep each row's current node id between passes
# (cacheNodeIds) instead of shipping all trees to the tasks on every pass;
# for deep forests that is several times faster, and the id column is
# checkpointed under the shared folder to keep its lineage short.


def forests(
    train: DataFrame, test: DataFrame, keep: Sequence[str], variants: Sequence[tuple] = tuple(FORESTS)
) -> tuple[DataFrame, dict]:
    """Class-balanced random forests (the three study variants by default);
    returns predictions and the fitted models by name.

    Deep trees grow with the rows, so tasks grow them and keep them."""
    weighted = balanced_weights(train)
    shared_root(train.sparkSession)
    outputs, fitted = [], {}
    for name, trees, depth, rule in variants:
        if depth > SHALLOW:
            fitted[name] = DeepForest(train, trees, depth, rule, SEED)
            scored = fitted[name].probabilities(test, keep)
            outputs.append(_finish(scored, keep, F.col("probability")).withColumn("model", F.lit(name)))
            continue
        model = RandomForestClassifier(
            featuresCol="x",
            labelCol="label",
            weightCol="w",
            numTrees=trees,
            maxDepth=depth,
            featureSubsetStrategy=rule,
            impurity="gini",
            seed=SEED,
            cacheNodeIds=True,
        ).fit(weighted)
        fitted[name] = model
        scored = model.transform(test)
        outputs.append(
            _finish(scored, keep, vector_to_array(F.col("probability"))).withColumn("model", F.lit(name))
        )
    union = outputs[0]
    for frame in outputs[1:]:
        union = union.unionByName(frame)
    return union, fitted


def boosted(train: DataFrame, test: DataFrame, classes: int, keep: Sequence[str]) -> DataFrame:
    """Gradient-boosted trees, 111 rounds of depth-6 trees, step 0.3.

    Trees part two classes only; several classes get one model per class,
    whose probabilities are normalised to sum to 1.
    """
    targets = [1] if classes == 2 else list(range(classes))
    fitted = {k: BoostedTrees(train, k, BOOST_ROUNDS, BOOST_DEPTH, BOOST_STEP) for k in targets}
    scored = test.withColumns({f"_p{k}": model.probability(vector_to_array("x")) for k, model in fitted.items()})
    parts = [F.col(f"_p{k}") for k in targets]
    if classes == 2:
        p = parts[0]
        return _finish(scored, keep, F.array(F.lit(1.0) - p, p))
    total = sum(parts[1:], parts[0])
    return _finish(scored, keep, F.array(*[c / total for c in parts]))


class Stump(NamedTuple):
    """Votes ``alpha`` for class ``low`` where the input's bin is at most ``cut``, else for ``high``."""

    feature: int
    cut: int
    low: int
    high: int
    alpha: float


def _stump_sums(batches: Iterator[pd.DataFrame], stumps: Sequence[Stump], inputs: int, classes: int) -> Iterator[pd.DataFrame]:
    """Row weights by class, input and bin, after the given rounds."""
    sums = np.zeros((classes, inputs, BINS))
    for block in (row for batch in batches for row in batch.itertuples()):
        bins = np.ascontiguousarray(joined_bytes([block.bins]).reshape(-1, inputs).T)
        label = joined_bytes([block.label])
        votes = np.zeros(len(label))
        for s in stumps:
            votes += s.alpha * (np.where(bins[s.feature] <= s.cut, s.low, s.high) != label)
        weight = np.exp(votes)
        for k in range(classes):
            own = label == k
            for j in range(inputs):
                sums[k, j] += np.bincount(bins[j, own], weight[own], BINS)
    yield pd.DataFrame({"sums": [sums.ravel()]})


def adaboost(train: DataFrame, test: DataFrame, classes: int, keep: Sequence[str]) -> DataFrame:
    """Multi-class AdaBoost (SAMME) with 55 rounds of decision stumps.

    A round is one pass over the binned rows.  Tasks weigh each row by the
    stumps so far and sum the weights by class, input and bin, which gives both
    the next stump and its error.  Class probabilities are the softmax of the
    summed votes divided by the class count less one.
    """
    edges = bin_edges(vector_to_array("x"), train)
    rows = binned_blocks(train, edges, [], "adaboost_rows").select("bins", "label").persist(StorageLevel.MEMORY_AND_DISK)
    stumps: list[Stump] = []
    for _ in range(ADABOOST_ROUNDS):
        passed = rows.mapInPandas(
            lambda it, s=tuple(stumps): _stump_sums(it, s, len(edges), classes), "sums array<double>"
        )
        total = passed.agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).first()["sums"]
        sums = total.toArray().reshape(classes, len(edges), BINS)
        gains = split_gains(sums, np.ones(classes))
        feature, cut = map(int, np.unravel_index(gains.argmax(), gains.shape))
        if gains[feature, cut] <= 0:
            cut = BINS
        below, whole = sums[:, feature, : cut + 1].sum(axis=1), sums[:, feature].sum(axis=1)
        above = whole - below if cut < BINS else whole
        low, high = int(below.argmax()), int(above.argmax())
        right = below[low] + (above[high] if cut < BINS else 0.0)
        err = 1.0 - right / whole.sum()
        if err <= 1e-12:
            stumps.append(Stump(feature, cut, low, high, 10.0))
            break
        if err >= 1.0 - 1.0 / classes:
            break
        stumps.append(Stump(feature, cut, low, high, math.log((1.0 - err) / err) + math.log(classes - 1.0)))
    rows.unpersist()
    scored = test.withColumn("_xs", vector_to_array("x"))
    votes = [F.lit(0.0) for _ in range(classes)]
    for s in stumps:
        # The last bin has no upper edge.
        edge = float(edges[s.feature][s.cut]) if s.cut < len(edges[s.feature]) else math.inf
        is_low = F.col("_xs")[s.feature] <= edge
        votes[s.low] += F.when(is_low, s.alpha).otherwise(0.0)
        votes[s.high] += F.when(is_low, 0.0).otherwise(s.alpha)
    scaled = [v / F.lit(float(classes - 1)) for v in votes]
    top = F.greatest(*scaled) if len(scaled) > 1 else scaled[0]
    exps = [F.exp(s - top) for s in scaled]
    denom = sum(exps[1:], exps[0])
    return _finish(scored, keep, F.array(*[e / denom for e in exps]))


# ---------------------------------------------------------------------------
# Linear discriminant analysis (closed form).


def _class_moments(batches, dim: int):
    """Per-partition, per-class count, sum and cross-product matrix."""
    acc: dict[int, list] = {}
    for batch in batches:
        for label, group in batch.groupby("label"):
            x = np.stack(group["xs"].to_numpy()).astype(float)
            entry = acc.setdefault(int(label), [0, np.zeros(dim), np.zeros((dim, dim))])
            entry[0] += len(x)
            entry[1] += x.sum(axis=0)
            entry[2] += x.T @ x
    if acc:
        yield pd.DataFrame(
            {
                "label": list(acc),
                "n": [v[0] for v in acc.values()],
                "s": [v[1].tolist() for v in acc.values()],
                "xx": [v[2].ravel().tolist() for v in acc.values()],
            }
        )


def discriminant_parameters(train: DataFrame, dim: int) -> tuple[list[int], np.ndarray, np.ndarray]:
    """(classes, coefficient matrix K x d, constants K) of the LDA scores."""
    rows = train.select("label", flatten_window(F.col("features")).alias("xs"))
    partial = rows.mapInPandas(
        lambda it: _class_moments(it, dim),
        "label int, n long, s array<double>, xx array<double>",
    )
    totals = (
        partial.groupBy("label")
        .agg(
            F.sum("n").alias("n"),
            Summarizer.sum(array_to_vector(F.col("s"))).alias("s"),
            Summarizer.sum(array_to_vector(F.col("xx"))).alias("xx"),
        )
        .orderBy("label")
        .collect()
    )
    classes = [int(r["label"]) for r in totals]
    counts = np.array([float(r["n"]) for r in totals])
    sums = np.array([r["s"].toArray() for r in totals])
    products = np.array([r["xx"].toArray() for r in totals]).reshape(-1, dim, dim)
    return classes, *discriminant_from_moments(counts, sums, products)


def discriminant_from_moments(counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients K x d and constants K from each class's count, sums and sums of cross products."""
    means = sums / counts[:, None]
    scatter = (products - counts[:, None, None] * means[:, :, None] * means[:, None, :]).sum(axis=0)
    n = counts.sum()
    inv = np.linalg.pinv(scatter / max(n - len(counts), 1.0), hermitian=True)
    coef = means @ inv
    return coef, -0.5 * np.einsum("kd,kd->k", coef, means) + np.log(counts / n)


def _dot(values: Column, weights: Sequence[float]) -> Column:
    products = F.zip_with(values, F.array(*[F.lit(float(w)) for w in weights]), lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


def discriminant(train: DataFrame, test: DataFrame, keep: Sequence[str], n_classes: int | None = None) -> DataFrame:
    """LDA with empirical priors: score_k = x'S+m_k - m_k'S+m_k/2 + ln p_k;
    prediction is the best score (lowest class on ties), probability the
    softmax of the scores over all ``n_classes`` (absent classes get 0)."""
    first = test.select(F.size(flatten_window(F.col("features"))).alias("d")).first()
    if first is None:
        first = train.select(F.size(flatten_window(F.col("features"))).alias("d")).first()
    dim = int(first["d"])
    classes, coef, const = discriminant_parameters(train, dim)
    k_total = n_classes or (max(classes) + 1)
    flat = test.withColumn("_flat", flatten_window(F.col("features")))
    scores = {c: _dot(F.col("_flat"), coef[i]) + F.lit(float(const[i])) for i, c in enumerate(classes)}
    for c, expr in scores.items():
        flat = flat.withColumn(f"_d{c}", expr)
    top = F.greatest(*[F.col(f"_d{c}") for c in classes]) if len(classes) > 1 else F.col(f"_d{classes[0]}")
    flat = flat.withColumn("_top", top)
    exps = {c: F.exp(F.col(f"_d{c}") - F.col("_top")) for c in classes}
    denom = sum(list(exps.values())[1:], list(exps.values())[0])
    probability = F.array(*[exps[k] / denom if k in exps else F.lit(0.0) for k in range(k_total)])
    return _finish(flat, keep, probability)


def forest_importance(model, names: Sequence[str], window: int) -> list[tuple[str, float]]:
    """Forest importances of flattened inputs summed over the window steps
    (time-major layout: input i is feature i mod d)."""
    d = len(names)
    values = np.asarray(model.featureImportances.toArray())
    if len(values) < d * window:
        values = np.pad(values, (0, d * window - len(values)))
    summed = values.reshape(window, d).sum(axis=0)
    total = summed.sum()
    normalised = summed / total if total > 0 else summed
    return [(name, float(v)) for name, v in zip(names, normalised)]


def gram_matrix(rows: DataFrame, vector: Column, dim: int) -> tuple[int, np.ndarray]:
    """(n, X'X) of an array column, summed per partition with numpy."""
    moments = rows.select(F.lit(0).alias("label"), vector.alias("xs")).mapInPandas(
        lambda it: _class_moments(it, dim),
        "label int, n long, s array<double>, xx array<double>",
    )
    total = moments.agg(
        F.sum("n").alias("n"), Summarizer.sum(array_to_vector(F.col("xx"))).alias("xx")
    ).first()
    if total["n"] is None:
        return 0, np.zeros((dim, dim))
    return int(total["n"]), np.asarray(total["xx"].toArray()).reshape(dim, dim)


def independent_columns(gram: np.ndarray, tol: float = 1e-9) -> list[int]:
    """Indices of a maximal linearly independent set of columns, taken in
    order: a column is kept when its residual after projection on the kept
    ones is above ``tol`` relative to its own norm."""
    kept: list[int] = []
    for j in range(gram.shape[0]):
        own = gram[j, j]
        if own <= 0:
            continue
        if kept:
            sub = gram[np.ix_(kept, kept)]
            cross = gram[kept, j]
            residual = own - cross @ np.linalg.solve(sub, cross)
        else:
            residual = own
        if residual > tol * own:
            kept.append(j)
    return kept


class LogitFit(NamedTuple):
    coefficients: np.ndarray
    #: Inverse of the unpenalised information.
    covariance: np.ndarray
    converged: bool
    #: A combination of the inputs that no label contradicts, at most 1 for any row, or None if there is none.
    #: Where there is one, no finite optimum exists.
    separating: np.ndarray | None = None
    #: That combination tells all rows apart.
    complete: bool = False

    @property
    def separable(self) -> bool:
        return self.separating is not None


#: Margins on the wrong side below this part of the largest count as none.
SEPARATION_TOLERANCE = 1e-6


def _logit_partials(batches, beta: np.ndarray, directions: np.ndarray):
    """Per-partition gradient, information matrix and log-likelihood of a
    logit, each row counted with its weight ``w``, and the smallest and
    largest margin by which each of ``directions`` tells the labels apart."""
    dim = len(beta)
    grad = np.zeros(dim)
    info = np.zeros((dim, dim))
    loglik = 0.0
    low, high = np.full(len(directions), math.inf), np.full(len(directions), -math.inf)
    seen = False
    for batch in batches:
        if batch.empty:
            continue
        seen = True
        x = np.stack(batch["xs"].to_numpy()).astype(float)
        y = batch["label"].to_numpy().astype(float)
        w = batch["w"].to_numpy().astype(float)
        eta = x @ beta
        p = 1.0 / (1.0 + np.exp(-eta))
        grad += x.T @ (w * (y - p))
        info += (x * (w * p * (1.0 - p))[:, None]).T @ x
        loglik += float(np.sum(w * (y * eta - np.logaddexp(0.0, eta))))
        margins = (2.0 * y - 1.0)[:, None] * (x @ directions.T)
        low, high = np.minimum(low, margins.min(axis=0)), np.maximum(high, margins.max(axis=0))
    if seen:
        yield pd.DataFrame(
            {"g": [grad.tolist()], "h": [info.ravel().tolist()], "ll": [loglik], "low": [low.tolist()], "high": [high.tolist()]}
        )


def newton_logit(
    rows: DataFrame,
    vector: Column,
    dim: int,
    max_iter: int = 100,
    tol: float = 1e-10,
    weight: Column | None = None,
    penalty: np.ndarray | None = None,
) -> LogitFit:
    """Logit coefficients by Newton's method: maximum likelihood, or with
    row weights and an L2 penalty, the minimum of
    0.5 * sum_j penalty_j * beta_j^2 - sum_i weight_i * loglik_i.

    Each iteration is one distributed pass: partitions return their
    gradient and information matrix (d and d x d numbers), which are summed
    with one aggregate.  A step that raises the objective is halved.

    Without a penalty there is no finite optimum where the inputs separate the
    labels: the coefficients grow without end in a direction that no label
    contradicts.  Each pass therefore also tests the coefficients and the last
    step as such directions, and the search ends as soon as one of them is.
    """
    data = rows.select(
        F.col("label").cast("double").alias("label"),
        vector.alias("xs"),
        (F.lit(1.0) if weight is None else weight.cast("double")).alias("w"),
    )
    ridge = np.zeros(dim) if penalty is None else np.asarray(penalty, dtype=float)
    beta = np.zeros(dim)
    info = np.eye(dim)
    converged = False
    step = np.zeros(dim)
    best_objective, best_beta = math.inf, beta
    for _ in range(max_iter):
        current, directions = beta.copy(), np.stack([beta, step])
        partial = data.mapInPandas(
            lambda it, b=current, d=directions: _logit_partials(it, b, d),
            "g array<double>, h array<double>, ll double, low array<double>, high array<double>",
        )
        total = partial.agg(
            Summarizer.sum(array_to_vector(F.col("g"))).alias("g"),
            Summarizer.sum(array_to_vector(F.col("h"))).alias("h"),
            F.sum("ll").alias("ll"),
            *(F.min(F.col("low")[i]).alias(f"low{i}") for i in range(2)),
            *(F.max(F.col("high")[i]).alias(f"high{i}") for i in range(2)),
        ).first()
        for i, direction in enumerate(directions):
            low, high = total[f"low{i}"], total[f"high{i}"]
            if penalty is None and high is not None and high > 0 and low >= -SEPARATION_TOLERANCE * high:
                return LogitFit(beta, np.linalg.pinv(info, hermitian=True), False, direction / high, low > 0)
        objective = 0.5 * float(ridge @ (beta * beta)) - float(total["ll"] or 0.0)
        if objective > best_objective + 1e-12 * abs(best_objective):
            beta = 0.5 * (beta + best_beta)
            if np.max(np.abs(beta - best_beta)) < tol * max(1.0, np.max(np.abs(best_beta))):
                beta, converged = best_beta, True
                break
            continue
        best_objective, best_beta = objective, beta
        grad = np.asarray(total["g"].toArray()) - ridge * beta
        info = np.asarray(total["h"].toArray()).reshape(dim, dim)
        step = np.linalg.lstsq(info + np.diag(ridge), grad, rcond=None)[0]
        beta = beta + step
        if np.max(np.abs(step)) < tol * max(1.0, np.max(np.abs(beta))):
            converged = True
            break
        if float(grad @ step) < tol:
            # Another step would gain next to nothing; a fit that still moves far is no optimum.
            converged = bool(np.max(np.abs(step)) < 1e-4 * max(1.0, np.max(np.abs(beta))))
            break
    return LogitFit(beta, np.linalg.pinv(info, hermitian=True), converged)
