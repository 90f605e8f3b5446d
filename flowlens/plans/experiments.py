"""Model jobs: classifiers fitted on training samples and scored on test
samples, the model comparison, the single-feature sweep and the logit
inference tables.

Samples are written once per run and read back, so every model fit scans
a Parquet table instead of re-running the feature pipeline from the trade
registry; the training rows are persisted because the estimators pass over
them many times.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.expressions import col, decode_probability, direction_label, one_hot, ratio
from flowlens.operators import evaluation, intervals, models, network, sweep
from flowlens.operators import flows as flow_ops
from flowlens.operators import panel as panel_ops
from flowlens.operators.ordering import global_rank
from flowlens.operators.pairs import PAIR
from flowlens.operators import samples as sample_ops
from flowlens.plans import pairs, study
from flowlens.session import fresh_folder
from flowlens.sources.results import write_experiment
from flowlens.sources.sinks import write_parquet

KEYS = ["stock", "date"]
PREDICTION_COLUMNS = ["stock", "date", "label", "prediction", "probability"]
METRIC_COLUMNS = ["accuracy", "precision", "recall", "f_score", "auc", "n"]


@dataclass
class Prepared:
    """Written samples split into vectorised train and test rows."""

    train: DataFrame
    test: DataFrame
    features: list[str]
    classes: int
    window: int
    panel: DataFrame | None = None
    settings: sample_ops.SampleSettings = sample_ops.SampleSettings()


def prepare(
    spark: SparkSession,
    data_dir: str,
    settings: sample_ops.SampleSettings = sample_ops.SampleSettings(),
) -> Prepared:
    _, features, with_y = study.stock_sample_set(spark, data_dir, settings)
    # The labelled panel is written once; samples and baselines both read it
    # instead of rebuilding it from the trade registry.
    panel = materialize(with_y, "model_panel")
    samples = sample_ops.build_samples(panel, features, settings)
    written = study.write_samples(
        samples.select(*study.SAMPLE_COLUMNS), features, fresh_folder(spark, "model_samples")
    )
    return replace(vectorized(written, features, settings), panel=panel)


def vectorized(written: DataFrame, features: Sequence[str], settings: sample_ops.SampleSettings) -> Prepared:
    """Both sides of a written sample table, ready for the model fits."""
    vectors = models.vectorize(written)
    train = models.spread(vectors.filter(F.col("side") == panel_ops.TRAIN)).persist(StorageLevel.MEMORY_AND_DISK)
    test = vectors.filter(F.col("side") == panel_ops.TEST)
    return Prepared(train, test, list(features), settings.classes, settings.window, settings=settings)


# ---------------------------------------------------------------------------
# Classifiers, one job each.


def discriminant_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear discriminant analysis with empirical priors."""
    p = prepare(spark, data_dir)
    return models.discriminant(p.train, p.test, KEYS, p.classes)


def logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced L2 logistic regression with intercept."""
    p = prepare(spark, data_dir)
    return models.logistic(p.train, p.test, p.classes, KEYS)


def forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three class-balanced random forests."""
    p = prepare(spark, data_dir)
    predictions, _ = models.forests(p.train, p.test, KEYS)
    return predictions.select("model", *PREDICTION_COLUMNS)


def boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (111 rounds, depth 6, step 0.3)."""
    p = prepare(spark, data_dir)
    return models.boosted(p.train, p.test, p.classes, KEYS)


def linear_svm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM with Platt-calibrated probabilities."""
    p = prepare(spark, data_dir)
    return models.linear_svm(p.train, p.test, p.classes, KEYS)


def adaboost_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """AdaBoost with 55 rounds of decision stumps."""
    p = prepare(spark, data_dir)
    return models.adaboost(p.train, p.test, p.classes, KEYS)


INTERVAL_WINDOW = 5


def interval_forest_classifier(spark: SparkSession, data_dir: str, window: int = INTERVAL_WINDOW) -> DataFrame:
    """Time-series forest of 55 trees on mean, deviation and slope of each
    feature over random intervals of the last ``window`` days."""
    p = prepare(spark, data_dir, sample_ops.SampleSettings(window=window))
    return intervals.interval_forest(p.train, p.test, len(p.features), p.window, KEYS).select(*PREDICTION_COLUMNS)


def neural_classifier(spark: SparkSession, data_dir: str, fit_rows: int = 10_000) -> DataFrame:
    """Two-hidden-layer network fitted on the first training samples (by
    date, then stock), early-stopped on the rest, scored on the test
    samples; predictions and metrics are written.

    The fit rows are the first ``fit_rows``, at most four fifths of all, so
    training always stops on rows it has not seen."""
    p = prepare(spark, data_dir)
    ranked = materialize(global_rank(p.train, F.col("date"), [F.col("stock")]), "ranked_samples")
    fit_rows = min(fit_rows, ranked.count() * 4 // 5)
    fit = ranked.filter(F.col("rank") <= fit_rows).drop("rank")
    validation = ranked.filter(F.col("rank") > fit_rows).drop("rank")
    predictions = network.neural(fit, validation, p.test, p.classes, KEYS)
    out = fresh_folder(spark, "neural_classifier")
    write_parquet(predictions, f"{out}/predictions")
    written = spark.read.parquet(f"{out}/predictions")
    metrics = evaluation.metric_table(written.withColumn("model", F.lit("neural")), p.classes)
    write_parquet(metrics.coalesce(1), f"{out}/metrics")
    return written.select(*PREDICTION_COLUMNS)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each feature in the 111-tree forest, summed over steps."""
    p = prepare(spark, data_dir)
    name, trees, depth, rule = models.FORESTS[0]
    _, fitted = models.forests(p.train, p.test, KEYS, variants=[(name, trees, depth, rule)])
    rows = models.forest_importance(fitted[name], p.features, p.window)
    return spark.createDataFrame(rows, "feature string, importance double")


# ---------------------------------------------------------------------------
# Model comparison.


def compare_models(p: Prepared, baselines: DataFrame, target: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """Predictions of every model and the baselines, tagged by model and target."""
    columns = ["model", *keys, "label", "prediction", "probability"]
    fits = {
        "boosted": lambda: models.boosted(p.train, p.test, p.classes, keys),
        "forests": lambda: models.forests(p.train, p.test, keys)[0],
        "discriminant": lambda: models.discriminant(p.train, p.test, keys, p.classes),
        "logistic": lambda: models.logistic(p.train, p.test, p.classes, keys),
    }
    scored = dict(zip(fits, models.concurrently(p.train.sparkSession, list(fits.values()), len(fits))))
    frames = [scored.pop("forests"), baselines]
    frames += [frame.withColumn("model", F.lit(name)) for name, frame in scored.items()]
    union = frames[0].select(*columns)
    for frame in frames[1:]:
        union = union.unionByName(frame.select(*columns))
    return union.withColumn("target", F.lit(target))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per target and model, written with the confusion table."""
    p = prepare(spark, data_dir)
    test_labels = p.test.select("stock", "date", "label")
    baselines = study.baseline_rows(test_labels, p.panel, p.features, p.settings).select("model", *PREDICTION_COLUMNS)
    # Written once: the confusion and metric tables both scan it, and the
    # baselines behind it rebuild their series from the raw tables.
    predictions = materialize(compare_models(p, baselines, study.PRICE_TARGET), "model_predictions")
    out = fresh_folder(spark, "model_comparison")
    _, metrics = write_experiment(predictions, out, classes=p.classes)
    return metrics.select("target", "model", *METRIC_COLUMNS)


def simple_baselines(test: DataFrame, known: Column, classes: int, series: Sequence[str]) -> DataFrame:
    """The series' most frequent label, and the class ``known`` when the sample was taken, for every test sample."""
    columns = [*series, "date", "label", "prediction", "probability"]
    majority = evaluation.majority_baseline(test.select(*series, "date", "label"), classes, series)
    persistence = test.withColumn("prediction", known).withColumn("probability", one_hot(F.col("prediction"), classes))
    return majority.select(F.lit("majority").alias("model"), *columns).unionByName(
        persistence.select(F.lit("persistence").alias("model"), *columns)
    )


def pair_model_comparison(spark: SparkSession, data_dir: str, stocks: DataFrame | None = None) -> DataFrame:
    """Which member of a stock pair does better: metrics of every model, written with the confusion table."""
    settings = sample_ops.SampleSettings()
    samples, names = pairs.pair_sample_set(spark, data_dir, settings, stocks)
    written = study.write_samples(samples, names, fresh_folder(spark, "pair_model_samples"), series=PAIR)
    p = vectorized(written, names, settings)
    baselines = simple_baselines(p.test, F.col("previous"), p.classes, PAIR)
    predictions = materialize(compare_models(p, baselines, "outperformer", [*PAIR, "date"]), "pair_predictions")
    p.train.unpersist()
    _, metrics = write_experiment(predictions, fresh_folder(spark, "pair_model_comparison"), classes=p.classes)
    return metrics.select("target", "model", *METRIC_COLUMNS)


def investor_model_comparison(
    spark: SparkSession, data_dir: str, stocks: DataFrame | None = None, parallelism: int = 4
) -> DataFrame:
    """Will a category be a net buyer on the next day: metrics per category and model, written.

    All targets share one written sample table that holds a label per
    target.  ``parallelism`` targets are fitted at a time.
    """
    settings = sample_ops.SampleSettings(lead_lag=True)
    base = study.load_study(spark, data_dir, window=settings.window, horizon=settings.horizon, stocks=stocks)
    targets = [flow_ops.wide_name(c, "net_scaled_volume1") for c in base.categories]
    directions = F.array(*[direction_label(col(t)) for t in targets])
    earlier = F.lag("date").over(Window.partitionBy("stock").orderBy("date"))
    rows = base.panel.select(
        "stock",
        "date",
        F.array(*[col(f) for f in base.features]).alias("step"),
        directions.alias("label"),
        F.when(earlier.isNotNull(), directions).alias("today"),
    )
    samples = sample_ops.labelled_samples(rows, F.col("step"), settings, ["stock"], keep=["today"])
    written = study.write_samples(samples, base.features, fresh_folder(spark, "investor_model_samples"))
    p = vectorized(written, base.features, settings)

    def compare(position: int) -> DataFrame:
        of_target = lambda df: df.withColumn("label", F.col("label")[position])
        own = replace(p, train=of_target(p.train), test=of_target(p.test))
        baselines = simple_baselines(own.test, F.col("today")[position], p.classes, ["stock"])
        return materialize(compare_models(own, baselines, targets[position]), "investor_predictions")

    parts = models.concurrently(spark, [partial(compare, i) for i in range(len(targets))], parallelism)
    p.train.unpersist()
    predictions = parts[0]
    for part in parts[1:]:
        predictions = predictions.unionByName(part)
    _, metrics = write_experiment(predictions, fresh_folder(spark, "investor_model_comparison"), classes=p.classes)
    return metrics.select("target", "model", *METRIC_COLUMNS)


def backtest(predictions: DataFrame) -> DataFrame:
    """Return per model and stock of holding the stock over ``next_return`` where the prediction is 1."""
    held = F.coalesce(F.col("prediction") == 1, F.lit(False))
    growth = 1 + F.col("next_return")
    return predictions.groupBy("model", "stock").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(held).alias("held"),
        (F.product(F.when(held, growth).otherwise(F.lit(1.0))) - 1).alias("strategy_return"),
        (F.product(growth) - 1).alias("hold_return"),
    )


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-period return of holding a stock only on days a model forecasts a rise from investor flows."""
    p = prepare(spark, data_dir, sample_ops.SampleSettings(lead_lag=True))
    series = Window.partitionBy("stock").orderBy("date")
    # The test side ends each series, so the next row is on the same side.
    returns = p.panel.select(
        "stock",
        "date",
        direction_label(F.col("y")).alias("today"),
        (ratio(F.lead("close").over(series), F.col("close")) - 1).alias("next_return"),
    )
    known = p.test.join(returns, KEYS)
    persistence = simple_baselines(known, F.col("today"), p.classes, ["stock"]).filter("model = 'persistence'")
    predictions = materialize(compare_models(p, persistence, study.PRICE_TARGET), "signal_predictions")
    p.train.unpersist()
    return backtest(predictions.join(returns, KEYS))


def normalized_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's metric over the best model's value of that metric."""
    metrics = model_comparison(spark, data_dir)
    long = evaluation.long_metrics(metrics, ["target", "model"])
    return evaluation.normalized_metrics(long, ["target"]).select(
        "target", "model", "metric", "value", "normalized"
    )


def single_feature_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model fitted on each feature alone and scored on the test
    samples; one metric row per (feature, model), written."""
    p = prepare(spark, data_dir)
    predictions = materialize(
        sweep.sweep_predictions(p.train, p.test, p.features, p.classes, KEYS), "sweep_predictions"
    )
    metrics = evaluation.metric_table(predictions, p.classes, ["target", "model"])
    path = fresh_folder(spark, "single_feature_sweep")
    write_parquet(metrics.withColumnRenamed("target", "feature").coalesce(1), path)
    return spark.read.parquet(path).select("feature", "model", *METRIC_COLUMNS)


# ---------------------------------------------------------------------------
# Logit inference.

LOGIT_COLUMNS = ["feature", "coefficient", "std_error", "z", "p_value"]


#: Rows that a separating combination puts below this part of its largest value are not told apart by it.
SEPARATED = 1e-4
#: Log odds given to the rows that it tells apart, in place of infinity.
CERTAIN = 50.0


def _combined(xs: Column, weights: Sequence[float]) -> Column:
    products = F.zip_with(xs, F.array(*[F.lit(float(w)) for w in weights]), lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


def fit_logit(rows: DataFrame, names: Sequence[str], intercept: bool = False) -> list[tuple]:
    """Unpenalised maximum-likelihood logit on array column ``xs``.

    Columns that are linear combinations of earlier ones (for example
    shares summing to 1 across categories) cannot be identified; they are
    found from X'X and reported with NULL estimates.

    Rare inputs can tell the labels of some rows apart without fail.  Their
    likelihood rises without end, while the others still have one optimum: the
    fit of the rows that are not told apart.  Coefficients without a finite
    optimum have no errors, and are large enough to make those rows certain.
    Returns rows (feature, coefficient, std_error, z, p_value).
    """
    full = [*names, "const"] if intercept else list(names)
    vector = F.concat(F.col("xs"), F.array(F.lit(1.0))) if intercept else F.col("xs")
    endless = np.zeros(len(full))
    while True:
        _, gram = models.gram_matrix(rows, vector, len(full))
        kept = models.independent_columns(gram)
        if not kept:
            return [(name, float(w) if w else None, None, None, None) for name, w in zip(full, endless)]
        # Naming the vector once keeps the optimizer from repeating its expression per column.
        fit = models.newton_logit(rows, F.filter(vector, lambda _, i: i.isin(kept)), len(kept))
        if not fit.separable:
            break
        apart = np.zeros(len(full))
        apart[kept] = np.where(np.abs(fit.separating) > SEPARATED * np.abs(fit.separating).max(), fit.separating, 0.0)
        endless += CERTAIN * apart
        if fit.complete:
            return [(name, float(w) if w else None, None, None, None) for name, w in zip(full, endless)]
        rows = rows.where(F.abs(_combined(vector, apart)) <= SEPARATED)
    if not fit.converged:
        warnings.warn("a logit fit ended before its coefficients settled", stacklevel=2)
    errors = np.sqrt(np.clip(np.diag(fit.covariance), 0.0, None))
    out = []
    estimates = dict(zip(kept, zip(fit.coefficients.tolist(), errors.tolist())))
    for j, name in enumerate(full):
        value, error = estimates.get(j, (None, None))
        if endless[j]:
            out.append((name, (value or 0.0) + float(endless[j]), None, None, None))
        elif not error:
            out.append((name, value, error, None, None))
        else:
            z = value / error
            out.append((name, value, error, z, math.erfc(abs(z) / math.sqrt(2.0))))
    return out


def _last_step(samples: DataFrame) -> DataFrame:
    return samples.select("stock", "side", "date", "label", F.element_at("features", -1).alias("xs"))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared location and read it back,
    so iterative fits rescan a table instead of recomputing its lineage."""
    path = fresh_folder(df.sparkSession, name)
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def _scored_logit(rows: DataFrame, coefficients: Sequence[tuple], intercept: bool) -> DataFrame:
    """(stock, date, label, p, prediction, probability) under fitted coefficients."""
    weights = [c[1] or 0.0 for c in coefficients]
    xs = F.concat(F.col("xs"), F.array(F.lit(1.0))) if intercept else F.col("xs")
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-_combined(xs, weights)))
    prediction, probability = decode_probability(F.col("p"))
    return rows.select("stock", "date", "label", p.alias("p")).select(
        "stock", "date", "label", "p", prediction.alias("prediction"), probability.alias("probability")
    )


def fitted_logit(spark: SparkSession, data_dir: str) -> tuple[list[tuple], DataFrame]:
    """Coefficient rows of the last-step logit and its strided test scores."""
    samples, features, _ = study.stock_sample_set(spark, data_dir)
    rows = materialize(_last_step(samples), "logit_rows")
    train = rows.filter(F.col("side") == panel_ops.TRAIN)
    table = fit_logit(train, features)
    test = sample_ops.stride_sample(rows.filter(F.col("side") == panel_ops.TEST), 1)
    return table, _scored_logit(test, table, intercept=False)


def logit_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logit coefficients on the last window step, written with the metrics
    of the strided test rows."""
    table, scored = fitted_logit(spark, data_dir)
    out = fresh_folder(spark, "logit_inference")
    coefficients = spark.createDataFrame(table, "feature string, coefficient double, std_error double, z double, p_value double")
    write_parquet(coefficients.coalesce(1), f"{out}/coefficients")
    metrics = evaluation.metric_table(scored.withColumn("model", F.lit("logit")), 2)
    write_parquet(metrics.coalesce(1), f"{out}/test_metrics")
    return spark.read.parquet(f"{out}/coefficients").select(*LOGIT_COLUMNS)


def decode_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logit test scores decoded into a class and a two-class probability array."""
    _, scored = fitted_logit(spark, data_dir)
    return scored.select("stock", "date", "p", "prediction", "probability")


def flow_targets(features: Sequence[str]) -> list[str]:
    """The investor-flow targets: each category's net scaled volume."""
    return [f for f in features if f.endswith("_net_scaled_volume1")]


@dataclass
class FlowSamples:
    """Last-step rows of every investor-flow target in one written table.

    ``label`` and ``earlier`` hold, per target, its class and its value
    ``window`` rows before.
    """

    rows: DataFrame
    features: list[str]
    targets: list[str]

    def of(self, target: str) -> DataFrame:
        """Rows labelled by ``target``, whose own feature is its earlier value."""
        own, position = self.features.index(target), self.targets.index(target)
        xs = F.transform("xs", lambda x, i: F.when(i == own, F.col("earlier")[position]).otherwise(x))
        return self.rows.select("stock", "side", "date", F.col("label")[position].alias("label"), xs.alias("xs"))


def flow_samples(spark: SparkSession, data_dir: str, window: int = 1, h: int = 1) -> FlowSamples:
    """Series are thinned before rows without an earlier value are dropped,
    so every target keeps the same rows."""
    base = study.load_study(spark, data_dir, window=window, horizon=h)
    targets = flow_targets(base.features)
    rows = base.panel.select(
        "stock",
        "date",
        F.array(*[col(f) for f in base.features]).alias("step"),
        F.array(*[direction_label(col(t)) for t in targets]).alias("label"),
        F.lag(F.array(*[col(t) for t in targets]), window)
        .over(Window.partitionBy("stock").orderBy("date"))
        .alias("earlier"),
    )
    settings = sample_ops.SampleSettings(window=window, horizon=h)
    samples = sample_ops.labelled_samples(rows, F.col("step"), settings, ["stock"], keep=["earlier"])
    known = sample_ops.stride_sample(samples, h).filter(F.col("earlier").isNotNull())
    last = known.select("stock", "side", "date", "label", "earlier", F.element_at("features", -1).alias("xs"))
    return FlowSamples(materialize(last, "flow_samples"), base.features, targets)


def autoregressive_fits(samples: FlowSamples, intercept: bool, parallelism: int = 8) -> dict[str, list[tuple]]:
    """Coefficient rows of each target's last-step logit, fitted on the train side."""

    def fit(target: str) -> list[tuple]:
        train = samples.of(target).filter(F.col("side") == panel_ops.TRAIN)
        return fit_logit(train, samples.features, intercept)

    fits = [partial(fit, target) for target in samples.targets]
    return dict(zip(samples.targets, models.concurrently(samples.rows.sparkSession, fits, parallelism)))


def autoregressive_table(spark: SparkSession, data_dir: str, intercept: bool) -> DataFrame:
    """Coefficients of the autoregressive logit per investor-flow target, written.

    A second table says for each target whether inputs separate its labels, so
    that some coefficients are no estimates.
    """
    fits = autoregressive_fits(flow_samples(spark, data_dir), intercept)
    frame = spark.createDataFrame(
        [(target, *row) for target, table in fits.items() for row in table],
        "target string, feature string, coefficient double, std_error double, z double, p_value double",
    )
    path = fresh_folder(spark, "autoregressive_logit")
    write_parquet(frame.coalesce(1), f"{path}/coefficients")
    separable = F.bool_or(F.col("coefficient").isNotNull() & F.col("std_error").isNull())
    write_parquet(frame.groupBy("target").agg(separable.alias("separable")).coalesce(1), f"{path}/targets")
    return spark.read.parquet(f"{path}/coefficients").select("target", *LOGIT_COLUMNS)


def autoregressive_logit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the no-intercept autoregressive logit per investor-flow target, written."""
    samples = flow_samples(spark, data_dir)
    scored = None
    for target, table in autoregressive_fits(samples, intercept=False).items():
        test = samples.of(target).filter(F.col("side") == panel_ops.TEST)
        own = _scored_logit(test, table, intercept=False).select(
            F.lit(target).alias("target"), F.lit("logit").alias("model"), "*"
        )
        scored = own if scored is None else scored.unionByName(own)
    # Written once: the metrics pass over the predictions several times.
    predictions = materialize(scored, "logit_predictions")
    path = fresh_folder(spark, "autoregressive_logit_scores")
    write_parquet(evaluation.metric_table(predictions, 2, ["target", "model"]).coalesce(1), path)
    return spark.read.parquet(path).select("target", *METRIC_COLUMNS)


def autoregressive_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-intercept autoregressive logit per investor-flow target."""
    return autoregressive_table(spark, data_dir, intercept=False)


def logit_with_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """The autoregressive logit with a constant term."""
    return autoregressive_table(spark, data_dir, intercept=True)
