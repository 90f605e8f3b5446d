"""Baselines, confusion tables and classification metrics.

Every metric is an aggregate over prediction rows grouped by model (and
target), so scoring is one distributed pass however many samples there
are.  The exact ROC AUC avoids one global sort: scores are cut into range
buckets at approximate quantiles, and each bucket is ordered on its own
with an offset carried from the buckets below.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.expressions import one_hot, ratio

METRIC_NAMES = ["accuracy", "precision", "recall", "f_score", "auc"]

# Range buckets used by the exact AUC.
AUC_BUCKETS = 256


def majority_baseline(test: DataFrame, classes: int, series: Sequence[str] = ("stock",)) -> DataFrame:
    """Predict each series' most frequent test label (lowest class on ties)."""
    counts = test.groupBy(*series, "label").agg(F.count(F.lit(1)).alias("_c"))
    best = Window.partitionBy(*series).orderBy(F.col("_c").desc(), F.col("label").asc())
    mode = (
        counts.withColumn("_r", F.row_number().over(best))
        .filter(F.col("_r") == 1)
        .select(*series, F.col("label").alias("prediction"))
    )
    joined = test.join(mode, list(series), "left")
    return joined.withColumn("probability", one_hot(F.col("prediction"), classes))


def persistence_baseline(
    test: DataFrame,
    unsplit: DataFrame,
    horizon: int,
    classes: int,
    series: Sequence[str] = ("stock",),
) -> DataFrame:
    """Predict each test label by the label ``horizon`` rows earlier in the
    unsplit series; NULL when the series has no such row."""
    w = Window.partitionBy(*series).orderBy("date")
    previous = unsplit.select(
        *series, "date", F.lag("label", horizon).over(w).alias("prediction")
    )
    joined = test.join(previous, [*series, "date"], "left")
    return joined.withColumn("probability", one_hot(F.col("prediction"), classes))


def confusion_matrix(predictions: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Counts by true and predicted class; NULL predictions are left out."""
    return (
        predictions.filter(F.col("prediction").isNotNull() & F.col("label").isNotNull())
        .groupBy(*keys, "label", "prediction")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def binary_metrics(confusion: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Accuracy and class-1 precision, recall and F score; 0 when undefined."""

    def cells(label: int, prediction: int) -> Column:
        hit = (F.col("label") == label) & (F.col("prediction") == prediction)
        return F.sum(F.when(hit, F.col("count")).otherwise(F.lit(0)))

    sums = confusion.groupBy(*keys).agg(
        cells(1, 1).alias("tp"),
        cells(0, 1).alias("fp"),
        cells(1, 0).alias("fn"),
        cells(0, 0).alias("tn"),
        F.sum("count").alias("n"),
    )
    precision = _zero_if_null(ratio(F.col("tp"), F.col("tp") + F.col("fp")))
    recall = _zero_if_null(ratio(F.col("tp"), F.col("tp") + F.col("fn")))
    scored = sums.withColumn("precision", precision).withColumn("recall", recall)
    f_score = _zero_if_null(
        ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )
    return scored.select(
        *keys,
        _zero_if_null(ratio(F.col("tp") + F.col("tn"), F.col("n"))).alias("accuracy"),
        "precision",
        "recall",
        f_score.alias("f_score"),
        F.col("n").cast("bigint").alias("n"),
    )


def weighted_metrics(confusion: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Support-weighted precision, recall and F score over the true classes."""
    keys = list(keys)
    support = confusion.groupBy(*keys, F.col("label").alias("cls")).agg(
        F.sum("count").alias("support"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(F.lit(0))).alias("tp"),
    )
    predicted = confusion.groupBy(*keys, F.col("prediction").alias("cls")).agg(
        F.sum("count").alias("predicted")
    )
    per_class = support.join(predicted, [*keys, "cls"], "left")
    precision = _zero_if_null(ratio(F.col("tp"), F.col("predicted")))
    recall = _zero_if_null(ratio(F.col("tp"), F.col("support")))
    per_class = per_class.withColumn("p", precision).withColumn("r", recall)
    per_class = per_class.withColumn(
        "f", _zero_if_null(ratio(2 * F.col("p") * F.col("r"), F.col("p") + F.col("r")))
    )
    totals = per_class.groupBy(*keys).agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("correct"),
        F.sum(F.col("support") * F.col("p")).alias("wp"),
        F.sum(F.col("support") * F.col("r")).alias("wr"),
        F.sum(F.col("support") * F.col("f")).alias("wf"),
    )
    return totals.select(
        *keys,
        ratio(F.col("correct"), F.col("n")).alias("accuracy"),
        ratio(F.col("wp"), F.col("n")).alias("precision"),
        ratio(F.col("wr"), F.col("n")).alias("recall"),
        ratio(F.col("wf"), F.col("n")).alias("f_score"),
        F.col("n").cast("bigint").alias("n"),
    )


def pairwise_auc(scored: DataFrame, keys: Sequence[str], buckets: int = AUC_BUCKETS) -> DataFrame:
    """Exact AUC per group from rows (keys..., score, positive boolean).

    AUC = sum over positives of (negatives scoring lower + half the tied
    negatives) / (positives * negatives); NULL when a group lacks positives
    or negatives.  Scores are first reduced to distinct values, then cut
    into range buckets at approximate quantiles so no group is sorted in
    one task.
    """
    keys = list(keys)
    counts = scored.groupBy(*keys, "score").agg(
        F.sum(F.when(F.col("positive"), 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("positive"), 0).otherwise(1)).alias("neg"),
    )
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*keys).agg(
        F.percentile_approx("score", fractions, 10_000).alias("bounds")
    )
    bucketed = counts.join(bounds, keys).withColumn(
        "bucket", F.size(F.filter(F.col("bounds"), lambda b: b < F.col("score")))
    )
    per_bucket = bucketed.groupBy(*keys, "bucket").agg(F.sum("neg").alias("bucket_neg"))
    below = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("offset", F.coalesce(F.sum("bucket_neg").over(below), F.lit(0)))
    within = Window.partitionBy(*keys, "bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.join(offsets.select(*keys, "bucket", "offset"), [*keys, "bucket"]).withColumn(
        "neg_below", F.col("offset") + F.coalesce(F.sum("neg").over(within), F.lit(0))
    )
    credit = F.col("pos") * (F.col("neg_below") + F.lit(0.5) * F.col("neg"))
    totals = ranked.groupBy(*keys).agg(
        F.sum(credit).alias("credit"), F.sum("pos").alias("P"), F.sum("neg").alias("N")
    )
    return totals.select(
        *keys,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("credit") / (F.col("P") * F.col("N"))).alias("auc"),
    )


def roc_auc(predictions: DataFrame, classes: int, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Binary AUC on the class-1 probability, or the unweighted mean of the
    one-vs-rest AUCs over the classes present among the labels."""
    keys = list(keys)
    rows = predictions.filter(F.col("probability").isNotNull() & F.col("label").isNotNull())
    if classes == 2:
        scored = rows.select(
            *keys,
            F.element_at("probability", 2).alias("score"),
            (F.col("label") == 1).alias("positive"),
        )
        return pairwise_auc(scored, keys)
    scored = rows.select(
        *keys,
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(classes - 1)),
                lambda c: F.struct(
                    c.alias("cls"),
                    F.element_at("probability", c + 1).alias("score"),
                    (F.col("label") == c).alias("positive"),
                ),
            )
        ).alias("o"),
    ).select(*keys, "o.cls", "o.score", "o.positive")
    per_class = pairwise_auc(scored, [*keys, "cls"])
    return per_class.groupBy(*keys).agg(F.avg("auc").alias("auc"))


def metric_table(
    predictions: DataFrame, classes: int, keys: Sequence[str] = ("model",)
) -> DataFrame:
    """accuracy, precision, recall, f_score, auc and n per group."""
    confusion = confusion_matrix(predictions, keys)
    base = binary_metrics(confusion, keys) if classes == 2 else weighted_metrics(confusion, keys)
    scored = predictions.filter(F.col("prediction").isNotNull())
    auc = roc_auc(scored, classes, keys)
    return base.join(auc, list(keys), "left").select(
        *keys, "accuracy", "precision", "recall", "f_score", "auc", "n"
    )


def long_metrics(metrics: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """One row per (keys..., metric) with its value."""
    return metrics.unpivot(list(keys), METRIC_NAMES, "metric", "value")


def metric_matrix(metrics: DataFrame, models: Sequence[str]) -> DataFrame:
    """Metric by model: one row per metric name, one column per model."""
    long = long_metrics(metrics, ["model"])
    return long.groupBy("metric").pivot("model", list(models)).agg(F.first("value"))


def normalized_metrics(long: DataFrame, keys: Sequence[str] = ("target",)) -> DataFrame:
    """Each value over the best model's value of the same metric; NULL when
    that best value is 0 or NULL."""
    best = F.max("value").over(Window.partitionBy(*keys, "metric"))
    return long.withColumn(
        "normalized", F.when(best != 0, F.col("value") / best)
    )


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights ``n / (K * n_k)`` for the classes present."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_k"))
    totals = Window.partitionBy()
    return counts.select(
        "label",
        "n_k",
        (F.sum("n_k").over(totals) / (F.count(F.lit(1)).over(totals) * F.col("n_k"))).alias("weight"),
    )
