from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowlens.functions.expressions import argmax, decode_probability, flatten_window
from flowlens.operators import evaluation, samples as sample_ops
from flowlens.operators.prices import price_features
from flowlens.plans import ingest as ingest_jobs
from flowlens.plans import study

from oracle import assert_matches_sql


@pytest.mark.parametrize(
    "job,sql",
    [
        (ingest_jobs.quotes_ingest, ingest_jobs.QUOTES_INGEST_SQL),
        (ingest_jobs.index_ingest, ingest_jobs.INDEX_INGEST_SQL),
        (study.price_features, study.PRICE_FEATURES_SQL),
        (study.horizon_returns, study.HORIZON_RETURNS_SQL),
        (study.forward_returns, study.FORWARD_RETURNS_SQL),
        (study.excess_returns, study.EXCESS_RETURNS_SQL),
        (study.index_returns, study.INDEX_RETURNS_SQL),
        (study.rolling_volatility, study.ROLLING_VOLATILITY_SQL),
        (study.intraday_volatility, study.INTRADAY_VOLATILITY_SQL),
        (study.target_return, study.TARGET_RETURN_SQL),
        (study.direction_labels, study.DIRECTION_LABELS_SQL),
        (study.time_split, study.TIME_SPLIT_SQL),
        (study.lead_labels, study.LEAD_LABELS_SQL),
        (study.class_weights, study.CLASS_WEIGHTS_SQL),
        (study.majority_baseline, study.MAJORITY_BASELINE_SQL),
        (study.persistence_baseline, study.PERSISTENCE_BASELINE_SQL),
        (study.confusion_matrix, study.CONFUSION_MATRIX_SQL),
        (study.binary_metrics, study.BINARY_METRICS_SQL),
        (study.roc_auc, study.ROC_AUC_SQL),
        (study.metric_matrix, study.METRIC_MATRIX_SQL),
        (study.write_results, study.WRITE_RESULTS_SQL),
        (study.validation_split, study.VALIDATION_SPLIT_SQL),
        (study.fractional_split, study.FRACTIONAL_SPLIT_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_study_jobs_match_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


def _day(d: int) -> dt.date:
    return dt.date(2005, 1, d)


def test_price_features_small_case(spark):
    # Quotes newest first on purpose, with a zero volume; the 5th has no close
    # and is dropped before any lag.
    quotes = spark.createDataFrame(
        [
            ("A", _day(10), 9.0, 9.9, 100),
            ("A", _day(7), 11.0, 9.9, 200),
            ("A", _day(4), 10.5, 11.0, 0),
            ("A", _day(3), 10.0, 10.0, 100),
        ],
        "stock string, date date, open double, close double, volume bigint",
    )
    index = spark.createDataFrame(
        [(_day(3), 100.0), (_day(4), 102.0), (_day(5), 100.0), (_day(7), 105.0)],
        "date date, close double",
    )
    rows = {r["date"]: r for r in price_features(quotes, index, k=1, n=2).collect()}
    assert rows[_day(3)]["price_change"] is None
    assert rows[_day(3)]["night_change"] == pytest.approx(0.05)
    assert rows[_day(4)]["price_change"] == pytest.approx(0.1)
    assert rows[_day(4)]["k_excess_return"] == pytest.approx(0.08)
    assert rows[_day(4)]["volume_change"] == pytest.approx(-1.0)
    assert rows[_day(7)]["volume_change"] is None
    assert rows[_day(7)]["k_excess_return"] == pytest.approx(-0.1 - 0.05)
    assert rows[_day(7)]["volatility"] == pytest.approx(2.244994, rel=1e-6)
    assert rows[_day(10)]["k_excess_return"] is None
    assert rows[_day(10)]["volatility"] == pytest.approx(1.122497, rel=1e-6)
    assert rows[_day(10)]["day_change"] == pytest.approx(0.1)


def test_windows_and_labels_small_case(spark):
    ys = [0.02, -0.01, 0.0, -0.03, 0.01, 0.05]
    panel = spark.createDataFrame(
        [("S", dt.date(2001, 1, t), float(t), 10.0 * t, y) for t, y in enumerate(ys, start=1)],
        "stock string, date date, x double, z double, y double",
    )
    split = dt.date(2010, 1, 1)

    def labels(**kw):
        settings = sample_ops.SampleSettings(window=2, split=split, **kw)
        out = sample_ops.build_samples(panel, ["x", "z"], settings).filter(F.col("side") == "train")
        return {r["date"].day: r["label"] for r in out.collect()}

    assert labels() == {2: 0, 3: 1, 4: 0, 5: 1, 6: 1}
    assert labels(threshold=0.01) == {2: 1, 3: 1, 4: 0, 5: 1, 6: 2}
    assert labels(lead_lag=True) == {2: 1, 3: 0, 4: 1, 5: 1}
    first = (
        sample_ops.build_samples(panel, ["x", "z"], sample_ops.SampleSettings(window=2, split=split))
        .filter(F.col("date") == dt.date(2001, 1, 2))
        .select(
            flatten_window(F.col("features"), "time_major").alias("t"),
            flatten_window(F.col("features"), "feature_major").alias("f"),
        )
        .first()
    )
    assert first["t"] == [1.0, 10.0, 2.0, 20.0]
    assert first["f"] == [1.0, 2.0, 10.0, 20.0]


def test_no_window_crosses_a_stock_or_side(spark):
    rows = [("A", dt.date(2005, 1, d), float(d), 0.01) for d in range(3, 8)] + [
        ("B", dt.date(2005, 1, d), float(-d), 0.01) for d in range(3, 8)
    ]
    panel = spark.createDataFrame(rows, "stock string, date date, x double, y double")
    settings = sample_ops.SampleSettings(window=2, split=dt.date(2005, 1, 5))
    out = sample_ops.build_samples(panel, ["x"], settings).collect()
    # Each side of each stock with n rows yields n - 1 windows.
    counts = {}
    for r in out:
        counts[(r["stock"], r["side"])] = counts.get((r["stock"], r["side"]), 0) + 1
        xs = [step[0] for step in r["features"]]
        assert all((x > 0) == (r["stock"] == "A") for x in xs)
    assert counts == {("A", "train"): 2, ("A", "test"): 2, ("B", "train"): 2, ("B", "test"): 2}


def test_metric_examples(spark):
    binary = spark.createDataFrame(
        [("m", l, p, [1 - s, s]) for l, p, s in [(1, 1, 0.9), (1, 1, 0.6), (1, 0, 0.5), (0, 1, 0.6), (0, 0, 0.2)]],
        "model string, label int, prediction int, probability array<double>",
    )
    m = evaluation.binary_metrics(evaluation.confusion_matrix(binary)).first()
    assert (m["accuracy"], m["precision"], m["recall"], m["f_score"]) == pytest.approx((0.6, 2 / 3, 2 / 3, 2 / 3))
    assert evaluation.roc_auc(binary, 2).first()["auc"] == pytest.approx(0.75)

    def onehot(c):
        return [1.0 if i == c else 0.0 for i in range(3)]

    ternary = spark.createDataFrame(
        [("m", l, p, onehot(p)) for l, p in [(0, 0), (0, 1), (1, 1), (1, 1), (2, 0)]],
        "model string, label int, prediction int, probability array<double>",
    )
    w = evaluation.weighted_metrics(evaluation.confusion_matrix(ternary)).first()
    assert (w["accuracy"], w["precision"], w["recall"], w["f_score"]) == pytest.approx((0.6, 7 / 15, 0.6, 13 / 25))
    assert evaluation.roc_auc(ternary, 3).first()["auc"] == pytest.approx(23 / 36)


def test_auc_matches_brute_force_with_ties(spark):
    import random

    rng = random.Random(7)
    rows = [("m", rng.randint(0, 1), round(rng.random(), 2)) for _ in range(800)]
    df = spark.createDataFrame(rows, "model string, label int, s double").select(
        "model", "label", F.lit(0).alias("prediction"), F.array(1 - F.col("s"), F.col("s")).alias("probability")
    )
    pos = [s for _, l, s in rows if l == 1]
    neg = [s for _, l, s in rows if l == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert evaluation.roc_auc(df, 2).first()["auc"] == pytest.approx(brute, abs=1e-12)


def test_decode_prediction(spark):
    df = spark.createDataFrame([(0.5,), (0.7,), (None,)], "p double")
    pred, prob = decode_probability(F.col("p"))
    out = df.select(pred.alias("c"), prob.alias("a"), argmax(F.array(F.lit(0.2), F.lit(0.5), F.lit(0.5))).alias("m")).collect()
    assert [r["c"] for r in out] == [0, 1, None]
    assert out[1]["a"] == pytest.approx([0.3, 0.7])
    assert out[0]["m"] == 1


def test_stride_sample_keeps_inner_multiples(spark):
    rows = [("S", "test", dt.date(2005, 2, d), 1) for d in range(1, 11)]
    df = spark.createDataFrame(rows, "stock string, side string, date date, label int")
    kept = sorted(r["date"].day for r in sample_ops.stride_sample(df, 2).collect())
    # 0-based rows 2, 4, 6 (below n - h = 8) are days 3, 5 and 7.
    assert kept == [3, 5, 7]


def test_stratified_split_sizes(spark, sf001):
    parts = study.stratified_split(spark, sf001)
    sizes = {(r["label"], r["part"]): r["count"] for r in parts.groupBy("label", "part").count().collect()}
    for label in {k[0] for k in sizes}:
        n = sum(v for (l, _), v in sizes.items() if l == label)
        assert sizes.get((label, "train"), 0) == (3 * n) // 5
        assert sizes.get((label, "validation"), 0) == n // 5
    again = study.stratified_split(spark, sf001)
    assert parts.exceptAll(again).count() == 0
