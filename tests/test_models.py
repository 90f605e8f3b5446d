from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.operators import  models, sweep
from flowlens.plans.experiments import fit_logit

KEYS = ["stock", "date"]


def _frame(spark, x, y, side):
    start = dt.date(2001, 1, 1)
    rows = [
        ("S", start + dt.timedelta(days=i), side, [[float(v) for v in row]], int(label))
        for i, (row, label) in enumerate(zip(x, y))
    ]
    df = spark.createDataFrame(rows, "stock string, date date, side string, features array<array<double>>, label int")
    return models.vectorize(df)


@pytest.fixture(scope="module")
def separable(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3))
    y = (x[:, 0] + 0.5 * x[:, 1] + 0.3 * rng.normal(size=400) > 0).astype(int)
    train = _frame(spark, x[:300], y[:300], "train").cache()
    test = _frame(spark, x[300:], y[300:], "test").cache()
    return x, y, train, test


def test_discriminant_matches_closed_form(separable):
    x, y, train, test = separable
    xt, yt = x[:300], y[:300]
    means = np.array([xt[yt == k].mean(axis=0) for k in (0, 1)])
    scatter = sum(((xt[yt == k] - means[k]).T @ (xt[yt == k] - means[k])) for k in (0, 1))
    inv = np.linalg.pinv(scatter / (len(xt) - 2))
    priors = np.array([(yt == k).mean() for k in (0, 1)])
    scores = x[300:] @ inv @ means.T - 0.5 * np.einsum("kd,dc,kc->k", means, inv, means) + np.log(priors)
    expected = np.exp(scores - scores.max(axis=1, keepdims=True))
    expected /= expected.sum(axis=1, keepdims=True)
    got = models.discriminant(train, test, KEYS, 2).orderBy("date").collect()
    assert np.allclose([r["probability"] for r in got], expected, atol=1e-9)
    assert [r["prediction"] for r in got] == list(expected.argmax(axis=1))


def test_logistic_reaches_the_weighted_optimum(separable):
    x, y, train, test = separable
    got = models.logistic(train, train, 2, KEYS).orderBy("date").collect()
    p = np.array([r["probability"][1] for r in got])
    xt, yt = x[:300], y[:300]
    counts = np.bincount(yt)
    w = len(yt) / (2 * counts[yt])
    # Gradient of 0.5|b|^2 + sum w * logloss at the fitted b, recovered from p.
    residual = w * (p - yt)
    design = np.hstack([xt, np.ones((300, 1))])
    logit = np.log(p / (1 - p))
    coef = np.linalg.lstsq(design, logit, rcond=None)[0]
    grad = design.T @ residual + np.append(coef[:3], 0.0)
    assert np.max(np.abs(grad)) < 1e-3


def test_newton_logit_matches_numpy_and_drops_aliased_columns(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(500, 2))
    y = (rng.random(500) < 1 / (1 + np.exp(-(0.8 * x[:, 0] - 0.4 * x[:, 1])))).astype(int)
    # The third column repeats the first one, so it cannot be identified.
    full = np.hstack([x, x[:, :1]])
    rows = spark.createDataFrame(
        [([float(v) for v in r], int(label)) for r, label in zip(full, y)], "xs array<double>, label int"
    )
    table = {r[0]: r for r in fit_logit(rows, ["a", "b", "a_again"])}
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ beta)))
        info = (x * (p * (1 - p))[:, None]).T @ x
        beta = beta + np.linalg.solve(info, x.T @ (y - p))
    errors = np.sqrt(np.diag(np.linalg.inv(info)))
    assert table["a"][1] == pytest.approx(beta[0], rel=1e-6)
    assert table["b"][1] == pytest.approx(beta[1], rel=1e-6)
    assert table["a"][2] == pytest.approx(errors[0], rel=1e-6)
    assert table["a_again"][1] is None


@pytest.mark.parametrize("fit", ["boosted", "svm", "adaboost", "forests"])
def test_fitted_models_give_valid_rows(separable, fit):
    _, y, train, test = separable
    if fit == "boosted":
        out = models.boosted(train, test, 2, KEYS)
    elif fit == "svm":
        out = models.linear_svm(train, test, 2, KEYS)
    elif fit == "adaboost":
        out = models.adaboost(train, test, 2, KEYS)
    else:
        out, _ = models.forests(train, test, KEYS, variants=[("forest_small", 20, 4, "sqrt")])
    rows = out.collect()
    assert len(rows) == 100
    for r in rows:
        assert sum(r["probability"]) == pytest.approx(1.0, abs=1e-6)
        assert r["prediction"] == int(np.argmax(r["probability"]))
    accuracy = np.mean([r["prediction"] == r["label"] for r in rows])
    majority = max(np.mean(y[300:]), 1 - np.mean(y[300:]))
    assert accuracy > majority


def test_forest_importance_sums_steps():
    class Fitted:
        class featureImportances:
            @staticmethod
            def toArray():
                return np.array([0.1, 0.2, 0.3, 0.4])

    rows = dict(models.forest_importance(Fitted, ["f", "g"], 2))
    assert rows == pytest.approx({"f": 0.4, "g": 0.6})


def test_independent_columns():
    x = np.array([[1.0, 2.0, 3.0], [0.0, 1.0, 1.0], [2.0, 0.0, 2.0]])
    assert models.independent_columns(x.T @ x) == [0, 1]


def test_balanced_weights(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "label int")
    weights = {r["label"]: r["w"] for r in models.balanced_weights(df).collect()}
    assert weights == pytest.approx({0: 4 / 6, 1: 2.0})
    assert models.balanced_weights(df).filter(F.col("w").isNull()).count() == 0


def test_sweep_discriminant_is_exact_per_feature(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(260, 3))
    y = (x[:, 0] + rng.normal(scale=0.5, size=260) > 0.2).astype(int)
    x[:, 2] = 1.5  # a constant feature: no variance, priors only
    train = _frame(spark, x[:200], y[:200], "train")
    test = _frame(spark, x[200:], y[200:], "test")
    names = ["f0", "f1", "f2"]
    out = sweep.sweep_predictions(train, test, names, 2, KEYS).cache()
    assert out.count() == 60 * 3 * len(sweep.SWEEP_MODELS)
    xt, yt = x[:200], y[:200]
    priors = np.array([(yt == k).mean() for k in (0, 1)])
    for j, name in enumerate(names):
        got = out.filter((F.col("model") == "discriminant") & (F.col("target") == name)).orderBy("date").collect()
        means = np.array([xt[yt == k, j].mean() for k in (0, 1)])
        var = sum(((xt[yt == k, j] - means[k]) ** 2).sum() for k in (0, 1)) / (200 - 2)
        inv = 1.0 / var if var > 0 else 0.0
        scores = np.outer(x[200:, j], inv * means) - 0.5 * inv * means**2 + np.log(priors)
        expected = np.exp(scores - scores.max(axis=1, keepdims=True))
        expected /= expected.sum(axis=1, keepdims=True)
        assert np.allclose([r["probability"] for r in got], expected, atol=1e-9)
    for r in out.collect():
        assert sum(r["probability"]) == pytest.approx(1.0, abs=1e-9)
        assert r["prediction"] in (0, 1)
    tree_accuracy = out.filter((F.col("target") == "f0") & (F.col("model") == "forest_63")).select(
        F.avg((F.col("prediction") == F.col("label")).cast("double"))
    ).first()[0]
    assert tree_accuracy > 0.7


def _window_frame(spark, x, y, side):
    """Samples of windows with several steps."""
    start = dt.date(2001, 1, 1)
    rows = [("S", start + dt.timedelta(days=i), side, w.tolist(), int(k)) for i, (w, k) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "stock string, date date, side string, features array<array<double>>, label int")


@pytest.mark.parametrize("classes", [2, 3])
def test_sweep_equals_models_fitted_on_one_feature(spark, classes):
    rng = np.random.default_rng(classes)
    x = rng.normal(size=(400, 3, 2))
    signal = x[:, 0, 0] + x[:, 2, 0] + rng.normal(scale=0.5, size=400)
    y = np.digitize(signal, [0.0] if classes == 2 else [-0.7, 0.7])
    train, test = _window_frame(spark, x[:300], y[:300], "train"), _window_frame(spark, x[300:], y[300:], "test")
    got = sweep.sweep_predictions(train, test, ["f0", "f1"], classes, KEYS).toPandas()
    assert set(got.groupby(["target", "model"]).size()) == {100} and set(got["model"]) == set(sweep.SWEEP_MODELS)
    for model, scores in got[got["target"] == "f0"].groupby("model"):
        assert (scores["prediction"] == scores["label"]).mean() > (0.75 if classes == 2 else 0.6), model
    # Logistic and discriminant models have one optimum, so one feature alone must give the same.
    alone = [models.vectorize(_window_frame(spark, part[:, :, :1], k, side)) for part, k, side in ((x[:300], y[:300], "train"), (x[300:], y[300:], "test"))]
    want = {
        "logistic": models.logistic(*alone, classes, KEYS),
        "discriminant": models.discriminant(*alone, KEYS, classes),
    }
    for model, frame in want.items():
        expected = np.stack(frame.toPandas().sort_values("date")["probability"])
        found = np.stack(got[(got["target"] == "f0") & (got["model"] == model)].sort_values("date")["probability"])
        assert np.allclose(found, expected, atol=1e-4)


def test_one_feature_boosting_equals_the_comparison(spark):
    rng = np.random.default_rng(9)
    values = rng.integers(0, 8, 300).astype(float)
    y = (rng.random(300) < 0.1 + 0.1 * values).astype(int)
    frame = models.vectorize(_window_frame(spark, values[:, None, None], y, "train"))
    want = np.stack(models.boosted(frame, frame, 2, KEYS).toPandas().sort_values("date")["probability"])
    counts = np.stack([np.bincount(values[y == k].astype(int), minlength=8) for k in (0, 1)], axis=1)
    got = sweep.boosted_chances(np.arange(8)[:, None], counts.astype(float))
    assert np.allclose(got[values.astype(int)], want, atol=1e-6)


def test_inputs_that_separate_labels(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(400, 3))
    # The third input is rare and then decides the label; the others only make it likelier.
    x[:380, 2] = 0.0
    y = (rng.random(400) < 1 / (1 + np.exp(-(x[:, 0] - 0.5 * x[:, 1])))).astype(int)
    y[380:] = x[380:, 2] > 0

    def rows(chosen, labels):
        return spark.createDataFrame([(v.tolist(), int(k)) for v, k in zip(chosen, labels)], "xs array<double>, label int")

    names = ["a", "b", "c"]
    partly = fit_logit(rows(x, y), names)
    usual = fit_logit(rows(x[:380], y[:380]), names)
    for got, want in zip(partly[:2], usual[:2]):
        assert got[1:] == pytest.approx(want[1:], rel=1e-4)
    assert partly[2][1] > 0 and partly[2][2:] == (None, None, None)
    complete = (x @ [1.0, -2.0, 0.5] > 0).astype(int)
    assert all(row[1] is not None and row[2] is None for row in fit_logit(rows(x, complete), names))
    noisy = np.where(rng.random(400) < 0.1, 1 - complete, complete)
    fit = models.newton_logit(rows(x[:, :2], noisy), F.col("xs"), 2)
    assert fit.converged and not fit.separable
