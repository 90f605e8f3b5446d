from __future__ import annotations

import numpy as np

from flowlens.operators import network


def windows(spark, x, y):
    rows = [(i, [[float(v) for v in row]], int(k)) for i, (row, k) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "i int, features array<array<double>>, label int")


def test_gradient_against_differences():
    rng = np.random.default_rng(1)
    net = network.new_network([4, 5, 3, 3])
    x, y = rng.normal(size=(20, 4)), rng.integers(0, 3, 20)

    def loss(weights):
        return -np.log(network.Network(net.sizes, weights).activations(x)[-1][np.arange(20), y]).mean()

    steps = np.eye(len(net.weights)) * 1e-6
    numeric = [(loss(net.weights + s) - loss(net.weights - s)) / 2e-6 for s in steps]
    np.testing.assert_allclose(net.gradient(x, y), numeric, atol=1e-7)


def test_learns_what_no_linear_model_can_and_keeps_the_best_weights(spark):
    rng = np.random.default_rng(2)
    x = rng.uniform(-1, 1, size=(2400, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(int)
    fit, validation = windows(spark, x[:1600], y[:1600]), windows(spark, x[1600:2000], y[1600:2000])
    trained = network.train_network(fit, validation, [3, 64, 32, 2], max_epochs=40, patience=8)
    assert trained.accuracy > 0.9
    again = network.classify(trained.network, validation, ["i"]).toPandas()
    assert (again["prediction"] == again["label"]).mean() == trained.accuracy
    scored = network.classify(trained.network, windows(spark, x[2000:], y[2000:]), ["i"]).toPandas()
    chances = np.stack(scored["probability"].to_numpy())
    np.testing.assert_allclose(chances.sum(axis=1), 1.0)
    assert (chances.argmax(axis=1) == scored["prediction"]).all()
    assert (scored["prediction"] == scored["label"]).mean() > 0.85


def test_stops_when_validation_does_not_improve(spark):
    rng = np.random.default_rng(3)
    x, noise = rng.normal(size=(300, 2)), rng.integers(0, 2, 300)
    trained = network.train_network(windows(spark, x[:200], noise[:200]), windows(spark, x[200:], noise[200:]), [2, 8, 2], 60, 3)
    assert trained.epochs < 60
    unchecked = network.train_network(windows(spark, x, noise), windows(spark, x[:0], noise[:0]), [2, 8, 2], 2)
    assert (unchecked.epochs, unchecked.accuracy) == (2, None)
