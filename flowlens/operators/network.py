"""Feed-forward network trained by mini-batches on all partitions at once.

Every epoch is one pass over the samples.  A task starts from the common
weights and optimizer state, takes an Adam step for each mini-batch of its own
rows and returns where it arrived; the next epoch starts from the average.  The
same pass scores the validation rows with the weights that it started from.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.expressions import argmax, flatten_window
from flowlens.operators.models import SEED, spread

HIDDEN_LAYERS = (64, 32)
MAX_EPOCHS = 500
PATIENCE = 20
MINI_BATCH = 64
LEARNING_RATE = 0.001
#: Decay of the running means of gradients and of their squares.
DECAYS = (0.9, 0.999)


class Network(NamedTuple):
    """All weights in one vector; ``sizes`` has the nodes of each layer."""

    sizes: tuple[int, ...]
    weights: np.ndarray

    def layers(self, vector: np.ndarray | None = None) -> list[np.ndarray]:
        """A view per layer: a row per node below, and one for the constant."""
        vector, start, views = self.weights if vector is None else vector, 0, []
        for below, above in zip(self.sizes, self.sizes[1:]):
            end = start + (below + 1) * above
            views.append(vector[start:end].reshape(below + 1, above))
            start = end
        return views

    def activations(self, x: np.ndarray) -> list[np.ndarray]:
        """Values of every layer: the inputs, the hidden nodes and the class probabilities."""
        values = [x]
        for layer in self.layers():
            values.append(np.maximum(values[-1], 0.0 if len(values) > 1 else -np.inf) @ layer[:-1] + layer[-1])
        scores = np.exp(values[-1] - values[-1].max(axis=1, keepdims=True))
        return [*values[:-1], scores / scores.sum(axis=1, keepdims=True)]

    def gradient(self, x: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Gradient of the mean cross-entropy."""
        values = self.activations(x)
        error = (values[-1] - np.eye(self.sizes[-1])[labels]) / len(x)
        gradient = np.empty_like(self.weights)
        for i in reversed(range(len(self.sizes) - 1)):
            below = np.maximum(values[i], 0.0) if i else values[i]
            view = self.layers(gradient)[i]
            view[:-1], view[-1] = below.T @ error, error.sum(axis=0)
            error = (error @ self.layers()[i][:-1].T) * (values[i] > 0)
        return gradient


class Training(NamedTuple):
    network: Network
    epochs: int
    accuracy: float | None


def new_network(sizes: Sequence[int], seed: int = SEED) -> Network:
    """Random weights that keep the spread of values from layer to layer; constants start at 0."""
    rng = np.random.default_rng(seed)
    parts = [
        np.vstack([rng.normal(0.0, np.sqrt(2.0 / below), (below, above)), np.zeros((1, above))]).ravel()
        for below, above in zip(sizes, sizes[1:])
    ]
    return Network(tuple(sizes), np.concatenate(parts))


def adam_steps(network: Network, means: np.ndarray, squares: np.ndarray, turn: int, x: np.ndarray, labels: np.ndarray) -> int:
    """Step through the rows in mini-batches, changing the weights and running means in place; return the steps so far."""
    for start in range(0, len(x), MINI_BATCH):
        turn += 1
        gradient = network.gradient(x[start : start + MINI_BATCH], labels[start : start + MINI_BATCH])
        means += (1.0 - DECAYS[0]) * (gradient - means)
        squares += (1.0 - DECAYS[1]) * (gradient**2 - squares)
        step = means / (1.0 - DECAYS[0] ** turn) / (np.sqrt(squares / (1.0 - DECAYS[1] ** turn)) + 1e-7)
        network.weights[:] -= LEARNING_RATE * step
    return turn


def train_network(
    fit: DataFrame, validation: DataFrame, sizes: Sequence[int], max_epochs: int = MAX_EPOCHS, patience: int = PATIENCE
) -> Training:
    """Train until the validation accuracy has not risen for ``patience`` epochs; keep the best weights.

    Without validation rows training goes on for ``max_epochs``.
    """
    columns = ["label", flatten_window(F.col("features")).alias("xs")]
    rows = spread(fit).select(*columns, F.lit(True).alias("fits")).union(validation.select(*columns, F.lit(False)))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    network = best = new_network(sizes)
    means, squares = np.zeros_like(network.weights), np.zeros_like(network.weights)
    turn, waited, accuracy, epoch = 0, 0, None, 0

    def run(batches: Iterator[pd.DataFrame], state: tuple, epoch: int) -> Iterator[pd.DataFrame]:
        common, means, squares, turn = state
        own = Network(common.sizes, common.weights.copy())
        means, squares = means.copy(), squares.copy()
        rng = np.random.default_rng(epoch)
        fitted = checked = right = 0
        for batch in batches:
            x, labels, fits = np.stack(batch["xs"].to_numpy()), batch["label"].to_numpy(), batch["fits"].to_numpy(bool)
            if not fits.all():
                right += int((common.activations(x[~fits])[-1].argmax(axis=1) == labels[~fits]).sum())
                checked += int((~fits).sum())
            order = rng.permutation(np.flatnonzero(fits))
            turn = adam_steps(own, means, squares, turn, x[order], labels[order])
            fitted += len(order)
        arrived = np.concatenate([own.weights, means, squares]) if fitted else np.empty(0)
        yield pd.DataFrame({"arrived": [arrived], "turn": turn, "fitted": fitted, "checked": checked, "right": right})

    while True:
        state = network, means, squares, turn
        passed = rows.mapInPandas(
            lambda it, s=state, e=epoch: run(it, s, e), "arrived array<double>, turn long, fitted long, checked long, right long"
        )
        moved = F.when(F.col("fitted") > 0, F.col("arrived")).otherwise(F.array_repeat(F.lit(0.0), 3 * len(means)))
        total = passed.agg(
            Summarizer.mean(array_to_vector(moved), F.col("fitted").cast("double")).alias("mean"),
            F.max("turn").alias("turn"), F.sum("checked").alias("checked"), F.sum("right").alias("right"),
        ).first()
        reached = total["right"] / total["checked"] if total["checked"] else None
        if reached is None or accuracy is None or reached > accuracy:
            best, accuracy, waited = network, reached, 0
        else:
            waited += 1
        if epoch == max_epochs or waited >= patience:
            break
        weights, means, squares = total["mean"].toArray().reshape(3, -1)
        network, turn, epoch = Network(network.sizes, weights), total["turn"], epoch + 1
    rows.unpersist()
    return Training(best, epoch, accuracy)


def classify(network: Network, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Rows (keep..., label, prediction, probability) for samples with a ``features`` window."""
    types = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in keep)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chances = network.activations(np.stack(batch["xs"].to_numpy()))[-1]
            yield batch.drop(columns="xs").assign(probability=list(chances))

    flat = rows.select(*keep, "label", flatten_window(F.col("features")).alias("xs"))
    scored = flat.mapInPandas(score, f"{types}, label int, probability array<double>")
    return scored.select(*keep, "label", argmax(F.col("probability")).alias("prediction"), "probability")


def neural(
    fit: DataFrame, validation: DataFrame, test: DataFrame, classes: int, keep: Sequence[str], hidden: Sequence[int] = HIDDEN_LAYERS
) -> DataFrame:
    """Train on ``fit``, stop early on ``validation`` and classify ``test``."""
    inputs = fit.select(F.size(flatten_window(F.col("features"))).alias("inputs")).first()["inputs"]
    trained = train_network(fit, validation, [inputs, *hidden, classes])
    return classify(trained.network, test, keep)
