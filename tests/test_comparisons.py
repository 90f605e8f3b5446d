"""Model comparisons on stock pairs and investor direction, and the backtest, with few trees."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest

from flowlens.operators import models
from flowlens.plans import experiments, study

MODELS = {"discriminant", "logistic", "boosted", "forest_63", "majority", "persistence"}


@pytest.fixture(autouse=True)
def few_trees(monkeypatch):
    monkeypatch.setattr(models, "BOOST_ROUNDS", 2)
    monkeypatch.setattr(models, "forests", partial(models.forests, variants=[("forest_63", 3, 4, "sqrt")]))


def check_scores(rows, baselines):
    """``baselines`` maps a model to its expected accuracy and number of rows."""
    assert {r.model for r in rows} == MODELS
    for row in rows:
        assert all(0 <= v <= 1 for v in (row.accuracy, row.precision, row.recall, row.f_score))
        if row.model in baselines:
            accuracy, n = baselines[row.model]
            assert (row.accuracy, row.n) == (pytest.approx(accuracy), n)


def test_investor_direction(spark, sf0001):
    rows = experiments.investor_model_comparison(spark, sf0001).collect()
    panel = study.feature_panel(spark, sf0001).toPandas().sort_values(["stock", "date"])
    targets = [c for c in panel.columns if c.endswith("_net_scaled_volume1")]
    assert {r.target for r in rows} == set(targets)
    for target in targets:
        now = (panel[target] >= 0).astype(int)
        following = now.groupby(panel.stock).shift(-1)
        first = panel.groupby("stock").cumcount() == 0
        used = (panel.date >= study.panel_ops.SPLIT_DATE) & following.notna() & ~first
        accuracy = (now[used] == following[used]).mean()
        check_scores([r for r in rows if r.target == target], {"persistence": (accuracy, int(used.sum()))})


def test_backtest(spark, sf0001):
    rows = experiments.signal_backtest(spark, sf0001).collect()
    assert {r.model for r in rows} == MODELS - {"majority"}
    panel = study.feature_panel(spark, sf0001).toPandas().sort_values(["stock", "date"])
    for stock, own in panel.groupby("stock"):
        close = own.close.to_numpy()
        returns = close[1:] / close[:-1] - 1
        begin = int(np.searchsorted(own.date.to_numpy(), study.panel_ops.SPLIT_DATE))
        held = returns[begin:][returns[begin - 1 : -1] >= 0]
        (row,) = [r for r in rows if r.stock == stock and r.model == "persistence"]
        assert (row.samples, row.held) == (len(returns) - begin, len(held))
        assert row.hold_return == pytest.approx(close[-1] / close[begin] - 1)
        assert row.strategy_return == pytest.approx(np.prod(1 + held) - 1)
