"""The autoregressive logit of investor flows against samples built with pandas."""

from __future__ import annotations

from functools import partial

import numpy as np

from flowlens.operators import models
from flowlens.plans import experiments, study


def expected_rows(panel, target):
    """Rows of both sides without each series' first and last, ``target`` replaced by its previous value."""
    panel = panel.assign(label=(panel[target] >= 0).astype(int), **{target: panel.groupby("stock")[target].shift(1)})
    split = study.panel_ops.SPLIT_DATE
    for side, rows in (("train", panel[panel.date <= split]), ("test", panel[panel.date >= split])):
        place = rows.groupby("stock").cumcount()
        left = rows.groupby("stock").cumcount(ascending=False)
        yield side, rows[(place > 0) & (left > 0)]


def test_samples_and_scores(spark, sf0001, monkeypatch):
    panel = study.feature_panel(spark, sf0001).toPandas().sort_values(["stock", "date"])
    samples = experiments.flow_samples(spark, sf0001)
    for target in (samples.targets[0], samples.targets[-1]):
        actual = samples.of(target).toPandas().sort_values(["stock", "date"])
        for side, expected in expected_rows(panel, target):
            own = actual[actual.side == side]
            assert own[["stock", "date", "label"]].values.tolist() == expected[["stock", "date", "label"]].values.tolist()
            np.testing.assert_allclose(np.stack(own["xs"]), expected[samples.features].to_numpy(), atol=1e-12)

    monkeypatch.setattr(models, "newton_logit", partial(models.newton_logit, max_iter=3))
    scores = experiments.autoregressive_logit_scores(spark, sf0001).collect()
    assert {r.target for r in scores} == set(samples.targets)
    tested = len(dict(expected_rows(panel, samples.targets[0]))["test"])
    for row in scores:
        assert row.n == tested
        # Three steps from zero rank buying days above selling days, though 0.5 is not yet their border.
        assert 0.5 < row.auc <= 1
