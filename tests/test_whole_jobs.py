"""Jobs run as a whole, with the values that their results must have."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.operators import panel
from flowlens.plans import flows, study


@pytest.fixture(scope="module")
def stock_samples(spark, sf0001):
    return study.stock_samples(spark, sf0001).cache()


def test_variables_are_chosen_by_parts_of_their_names():
    columns = ["stock", "date", "close", "EU institutions_activity", "Non-EU institutions_activity", "eu institutions_x", "volume"]
    features, targets = panel.select_variables(columns, ["EU institutions"], ["clos"])
    assert features == ["EU institutions_activity", "Non-EU institutions_activity"] and targets == ["close"]


def test_one_hot_labels_mark_the_label(spark, sf0001, stock_samples):
    labels = {(r.stock, r.side, r.date): r.label for r in stock_samples.collect()}
    rows = study.one_hot_labels(spark, sf0001).collect()
    assert len(rows) == stock_samples.count()
    assert all(r.one_hot == [1.0 - labels[r.stock, r.side, r.date], labels[r.stock, r.side, r.date]] for r in rows)


def test_investor_direction_follows_the_households(spark, sf0001):
    days = study.feature_panel(spark, sf0001).select("stock", "date", F.col(f"`{study.HOUSEHOLD_FLOW_TARGET}`").alias("flow"))
    joined = study.investor_direction_samples(spark, sf0001).join(days, ["stock", "date"]).toPandas()
    assert len(joined) > 100 and (joined["label"] == (joined["flow"] >= 0)).all()
    whole = study.investor_direction_samples(spark, sf0001).select(F.size(F.col("features")[0])).first()[0]
    assert study.exclude_target_feature(spark, sf0001).select(F.size(F.col("features")[0])).first()[0] == whole - 1


def test_panel_holds_flows_on_quoted_days(spark, sf0001):
    rows = study.feature_panel(spark, sf0001).toPandas()
    wide = flows.flow_features_wide(spark, sf0001).toPandas()
    names = [c for c in wide.columns if c not in ("stock", "date")]
    joined = rows[["stock", "date"]].merge(wide, "left", ["stock", "date"]).fillna(0.0)
    np.testing.assert_allclose(rows[names].to_numpy(), joined[names].to_numpy(), atol=1e-12)
