"""Study jobs end to end on the smallest table set."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from flowlens.functions.expressions import parse_year_first
from flowlens.operators import flows
from flowlens.plans import study
from flowlens.sources.sinks import write_csv


@pytest.fixture(scope="module")
def panel(spark, sf0001):
    return study.feature_panel(spark, sf0001).toPandas().sort_values(["stock", "date"]).reset_index(drop=True)


def test_vectors_are_the_flattened_windows(spark, sf0001):
    keys = ["stock", "side", "date"]
    vectors = {tuple(r[k] for k in keys): r.vector for r in study.flatten_window(spark, sf0001).collect()}
    samples = study.stock_sample_set(spark, sf0001)[0].collect()
    assert len(vectors) == len(samples)
    assert all(vectors[tuple(r[k] for k in keys)] == [x for step in r.features for x in step] for r in samples)


def test_flow_correlations_match_numpy(spark, sf0001, panel):
    got = {(r.stock, r.category): r for r in study.flow_feature_correlations(spark, sf0001).collect()}
    checked = 0
    for (stock, category), row in got.items():
        own = panel[panel.stock == stock]
        close, flow = own.close.to_numpy(), own[f"{category}_net_scaled_volume1"].to_numpy()
        returns = close[1:] / close[:-1] - 1
        assert row.n == len(returns)
        for value, used in ((row.same_day_correlation, flow[1:]), (row.next_day_correlation, flow[:-1])):
            if value is None:
                assert len(used) < 2 or np.ptp(used) == 0 or np.ptp(returns) == 0
            else:
                assert value == pytest.approx(np.corrcoef(used, returns)[0, 1], abs=1e-9)
                checked += 1
    assert checked > 5


def test_scaled_close_and_own_lag(spark, sf0001, panel):
    scaled = study.minmax_scale(spark, sf0001).toPandas().sort_values(["stock", "date"]).scaled.to_numpy()
    close = panel.close.to_numpy()
    assert scaled == pytest.approx((close - close.min()) / (close.max() - close.min()))
    lagged = study.own_lag(spark, sf0001).toPandas().sort_values(["stock", "date"]).lagged
    want = panel.groupby("stock")[study.HOUSEHOLD_FLOW_TARGET].shift(1)
    assert lagged.isna().tolist() == want.isna().tolist()
    assert lagged.dropna().tolist() == want.dropna().tolist()


def test_label_jobs_read_no_trades(spark, sf0001):
    for job in (study.target_return, study.class_weights, study.binary_metrics, study.validation_split):
        assert not any(path.rstrip("/").endswith("trades.parquet") for path in job(spark, sf0001).inputFiles())


def test_exact_text_and_any_time_of_day(spark, tmp_path):
    """The trades are made up for the test."""
    texts = ["2005-01-03", "2005-01-03 09:30", "2005-01-03T09:30:00", "2005-01-03 09:30:00.125"]
    bad = ["2005-01-03 25:00", "2005-13-03", "3.1.2005", "", None]
    dates = spark.createDataFrame([(t,) for t in texts + bad], "t string").select(parse_year_first(study.F.col("t"))).collect()
    assert [r[0] for r in dates] == [dt.date(2005, 1, 3)] * 4 + [None] * 5
    day = dt.date(2005, 1, 3)
    rows = [("s", day, name, owner, 10, 1.0, 5, name) for owner, name in enumerate(["Households", "households", " Households "])]
    clean = spark.createDataFrame(
        rows, "stock string, date date, category string, owner_id long, transaction_type int, price double, volume long, sector string"
    )
    features = flows.flow_features(clean)
    assert sorted(r.category for r in features.collect()) == [" Households ", "Households", "households"]
    write_csv(features, str(tmp_path / "csv"))
    back = spark.read.csv(str(tmp_path / "csv"), header=True).select("category").collect()
    assert sorted(r.category for r in back) == [" Households ", "Households", "households"]


def test_dates_are_read_without_a_pattern(spark, sf0001):
    plan = study.clean_trades(study.read_trades(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    assert "gettimestamp" not in plan.lower() and "as date" in plan
    texts = spark.createDataFrame([("0000-01-03",), ("0001-01-03",), ("2005-02-30",)], "t string")
    assert [r[0] for r in texts.select(parse_year_first(study.F.col("t"))).collect()] == [None, dt.date(1, 1, 3), None]
