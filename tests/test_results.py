"""Reruns that replace results, and categories that differ only in case."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.operators.flows import wide_name
from flowlens.plans import flows, study
from flowlens.sources.sinks import write_parquet

SCHEMA = "target string, model string, label int, prediction int"
RERUN = f"""
import sys
from flowlens.session import build_session
from flowlens.sources.results import write_experiment
spark = build_session("local[1]", 1)
write_experiment(spark.createDataFrame([("t", "m", 1, 0)], "{SCHEMA}"), sys.argv[1], classes=2)
"""


@pytest.fixture(scope="module")
def mixed_case(spark, sf0001, tmp_path_factory):
    """The tables with a made-up category that differs from another one only in case."""
    folder = tmp_path_factory.mktemp("mixed-case")
    trades = spark.read.parquet(f"{sf0001}/trades.parquet")
    lower = (F.col("sector") == "Households") & (F.col("owner_id") % 3 == 0)
    trades.withColumn("sector", F.when(lower, "households").otherwise(F.col("sector"))).write.parquet(f"{folder}/trades.parquet")
    for name in ("quotes", "market_index", "stock_list"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_categories_that_differ_in_case_stay_apart(spark, mixed_case):
    names = [wide_name(c, "net_scaled_volume1") for c in ("Households", "households")]
    wide = flows.flow_features_wide(spark, mixed_case)
    assert set(names) <= set(wide.columns)
    long = {(r.stock, r.date, r.category): r.net_scaled_volume1 for r in flows.flow_features(spark, mixed_case).collect()}
    for row in wide.collect():
        values = row.asDict()
        assert [values[n] for n in names] == [long[row.stock, row.date, c] for c in ("Households", "households")]
    panel = study.feature_panel(spark, mixed_case)
    assert set(names) <= set(panel.columns) and panel.where(F.col(f"`{names[1]}`") != 0).count() > 0
    assert study.stock_samples(spark, mixed_case).count() == study.stock_samples(spark, mixed_case).distinct().count() > 0


def test_lagged_correlations_against_numpy(spark, sf0001):
    panel = study.feature_panel(spark, sf0001).toPandas().sort_values(["stock", "date"])
    got = study.lagged_flow_correlations(spark, sf0001).toPandas()
    assert len(got) == panel["stock"].nunique() * 8 * 20
    for (stock, category), rows in got.groupby(["stock", "category"]):
        flow = panel.loc[panel["stock"] == stock, wide_name(category, "net_scaled_volume1")].to_numpy()
        for row in rows.itertuples():
            now, before = flow[row.lag :], flow[: -row.lag]
            assert row.n == len(now)
            if len(now) < 2 or np.ptp(now) == 0 or np.ptp(before) == 0:
                assert np.isnan(row.correlation)
            else:
                assert row.correlation == pytest.approx(np.corrcoef(now, before)[0, 1], abs=1e-9)


def test_folders_are_written_without_sorting_rows(spark, tmp_path, monkeypatch):
    from pyspark.sql import DataFrameWriter

    seen, write = [], DataFrameWriter.parquet

    def watched(writer, path):
        seen.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", "0")))
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    path = write_parquet(spark.range(100).selectExpr("id", "id % 3 AS part"), str(tmp_path / "parts"), ["part"])
    assert seen[0] > 0 and int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", "0")) == 0
    assert spark.read.parquet(path).where("id % 3 = part").count() == 100
