"""Herding, flows around price jumps, and the audit of registry against quotes."""

from __future__ import annotations

from math import comb

import pytest
from pyspark.sql import functions as F

from flowlens.operators.behaviour import investor_herding, mean_deviation
from flowlens.plans import behaviour
from flowlens.sources.ingest import clean_trades
from flowlens.sources.tables import read_trades

from oracle import assert_matches_sql


@pytest.mark.parametrize("job", ["investor_herding", "registry_quote_audit", "flows_around_price_jumps"])
def test_jobs_match_sql(spark, sf0001, job):
    found = getattr(behaviour, job)(spark, sf0001)
    assert found.count() > 0
    assert_matches_sql(found, getattr(behaviour, f"{job.upper()}_SQL"), sf0001)


def test_mean_deviation_of_a_binomial(spark):
    cases = [(n, p) for n in (1.0, 2.0, 3.0, 10.0, 57.0, 400.0) for p in (0.0, 1e-6, 0.25, 0.5, 2 / 3, 0.999, 1.0)]
    rows = spark.createDataFrame(cases, "n double, p double").select("n", "p", mean_deviation(F.col("n"), F.col("p")).alias("found"))
    for n, p, found in rows.collect():
        want = sum(abs(x / n - p) * comb(int(n), x) * p**x * (1 - p) ** (n - x) for x in range(int(n) + 1))
        assert found == pytest.approx(want, abs=1e-11)


def test_swapping_buys_and_sells_keeps_herding(spark, sf0001):
    clean = clean_trades(read_trades(spark, sf0001))
    swapped = clean.withColumn("transaction_type", F.when(F.col("transaction_type") == 10, 20).when(F.col("transaction_type") == 20, 10))
    other = {r[:3]: r for r in investor_herding(swapped).collect()}
    for row in investor_herding(clean).collect():
        mirror = other[row[:3]]
        assert (row.buyers, row.sellers) == (mirror.sellers, mirror.buyers)
        assert row.herding == pytest.approx(mirror.herding, abs=1e-9)
