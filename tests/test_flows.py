from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from flowlens.operators import flows
from flowlens.plans import flows as jobs
from flowlens.plans import ingest as ingest_jobs
from flowlens.sources.ingest import clean_trades, tag_trades
from flowlens.sources.tables import TRADES_SCHEMA

from oracle import assert_matches_sql

H = "Households"
FI = "Financial-Insurance corporations"

# Small invented ledger for one stock: a NULL gender (kept), a price level
# with no seller, a lone trader, a category absent on a day and a transfer
# (type 30) that counts for activity but not volume.  The last three rows
# are rejected: bad household gender, bad household age, no date.
LEDGER = [
    (1, H, "male", "30", "2005-01-03", 10, "10.0", 100),
    (1, H, "male", "30", "2005-01-03", 20, "11.0", 50),
    (2, H, "female", "40", "2005-01-03", 20, "10.0", 40),
    (3, FI, "no-gender", "no-age", "2005-01-03", 20, "10.0", 60),
    (3, FI, "no-gender", "no-age", "2005-01-03", 10, "11.0", 50),
    (4, FI, "no-gender", "no-age", "2005-01-03", 10, "12.0", 30),
    (1, H, "male", "30", "2005-01-04", 10, "10.0", 20),
    (5, H, None, "50", "2005-01-04 00:00:00", 30, "10.0", 70),
    (3, FI, "no-gender", "no-age", "2005-01-05", 30, "10.0", 5),
    (6, H, "no-gender", "30", "2005-01-03", 10, "10.0", 999),
    (7, H, "male", "no-age", "2005-01-03", 20, "10.0", 999),
    (2, H, "female", "40", None, 10, "10.0", 999),
]

EXPECTED = {
    ("2005-01-03", FI): (Fraction(1, 7), Fraction(5, 11), Fraction(72, 121), Fraction(5, 8), 1, Fraction(4, 9), Fraction(2, 5), 1),
    ("2005-01-03", H): (Fraction(1, 19), Fraction(-1, 3), Fraction(8, 9), Fraction(2, 5), Fraction(4, 9), Fraction(5, 9), Fraction(3, 5), Fraction(2, 3)),
    ("2005-01-04", FI): (0, 0, 0, 0, 0, 0, 0, 0),
    ("2005-01-04", H): (1, 1, 0, 0, 0, 1, 0, Fraction(2, 3)),
    ("2005-01-05", FI): (0, 0, 0, 0, 0, 0, 0, Fraction(1, 2)),
    ("2005-01-05", H): (0, 0, 0, 0, 0, 0, 0, 0),
}


@pytest.fixture(scope="module")
def ledger(spark):
    from decimal import Decimal

    rows = [
        ("Metsä", o, s, g, a, d, d, t, Decimal(p), v) for (o, s, g, a, d, t, p, v) in LEDGER
    ]
    return spark.createDataFrame(rows, TRADES_SCHEMA)


def test_cleaning_drops_only_bad_rows(ledger):
    tagged = tag_trades(ledger).groupBy("reject_reason").count().collect()
    counts = {r["reject_reason"]: r["count"] for r in tagged}
    assert counts == {None: 9, "bad_household": 2, "undated": 1}


def test_flow_features_small_case(ledger):
    result = flows.flow_features(clean_trades(ledger)).collect()
    assert len(result) == 6
    for row in result:
        key = (str(row["date"]), row["category"])
        nsv1, nsv2, var, bhs, shs, bvs, svs, act = EXPECTED[key]
        got = [row[m] for m in ["net_scaled_volume1", "net_scaled_volume2", "nsv_var",
                                 "buy_household_share", "sell_household_share",
                                 "buy_volume_share", "sell_volume_share", "activity"]]
        assert got == pytest.approx([float(x) for x in (nsv1, nsv2, var, bhs, shs, bvs, svs, act)]), key
        assert row["nsv_std"] == pytest.approx(float(var) ** 0.5)


def test_swapping_sides_negates_imbalances(ledger):
    swapped = ledger.withColumn(
        "transaction_type",
        F.when(F.col("transaction_type") == 10, 20).when(F.col("transaction_type") == 20, 10).otherwise(F.col("transaction_type")),
    )
    base = {(str(r["date"]), r["category"]): r for r in flows.flow_features(clean_trades(ledger)).collect()}
    flip = {(str(r["date"]), r["category"]): r for r in flows.flow_features(clean_trades(swapped)).collect()}
    for key, row in base.items():
        assert flip[key]["net_scaled_volume1"] == pytest.approx(-row["net_scaled_volume1"])
        assert flip[key]["net_scaled_volume2"] == pytest.approx(-row["net_scaled_volume2"])


def test_wide_columns_follow_naming(ledger):
    wide, cats = flows.flow_features_from(clean_trades(ledger))
    assert cats == sorted([FI, H])
    assert f"{H}_activity" in wide.columns
    assert len(wide.columns) == 2 + 2 * len(flows.METRICS)
    assert wide.count() == 3


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.buy_sell_volume, jobs.BUY_SELL_VOLUME_SQL),
        (jobs.net_scaled_volume, jobs.NET_SCALED_VOLUME_SQL),
        (jobs.owner_imbalance, jobs.OWNER_IMBALANCE_SQL),
        (jobs.mean_owner_imbalance, jobs.MEAN_OWNER_IMBALANCE_SQL),
        (jobs.imbalance_dispersion, jobs.IMBALANCE_DISPERSION_SQL),
        (jobs.cross_flows, jobs.CROSS_FLOWS_SQL),
        (jobs.total_household_share, jobs.TOTAL_HOUSEHOLD_SHARE_SQL),
        (jobs.household_internal_flows, jobs.HOUSEHOLD_INTERNAL_FLOWS_SQL),
        (jobs.volume_contributions, jobs.VOLUME_CONTRIBUTIONS_SQL),
        (jobs.total_volume_share, jobs.TOTAL_VOLUME_SHARE_SQL),
        (jobs.group_activity, jobs.GROUP_ACTIVITY_SQL),
        (jobs.category_dictionary, jobs.CATEGORY_DICTIONARY_SQL),
        (jobs.descriptive_statistics, jobs.DESCRIPTIVE_STATISTICS_SQL),
        (jobs.densify_calendar, jobs.DENSIFY_CALENDAR_SQL),
        (jobs.flow_features, jobs.FLOW_FEATURES_SQL),
        (jobs.flow_features_by_attributes, jobs.FLOW_FEATURES_BY_ATTRIBUTES_SQL),
        (jobs.flow_features_by_registration_date, jobs.FLOW_FEATURES_BY_REGISTRATION_DATE_SQL),
        (jobs.export_features, jobs.EXPORT_FEATURES_SQL),
        (ingest_jobs.trades_ingest, ingest_jobs.TRADES_INGEST_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_flow_jobs_match_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


def test_flow_jobs_on_odd_rows(spark, data_root):
    odd = f"{data_root}/odd"
    assert_matches_sql(jobs.flow_features(spark, odd), jobs.FLOW_FEATURES_SQL, odd)
