"""Weekly flows, late registrations, trading profits, stock lists and the signal backtest."""

from __future__ import annotations

import datetime as dt

import pytest

from flowlens.operators import flows
from flowlens.plans import experiments, study
from flowlens.plans import flows as jobs
from flowlens.sources.ingest import clean_quotes, clean_trades
from flowlens.sources.tables import read_quotes, read_stock_list, read_trades

from oracle import assert_matches_sql, duckdb_frame


def test_weekly_features_and_revisions_match_sql(spark, sf0001):
    assert_matches_sql(jobs.weekly_flow_features(spark, sf0001), jobs.WEEKLY_FLOW_FEATURES_SQL, sf0001)
    assert_matches_sql(jobs.flow_revisions(spark, sf0001), jobs.FLOW_REVISIONS_SQL, sf0001)


def test_week_with_one_trading_day_equals_that_day(spark, sf0001):
    mondays = clean_trades(read_trades(spark, sf0001)).filter("dayofweek(date) = 2")
    daily = flows.flow_features(mondays).collect()
    weekly = flows.flow_features(mondays, period=flows.each_week).collect()
    assert len(daily) > 100
    key = lambda row: row[:3]
    for day, week in zip(sorted(daily, key=key), sorted(weekly, key=key), strict=True):
        assert day[:3] == week[:3]
        assert day[3:] == pytest.approx(week[3:])


def test_profits_match_sql_and_change_sign_with_the_side(spark, sf0001):
    got = {(r.stock, r.category): r for r in study.trading_profits(spark, sf0001).collect()}
    want = duckdb_frame(study.TRADING_PROFITS_SQL, sf0001)
    assert len(got) == len(want)
    for row in want.itertuples():
        mine = got[row.stock, row.category]
        assert (mine.bought, mine.sold, mine.net_volume) == (row.bought, row.sold, row.net_volume)
        assert mine.profit == pytest.approx(row.profit, abs=1e-9 * (row.bought + row.sold))
    clean = clean_trades(read_trades(spark, sf0001))
    swapped = clean.replace({10: 20, 20: 10}, subset=["transaction_type"])
    for row in flows.trading_profits(swapped, clean_quotes(read_quotes(spark, sf0001))).collect():
        assert row.profit == pytest.approx(-got[row.stock, row.category].profit, abs=1e-9 * (row.bought + row.sold))


def test_chosen_stocks_keep_their_samples(spark, sf0001):
    names = [r.stock for r in read_stock_list(spark, sf0001).orderBy("stock").collect()]
    chosen = study.select_universe(spark, sf0001, [names[0], names[0], "no such stock"]).collect()
    everything = study.stock_samples(spark, sf0001).filter(study.F.col("stock") == names[0]).collect()
    key = lambda row: (row.side, row.date, row.label)
    assert len(chosen) > 100
    assert sorted(map(key, chosen)) == sorted(map(key, everything))
    start = dt.date(2000, 1, 5)
    listed = {r.stock for r in read_stock_list(spark, sf0001).collect() if r.listing_date <= start}
    assert {r.stock for r in study.select_universe(spark, sf0001).select("stock").distinct().collect()} == listed


def test_backtest_holds_only_on_forecast_rises(spark):
    rows = [("m", "s", 1, 0.1), ("m", "s", 0, -0.5), ("m", "s", 1, -0.2), ("m", "s", None, 1.0), ("m", "t", 0, 0.3)]
    result = experiments.backtest(spark.createDataFrame(rows, "model string, stock string, prediction int, next_return double"))
    got = {r.stock: r[2:] for r in result.collect()}
    assert got["s"] == pytest.approx((4, 2, 1.1 * 0.8 - 1, 1.1 * 0.5 * 0.8 * 2 - 1))
    assert got["t"] == pytest.approx((1, 0, 0.0, 0.3))
