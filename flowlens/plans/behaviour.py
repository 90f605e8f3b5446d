"""Jobs on how investors behave: herding, flows around price jumps, and the audit of registry against quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators import behaviour, prices
from flowlens.operators.panel import STUDY_END, STUDY_START
from flowlens.plans.flows import CLEAN_TRADES_SQL, FLOW_FEATURES_SQL
from flowlens.plans.ingest import CLEAN_QUOTES_SQL
from flowlens.plans.study import EXCESS_RETURNS_SQL, load_study
from flowlens.sources.ingest import clean_index, clean_quotes, clean_trades
from flowlens.sources.tables import read_index, read_quotes, read_stock_list, read_trades


def investor_herding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether investors of a category buy or sell the same stocks together more than chance explains."""
    return behaviour.investor_herding(clean_trades(read_trades(spark, data_dir)))


def registry_quote_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched volume, impossible prices, repeated trades and days outside the listing."""
    trades = clean_trades(read_trades(spark, data_dir)).drop("sector")
    return behaviour.registry_quote_audit(trades, clean_quotes(read_quotes(spark, data_dir)), read_stock_list(spark, data_dir))


def flows_around_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who buys and sells in the ten days before and after a stock jumps or crashes against the market."""
    base = load_study(spark, data_dir)
    session = base.panel.sparkSession
    excess = prices.excess_returns(clean_quotes(read_quotes(session, data_dir)), clean_index(read_index(session, data_dir)))
    return behaviour.flows_around_jumps(base.panel, excess, base.categories)


# Reference statements (DuckDB SQL over the raw tables).

INVESTOR_HERDING_SQL = f"""
WITH {CLEAN_TRADES_SQL},
owners AS (
  SELECT stock, CAST(date_trunc('quarter', date) AS DATE) AS quarter, category, owner_id,
         sum(CASE WHEN transaction_type = 10 THEN volume ELSE -volume END) AS net
  FROM clean WHERE owner_id IS NOT NULL AND transaction_type IN (10, 20) GROUP BY ALL
),
counts AS (
  SELECT stock, quarter, category, count(*) FILTER (net > 0) AS buyers, count(*) FILTER (net < 0) AS sellers
  FROM owners GROUP BY ALL HAVING count(*) FILTER (net <> 0) > 0
),
shares AS (
  SELECT *, buyers + sellers AS n,
         sum(buyers) OVER (PARTITION BY quarter, category) / sum(buyers + sellers) OVER (PARTITION BY quarter, category) AS p
  FROM counts
),
chances AS (
  SELECT *, unnest(range(n + 1)) AS x FROM shares
)
SELECT stock, quarter, category, buyers, sellers, p AS expected_share,
       abs(buyers / n - p) - CASE WHEN p IN (0, 1) THEN 0 ELSE sum(abs(x / n - p) * exp(
         lgamma(n + 1) - lgamma(x + 1) - lgamma(n - x + 1)
         + x * ln(greatest(p, 1e-300)) + (n - x) * ln(greatest(1 - p, 1e-300)))) END AS herding
FROM chances GROUP BY stock, quarter, category, buyers, sellers, n, p
"""

REGISTRY_QUOTE_AUDIT_SQL = f"""
WITH {CLEAN_TRADES_SQL}, {CLEAN_QUOTES_SQL},
exchanged AS (
  SELECT stock, owner_id, category, gender, age, date, transaction_type, price, volume
  FROM clean WHERE transaction_type IN (10, 20)
),
registry AS (
  SELECT e.stock, e.date, count(*) AS trades,
         sum(CASE WHEN transaction_type = 10 THEN e.volume ELSE 0 END) AS buy_volume,
         sum(CASE WHEN transaction_type = 20 THEN e.volume ELSE 0 END) AS sell_volume,
         count(*) FILTER (low - CAST(price AS DOUBLE) > 0.0000005 OR CAST(price AS DOUBLE) - high > 0.0000005) AS outside_range
  FROM exchanged e LEFT JOIN clean_quotes q ON e.stock = q.stock AND e.date = q.date GROUP BY ALL
),
different AS (SELECT stock, date, count(*) AS kinds FROM (SELECT DISTINCT * FROM exchanged) GROUP BY ALL),
days AS (
  SELECT stock, date, coalesce(trades, 0) AS trades, coalesce(buy_volume, 0) AS buy_volume,
         coalesce(sell_volume, 0) AS sell_volume, q.volume AS quoted_volume,
         coalesce(outside_range, 0) AS outside_range, coalesce(trades - kinds, 0) AS repeated
  FROM registry LEFT JOIN different USING (stock, date) FULL JOIN clean_quotes q USING (stock, date)
)
SELECT d.*, CASE WHEN l.stock IS NOT NULL THEN date >= listing_date AND date <= coalesce(delisting_date, date) END AS listed
FROM days d LEFT JOIN stock_list l ON d.stock = l.stock
"""

FLOWS_AROUND_PRICE_JUMPS_SQL = f"""
WITH features AS ({FLOW_FEATURES_SQL}), excess AS ({EXCESS_RETURNS_SQL}),
days AS (
  SELECT stock, date, excess_return, row_number() OVER (PARTITION BY stock ORDER BY date) AS place
  FROM excess WHERE date >= DATE '{STUDY_START}' AND date < DATE '{STUDY_END}'
),
cells AS (
  SELECT d.stock, place, c.category, coalesce(net_scaled_volume1, 0) AS flow,
         avg(coalesce(net_scaled_volume1, 0)) OVER (PARTITION BY d.stock, c.category) AS usual
  FROM days d CROSS JOIN (SELECT DISTINCT category FROM features) c
  LEFT JOIN features f ON f.stock = d.stock AND f.date = d.date AND f.category = c.category
),
events AS (
  SELECT stock, place, CASE WHEN excess_return > 0 THEN 'rise' ELSE 'fall' END AS direction, unnest(range(-10, 11)) AS offset_
  FROM days WHERE abs(excess_return) >= 0.05
)
SELECT direction, category, offset_ AS "offset", count(*) AS events, avg(flow) AS mean_flow, avg(flow - usual) AS abnormal_flow
FROM events e JOIN cells c ON c.stock = e.stock AND c.place = e.place + offset_
GROUP BY ALL
"""
