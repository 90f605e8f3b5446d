"""Investor-flow jobs: from the raw trade registry to daily flow metrics.

Each public job takes ``(spark, data_dir)``, reads the raw tables from
``data_dir`` and returns a DataFrame.  The ``*_SQL`` constants state the
same results in plain SQL over the raw tables (DuckDB dialect); the tests
compare each job with its statement.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flowlens.operators import flows
from flowlens.session import exact_names, fresh_folder
from flowlens.sources.ingest import clean_trades
from flowlens.sources.sinks import read_back, write_csv, write_parquet
from flowlens.sources.tables import read_trades

FLOW_COLUMNS = ["stock", "date", "category", *flows.METRICS]

FLOW_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("category", T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in flows.METRICS],
        T.StructField("stock", T.StringType()),
    ]
)


def _clean(spark: SparkSession, data_dir: str, fields: Sequence[str] = ("sector",), date_column: str = "trading_date") -> DataFrame:
    return clean_trades(read_trades(spark, data_dir), fields, date_column)


def buy_sell_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy, sell, net and total volume per stock, day and sector."""
    return flows.buy_sell_volume(_clean(spark, data_dir))


def net_scaled_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted net buying per stock, day and sector."""
    return flows.net_scaled_volume(flows.buy_sell_volume(_clean(spark, data_dir)))


def owner_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net buying of each disclosed investor per stock and day."""
    return flows.owner_imbalance(_clean(spark, data_dir)).select(
        *flows.KEYS, "owner_id", "buy", "sell", "imbalance"
    )


def mean_owner_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of investors' daily imbalances per sector."""
    return flows.mean_owner_imbalance(flows.owner_imbalance(_clean(spark, data_dir)))


def imbalance_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample spread of investors' daily imbalances per sector."""
    return flows.imbalance_dispersion(flows.owner_imbalance(_clean(spark, data_dir)))


def cross_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each sector's buys and sells estimated to be made against households."""
    return flows.cross_flows(flows.price_levels(_clean(spark, data_dir)))


def total_household_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each sector's whole priced volume made against households."""
    return flows.total_household_share(flows.price_levels(_clean(spark, data_dir)))


def household_internal_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household-to-household volume per stock and day, and its shares."""
    return flows.household_internal_flows(_clean(spark, data_dir))


def volume_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sector's share of the day's buy and sell volume."""
    return flows.volume_contributions(flows.buy_sell_volume(_clean(spark, data_dir)))


def total_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sector's share of the day's whole traded volume."""
    return flows.total_volume_share(flows.buy_sell_volume(_clean(spark, data_dir)))


def descriptive_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who trades each stock, how much, how often and how concentrated, per category."""
    return flows.descriptive_statistics(_clean(spark, data_dir))


def group_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of a sector's investors in a stock who traded on the day."""
    return flows.group_activity(_clean(spark, data_dir))


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investor categories (sector by default) with stable integer codes."""
    return flows.category_dictionary(_clean(spark, data_dir))


def densify_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net scaled volume on every trading day of each stock for every category."""
    clean = _clean(spark, data_dir)
    nsv = flows.net_scaled_volume(flows.buy_sell_volume(clean))
    return flows.densify_calendar(nsv, clean, ["net_scaled_volume1"])


def compute_flow_features(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = ("sector",),
    date_column: str = "trading_date",
) -> DataFrame:
    """The nine metrics in long form, computed lazily (nothing is written)."""
    return flows.flow_features(_clean(spark, data_dir, fields, date_column))


def write_flow_features(features: DataFrame, path: str) -> DataFrame:
    """Write long flow features partitioned by stock and read them back.

    Rows are first clustered by stock: a stock's feature rows are bounded by
    its trading days times the categories, so one task per stock partition
    is safe even for the busiest stock, and each stock gets few files.
    """
    write_parquet(features.repartition("stock"), path, partition_by=["stock"])
    return read_back(features.sparkSession, path, FLOW_SCHEMA, FLOW_COLUMNS)


def flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine daily flow metrics per stock and sector, written as a table."""
    features = compute_flow_features(spark, data_dir)
    return write_flow_features(features, fresh_folder(spark, "flow_features"))


def flow_features_by_attributes(spark: SparkSession, data_dir: str, fields: Sequence[str] = ("sector", "gender")) -> DataFrame:
    """Flow metrics with categories built from several attributes (sector and gender)."""
    return compute_flow_features(spark, data_dir, fields=fields)


def flow_features_by_registration_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow metrics keyed by the registration day instead of the trading day."""
    return compute_flow_features(spark, data_dir, date_column="registration_date")


def weekly_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine flow metrics per stock, calendar week and sector."""
    weekly = flows.flow_features(_clean(spark, data_dir), period=flows.each_week)
    return weekly.withColumnRenamed("date", "week")


def flow_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late registrations changed each day's net buying per sector."""
    return flows.flow_revisions(clean_trades(read_trades(spark, data_dir), keep=["registration_date"]))


def compute_flow_features_wide(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Wide flow features and the category list (lazy)."""
    return flows.flow_features_from(_clean(exact_names(spark), data_dir))


def flow_features_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stock and day with a column per category and metric, written."""
    wide, _ = compute_flow_features_wide(spark, data_dir)
    path = fresh_folder(spark, "flow_features_wide")
    write_parquet(wide, path)
    return wide.sparkSession.read.parquet(path)


def export_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the net imbalance features as CSV with a header, in long form."""
    features = compute_flow_features(spark, data_dir).select(
        "stock", "date", "category", "net_scaled_volume1"
    )
    path = fresh_folder(spark, "export_features")
    write_csv(features, path)
    schema = T.StructType(
        [
            T.StructField("stock", T.StringType()),
            T.StructField("date", T.DateType()),
            T.StructField("category", T.StringType()),
            T.StructField("net_scaled_volume1", T.DoubleType()),
        ]
    )
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .option("enforceSchema", "false")
        .csv(path)
    )


# ---------------------------------------------------------------------------
# Reference statements (DuckDB SQL over the raw tables).


def _clean_trades_sql(date_column: str = "trading_date", category_sql: str = "sector") -> str:
    return f"""
parsed AS (
  SELECT *,
         CAST(coalesce(try_strptime({date_column}, '%Y-%m-%d'),
                       try_strptime({date_column}, '%Y-%m-%d %H:%M:%S')) AS DATE) AS date,
         {category_sql} AS category
  FROM trades
),
clean AS (
  SELECT * FROM parsed
  WHERE date IS NOT NULL
    AND NOT coalesce(sector = 'Households' AND (gender = 'no-gender' OR age = 'no-age'), false)
    AND category IS NOT NULL
)"""


CLEAN_TRADES_SQL = _clean_trades_sql()

_VOLUMES_SQL = """
bsv AS (
  SELECT stock, date, category,
         CAST(sum(CASE WHEN transaction_type = 10 THEN volume ELSE 0 END) AS BIGINT) AS buy,
         CAST(sum(CASE WHEN transaction_type = 20 THEN volume ELSE 0 END) AS BIGINT) AS sell
  FROM clean GROUP BY stock, date, category
)"""

BUY_SELL_VOLUME_SQL = f"""
WITH {CLEAN_TRADES_SQL}, {_VOLUMES_SQL}
SELECT stock, date, category, buy, sell, buy - sell AS net, buy + sell AS total FROM bsv
"""

NET_SCALED_VOLUME_SQL = f"""
WITH {CLEAN_TRADES_SQL}, {_VOLUMES_SQL}
SELECT stock, date, category,
       CASE WHEN buy + sell = 0 THEN NULL
            ELSE CAST(buy - sell AS DOUBLE) / CAST(buy + sell AS DOUBLE) END AS net_scaled_volume1
FROM bsv
"""

_OWNERS_SQL = """
owners AS (
  SELECT stock, date, category, owner_id,
         CAST(sum(CASE WHEN transaction_type = 10 THEN volume ELSE 0 END) AS BIGINT) AS buy,
         CAST(sum(CASE WHEN transaction_type = 20 THEN volume ELSE 0 END) AS BIGINT) AS sell
  FROM clean WHERE owner_id IS NOT NULL
  GROUP BY stock, date, category, owner_id
),
owner_rows AS (
  SELECT *, CASE WHEN buy + sell = 0 THEN NULL
                 ELSE CAST(buy - sell AS DOUBLE) / CAST(buy + sell AS DOUBLE) END AS imbalance
  FROM owners
)"""

OWNER_IMBALANCE_SQL = f"""
WITH {CLEAN_TRADES_SQL}, {_OWNERS_SQL}
SELECT stock, date, category, owner_id, buy, sell, imbalance FROM owner_rows
"""

MEAN_OWNER_IMBALANCE_SQL = f"""
WITH {CLEAN_TRADES_SQL}, {_OWNERS_SQL}
SELECT stock, date, category, avg(imbalance) AS net_scaled_volume2,
       CAST(count(imbalance) AS BIGINT) AS owners
FROM owner_rows GROUP BY stock, date, category
"""

IMBALANCE_DISPERSION_SQL = f"""
WITH {CLEAN_TRADES_SQL}, {_OWNERS_SQL}
SELECT stock, date, category, sqrt(var_samp(imbalance)) AS nsv_std, var_samp(imbalance) AS nsv_var
FROM owner_rows WHERE imbalance IS NOT NULL GROUP BY stock, date, category
"""

_LEVELS_SQL = """
lv AS (
  SELECT stock, date, price, category,
         sum(CASE WHEN transaction_type = 10 THEN volume ELSE 0 END) AS b,
         sum(CASE WHEN transaction_type = 20 THEN volume ELSE 0 END) AS s,
         sum(CASE WHEN sector = 'Households' AND transaction_type = 10 THEN volume ELSE 0 END) AS own_hh_buy,
         sum(CASE WHEN sector = 'Households' AND transaction_type = 20 THEN volume ELSE 0 END) AS own_hh_sell
  FROM clean WHERE price IS NOT NULL
  GROUP BY stock, date, price, category
),
lvt AS (
  SELECT *, sum(b) OVER lw AS Tb, sum(s) OVER lw AS Ts,
         sum(own_hh_buy) OVER lw AS Hb, sum(own_hh_sell) OVER lw AS Hs
  FROM lv WINDOW lw AS (PARTITION BY stock, date, price)
),
cf AS (
  SELECT stock, date, category,
         sum(coalesce(b * CASE WHEN Ts = 0 THEN NULL ELSE CAST(Hs AS DOUBLE) / CAST(Ts AS DOUBLE) END, 0)) AS nb,
         sum(coalesce(s * CASE WHEN Tb = 0 THEN NULL ELSE CAST(Hb AS DOUBLE) / CAST(Tb AS DOUBLE) END, 0)) AS ns,
         sum(b) AS pb, sum(s) AS ps
  FROM lvt GROUP BY stock, date, category
)"""

CROSS_FLOWS_SQL = f"""
WITH {CLEAN_TRADES_SQL}, {_LEVELS_SQL}
SELECT stock, date, category,
       CASE WHEN pb = 0 THEN NULL ELSE nb / CAST(pb AS DOUBLE) END AS buy_household_share,
       CASE WHEN ps = 0 THEN NULL ELSE ns / CAST(ps AS DOUBLE) END AS sell_household_share
FROM cf
"""

TOTAL_HOUSEHOLD_SHARE_SQL = f"""
WITH {CLEAN_TRADES_SQL}, {_LEVELS_SQL}
SELECT stock, date, category,
       CASE WHEN pb + ps = 0 THEN NULL ELSE (nb + ns) / CAST(pb + ps AS DOUBLE) END AS household_share
FROM cf
"""

HOUSEHOLD_INTERNAL_FLOWS_SQL = f"""
WITH {CLEAN_TRADES_SQL},
lt AS (
  SELECT stock, date, price,
         sum(CASE WHEN transaction_type = 10 THEN volume ELSE 0 END) AS Tb,
         sum(CASE WHEN transaction_type = 20 THEN volume ELSE 0 END) AS Ts,
         sum(CASE WHEN sector = 'Households' AND transaction_type = 10 THEN volume ELSE 0 END) AS Hb,
         sum(CASE WHEN sector = 'Households' AND transaction_type = 20 THEN volume ELSE 0 END) AS Hs,
         sum(CASE WHEN sector = 'Households' THEN 1 ELSE 0 END) AS Hn
  FROM clean WHERE price IS NOT NULL GROUP BY stock, date, price
),
d AS (
  SELECT stock, date,
         sum(coalesce(Hb * CASE WHEN Ts = 0 THEN NULL ELSE CAST(Hs AS DOUBLE) / CAST(Ts AS DOUBLE) END, 0)) AS hh_buy_from_hh,
         sum(coalesce(Hs * CASE WHEN Tb = 0 THEN NULL ELSE CAST(Hb AS DOUBLE) / CAST(Tb AS DOUBLE) END, 0)) AS hh_sell_to_hh,
         sum(Hb) AS hb, sum(Hs) AS hs, sum(Hn) AS hn
  FROM lt GROUP BY stock, date
)
SELECT stock, date, hh_buy_from_hh, hh_sell_to_hh,
       CASE WHEN hb = 0 THEN NULL ELSE hh_buy_from_hh / CAST(hb AS DOUBLE) END AS buy_share,
       CASE WHEN hs = 0 THEN NULL ELSE hh_sell_to_hh / CAST(hs AS DOUBLE) END AS sell_share,
       CASE WHEN hb + hs = 0 THEN NULL
            ELSE (hh_buy_from_hh + hh_sell_to_hh) / CAST(hb + hs AS DOUBLE) END AS total_share
FROM d WHERE hn > 0
"""

VOLUME_CONTRIBUTIONS_SQL = f"""
WITH {CLEAN_TRADES_SQL}, {_VOLUMES_SQL}
SELECT stock, date, category,
       CASE WHEN sum(buy) OVER dw = 0 THEN NULL
            ELSE CAST(buy AS DOUBLE) / CAST(sum(buy) OVER dw AS DOUBLE) END AS buy_volume_share,
       CASE WHEN sum(sell) OVER dw = 0 THEN NULL
            ELSE CAST(sell AS DOUBLE) / CAST(sum(sell) OVER dw AS DOUBLE) END AS sell_volume_share
FROM bsv WINDOW dw AS (PARTITION BY stock, date)
"""

TOTAL_VOLUME_SHARE_SQL = f"""
WITH {CLEAN_TRADES_SQL}, {_VOLUMES_SQL}
SELECT stock, date, category,
       CASE WHEN sum(buy + sell) OVER dw = 0 THEN NULL
            ELSE CAST(buy + sell AS DOUBLE) / CAST(sum(buy + sell) OVER dw AS DOUBLE) END AS total_volume_share
FROM bsv WINDOW dw AS (PARTITION BY stock, date)
"""

GROUP_ACTIVITY_SQL = f"""
WITH {CLEAN_TRADES_SQL},
a AS (
  SELECT stock, date, category, count(DISTINCT owner_id) AS active
  FROM clean WHERE owner_id IS NOT NULL GROUP BY stock, date, category
),
m AS (
  SELECT stock, category, count(DISTINCT owner_id) AS members
  FROM clean WHERE owner_id IS NOT NULL GROUP BY stock, category
)
SELECT a.stock, a.date, a.category, CAST(active AS BIGINT) AS active, CAST(members AS BIGINT) AS members,
       CAST(active AS DOUBLE) / CAST(members AS DOUBLE) AS activity
FROM a JOIN m ON a.stock = m.stock AND a.category = m.category
"""

CATEGORY_DICTIONARY_SQL = f"""
WITH {CLEAN_TRADES_SQL}
SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT category FROM clean) c
"""

DENSIFY_CALENDAR_SQL = f"""
WITH {CLEAN_TRADES_SQL}, {_VOLUMES_SQL},
nsv AS (
  SELECT stock, date, category,
         CASE WHEN buy + sell = 0 THEN NULL
              ELSE CAST(buy - sell AS DOUBLE) / CAST(buy + sell AS DOUBLE) END AS v
  FROM bsv
),
grid AS (
  SELECT d.stock, d.date, c.category
  FROM (SELECT DISTINCT stock, date FROM clean) d, (SELECT DISTINCT category FROM clean) c
)
SELECT g.stock, g.date, g.category, coalesce(n.v, 0.0) AS net_scaled_volume1
FROM grid g LEFT JOIN nsv n ON g.stock = n.stock AND g.date = n.date AND g.category = n.category
"""


def _flow_features_sql(
    date_column: str = "trading_date", category_sql: str = "sector", period_sql: str = "date"
) -> str:
    trades = _clean_trades_sql(date_column, category_sql).replace("clean AS (", "daily AS (")
    levels = _LEVELS_SQL.replace("FROM clean", "FROM daily").replace("cf AS (", "daily_cf AS (")
    return f"""
WITH {trades}, {levels},
clean AS (SELECT * REPLACE ({period_sql} AS date) FROM daily),
cf AS (
  SELECT stock, date, category, sum(nb) AS nb, sum(ns) AS ns, sum(pb) AS pb, sum(ps) AS ps
  FROM (SELECT * REPLACE ({period_sql} AS date) FROM daily_cf) GROUP BY stock, date, category
), {_VOLUMES_SQL}, {_OWNERS_SQL},
own AS (
  SELECT stock, date, category, avg(imbalance) AS nsv2, var_samp(imbalance) AS nsv_var,
         count(*) AS active
  FROM owner_rows GROUP BY stock, date, category
),
members AS (
  SELECT stock, category, count(DISTINCT owner_id) AS members
  FROM clean WHERE owner_id IS NOT NULL GROUP BY stock, category
),
day AS (
  SELECT stock, date, category,
         CASE WHEN buy + sell = 0 THEN NULL
              ELSE CAST(buy - sell AS DOUBLE) / CAST(buy + sell AS DOUBLE) END AS nsv1,
         CASE WHEN sum(buy) OVER dw = 0 THEN NULL
              ELSE CAST(buy AS DOUBLE) / CAST(sum(buy) OVER dw AS DOUBLE) END AS bvs,
         CASE WHEN sum(sell) OVER dw = 0 THEN NULL
              ELSE CAST(sell AS DOUBLE) / CAST(sum(sell) OVER dw AS DOUBLE) END AS svs
  FROM bsv WINDOW dw AS (PARTITION BY stock, date)
),
grid AS (
  SELECT d.stock, d.date, c.category
  FROM (SELECT DISTINCT stock, date FROM clean) d, (SELECT DISTINCT category FROM clean) c
)
SELECT g.stock, g.date, g.category,
       coalesce(day.nsv1, 0.0) AS net_scaled_volume1,
       coalesce(own.nsv2, 0.0) AS net_scaled_volume2,
       coalesce(sqrt(own.nsv_var), 0.0) AS nsv_std,
       coalesce(own.nsv_var, 0.0) AS nsv_var,
       coalesce(CASE WHEN cf.pb = 0 THEN NULL ELSE cf.nb / CAST(cf.pb AS DOUBLE) END, 0.0) AS buy_household_share,
       coalesce(CASE WHEN cf.ps = 0 THEN NULL ELSE cf.ns / CAST(cf.ps AS DOUBLE) END, 0.0) AS sell_household_share,
       coalesce(day.bvs, 0.0) AS buy_volume_share,
       coalesce(day.svs, 0.0) AS sell_volume_share,
       coalesce(CAST(own.active AS DOUBLE) / CAST(members.members AS DOUBLE), 0.0) AS activity
FROM grid g
LEFT JOIN day ON g.stock = day.stock AND g.date = day.date AND g.category = day.category
LEFT JOIN own ON g.stock = own.stock AND g.date = own.date AND g.category = own.category
LEFT JOIN cf ON g.stock = cf.stock AND g.date = cf.date AND g.category = cf.category
LEFT JOIN members ON g.stock = members.stock AND g.category = members.category
"""


FLOW_FEATURES_SQL = _flow_features_sql()
FLOW_FEATURES_BY_REGISTRATION_DATE_SQL = _flow_features_sql(date_column="registration_date")
FLOW_FEATURES_BY_ATTRIBUTES_SQL = _flow_features_sql(category_sql="sector || ' ' || gender")

WEEKLY_FLOW_FEATURES_SQL = f"""
SELECT date AS week, * EXCLUDE (date) FROM ({_flow_features_sql(period_sql="CAST(date_trunc('week', date) AS DATE)")}) f
"""

FLOW_REVISIONS_SQL = f"""
WITH {CLEAN_TRADES_SQL},
traded AS (
  SELECT stock, date, category, transaction_type = 10 AS is_buy, volume,
         CAST(try_strptime(substr(registration_date, 1, 10), '%Y-%m-%d') AS DATE) AS registered,
         coalesce(registered <= date, false) AS known
  FROM clean WHERE transaction_type IN (10, 20)
)
SELECT stock, date, category,
       sum(CASE WHEN is_buy THEN volume ELSE -volume END) FILTER (known)
         / nullif(sum(volume) FILTER (known), 0) AS known_net_scaled_volume,
       sum(CASE WHEN is_buy THEN volume ELSE -volume END) / nullif(sum(volume), 0) AS final_net_scaled_volume,
       coalesce(sum(volume) FILTER (NOT known), 0) AS late_volume,
       max(registered) AS complete_date
FROM traded GROUP BY stock, date, category
"""

EXPORT_FEATURES_SQL = f"""
SELECT stock, date, category, net_scaled_volume1 FROM ({FLOW_FEATURES_SQL}) f
"""

DESCRIPTIVE_STATISTICS_SQL = f"""
WITH {CLEAN_TRADES_SQL},
traded AS (SELECT * FROM clean WHERE transaction_type IN (10, 20)),
owners AS (
  SELECT stock, category, max(v) AS largest
  FROM (SELECT stock, category, owner_id, sum(volume) AS v FROM traded
        WHERE owner_id IS NOT NULL GROUP BY ALL) GROUP BY ALL
)
SELECT t.stock, t.category, count(*) AS trades, count(DISTINCT owner_id) AS investors,
       count(DISTINCT date) AS trading_days, sum(volume) AS volume, median(volume) AS median_volume,
       any_value(largest) / nullif(sum(volume), 0) AS largest_share
FROM traded t LEFT JOIN owners o USING (stock, category) GROUP BY t.stock, t.category
"""
