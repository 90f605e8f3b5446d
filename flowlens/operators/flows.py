"""Daily investor-flow metrics per stock, day and investor category.

All metrics come from two pre-aggregated cubes of the clean trades, so raw
trades are scanned once per cube and every later step runs on reduced
rows:

* the owner cube, one row per (stock, date, category, owner), gives the
  volume-weighted imbalance, the owner-level imbalance statistics, the
  volume shares and the activity counts;
* the price-level cube, one row per (stock, date, price, category), gives
  the cross flows against households.

Grouping is always on composite keys that include the day, never on the
stock alone, so a hot stock or a hot nominee account is spread over many
groups and collapses in the map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.expressions import (
    BUY,
    HOUSEHOLDS,
    SELL,
    buy_volume,
    col,
    parse_year_first,
    ratio,
    sell_volume,
)

KEYS = ["stock", "date", "category"]

METRICS = [
    "net_scaled_volume1",
    "net_scaled_volume2",
    "nsv_std",
    "nsv_var",
    "buy_household_share",
    "sell_household_share",
    "buy_volume_share",
    "sell_volume_share",
    "activity",
]


def buy_sell_volume(clean: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Summed buy and sell volume at any grain; a missing side is 0."""
    grouped = clean.groupBy(*keys).agg(
        F.sum(buy_volume()).alias("buy"),
        F.sum(sell_volume()).alias("sell"),
    )
    return grouped.withColumn("net", F.col("buy") - F.col("sell")).withColumn(
        "total", F.col("buy") + F.col("sell")
    )


def imbalance(buy: Column, sell: Column) -> Column:
    """``(buy - sell) / (buy + sell)``; NULL when nothing was bought or sold."""
    return ratio(buy - sell, buy + sell)


def net_scaled_volume(volumes: DataFrame) -> DataFrame:
    """Volume-weighted imbalance from ``buy_sell_volume`` rows."""
    return volumes.select(
        *KEYS, imbalance(F.col("buy"), F.col("sell")).alias("net_scaled_volume1")
    )


def owner_imbalance(clean: DataFrame) -> DataFrame:
    """Imbalance of each disclosed owner per stock, day and category."""
    owners = clean.filter(F.col("owner_id").isNotNull())
    volumes = owners.groupBy(*KEYS, "owner_id").agg(
        F.sum(buy_volume()).alias("buy"),
        F.sum(sell_volume()).alias("sell"),
    )
    return volumes.withColumn("imbalance", imbalance(F.col("buy"), F.col("sell")))


def mean_owner_imbalance(owner_rows: DataFrame) -> DataFrame:
    """Unweighted mean of defined owner imbalances per group."""
    return owner_rows.groupBy(*KEYS).agg(
        F.avg("imbalance").alias("net_scaled_volume2"),
        F.count("imbalance").alias("owners"),
    )


def imbalance_dispersion(owner_rows: DataFrame) -> DataFrame:
    """Sample variance and deviation of defined owner imbalances per group."""
    grouped = (
        owner_rows.filter(F.col("imbalance").isNotNull())
        .groupBy(*KEYS)
        .agg(F.var_samp("imbalance").alias("nsv_var"))
    )
    return grouped.select(*KEYS, F.sqrt("nsv_var").alias("nsv_std"), "nsv_var")


def price_levels(clean: DataFrame, household_sector: str = HOUSEHOLDS) -> DataFrame:
    """Per (stock, date, price, category): the category's buys ``b`` and sells
    ``s`` and the level totals of households (by sector, ``level_hh_buy``,
    ``level_hh_sell``) and of everyone (``level_buy``, ``level_sell``).

    Rows without a price are left out.  The level totals are window sums
    over the already aggregated cube, which holds one row per category.
    """
    return with_level_totals(level_cube(clean, household_sector))


def level_cube(clean: DataFrame, household_sector: str = HOUSEHOLDS) -> DataFrame:
    """Volumes of each category per stock, day and price; cubes of separate rows add up."""
    is_household = F.col("sector") == household_sector
    return (
        clean.filter(F.col("price").isNotNull())
        .groupBy("stock", "date", "price", "category")
        .agg(
            F.sum(buy_volume()).alias("b"),
            F.sum(sell_volume()).alias("s"),
            F.sum(F.when(is_household, buy_volume()).otherwise(F.lit(0))).alias("own_hh_buy"),
            F.sum(F.when(is_household, sell_volume()).otherwise(F.lit(0))).alias("own_hh_sell"),
        )
    )


def with_level_totals(cube: DataFrame) -> DataFrame:
    """Add the volumes of all categories at each price level to a level cube."""
    level = Window.partitionBy("stock", "date", "price")
    return (
        cube.withColumn("level_buy", F.sum("b").over(level))
        .withColumn("level_sell", F.sum("s").over(level))
        .withColumn("level_hh_buy", F.sum("own_hh_buy").over(level))
        .withColumn("level_hh_sell", F.sum("own_hh_sell").over(level))
    )


def _household_numerators(levels: DataFrame) -> DataFrame:
    """Pro-rata volume against households at each level; 0 with no opposite side."""
    against_hh_buy = F.col("b") * ratio(F.col("level_hh_sell"), F.col("level_sell"))
    against_hh_sell = F.col("s") * ratio(F.col("level_hh_buy"), F.col("level_buy"))
    return levels.withColumn(
        "buy_vs_households", F.coalesce(against_hh_buy, F.lit(0.0))
    ).withColumn("sell_vs_households", F.coalesce(against_hh_sell, F.lit(0.0)))


def cross_flow_sums(levels: DataFrame) -> DataFrame:
    """Per (stock, date, category): numerators and denominators of the shares."""
    return (
        _household_numerators(levels)
        .groupBy(*KEYS)
        .agg(
            F.sum("buy_vs_households").alias("buy_vs_households"),
            F.sum("sell_vs_households").alias("sell_vs_households"),
            F.sum("b").alias("priced_buy"),
            F.sum("s").alias("priced_sell"),
        )
    )


def cross_flows(levels: DataFrame) -> DataFrame:
    """Share of a category's buys (sells) estimated to be made against households."""
    sums = cross_flow_sums(levels)
    return sums.select(
        *KEYS,
        ratio(F.col("buy_vs_households"), F.col("priced_buy")).alias("buy_household_share"),
        ratio(F.col("sell_vs_households"), F.col("priced_sell")).alias("sell_household_share"),
    )


def total_household_share(levels: DataFrame) -> DataFrame:
    """Both household numerators over the category's whole priced volume."""
    sums = cross_flow_sums(levels)
    return sums.select(
        *KEYS,
        ratio(
            F.col("buy_vs_households") + F.col("sell_vs_households"),
            F.col("priced_buy") + F.col("priced_sell"),
        ).alias("household_share"),
    )


def household_internal_flows(clean: DataFrame, household_sector: str = HOUSEHOLDS) -> DataFrame:
    """Volume households trade with other households per stock and day."""
    is_household = F.col("sector") == household_sector
    totals = (
        clean.filter(F.col("price").isNotNull())
        .groupBy("stock", "date", "price")
        .agg(
            F.sum(buy_volume()).alias("level_buy"),
            F.sum(sell_volume()).alias("level_sell"),
            F.sum(F.when(is_household, buy_volume()).otherwise(F.lit(0))).alias("level_hh_buy"),
            F.sum(F.when(is_household, sell_volume()).otherwise(F.lit(0))).alias("level_hh_sell"),
            F.sum(F.when(is_household, F.lit(1)).otherwise(F.lit(0))).alias("level_hh_rows"),
        )
    )
    per_level = totals.select(
        "stock",
        "date",
        "level_hh_buy",
        "level_hh_sell",
        "level_hh_rows",
        F.coalesce(
            F.col("level_hh_buy") * ratio(F.col("level_hh_sell"), F.col("level_sell")), F.lit(0.0)
        ).alias("bought"),
        F.coalesce(
            F.col("level_hh_sell") * ratio(F.col("level_hh_buy"), F.col("level_buy")), F.lit(0.0)
        ).alias("sold"),
    )
    daily = (
        per_level.groupBy("stock", "date")
        .agg(
            F.sum("bought").alias("hh_buy_from_hh"),
            F.sum("sold").alias("hh_sell_to_hh"),
            F.sum("level_hh_buy").alias("household_buys"),
            F.sum("level_hh_sell").alias("household_sells"),
            F.sum("level_hh_rows").alias("household_rows"),
        )
        .filter(F.col("household_rows") > 0)
    )
    return daily.select(
        "stock",
        "date",
        "hh_buy_from_hh",
        "hh_sell_to_hh",
        ratio(F.col("hh_buy_from_hh"), F.col("household_buys")).alias("buy_share"),
        ratio(F.col("hh_sell_to_hh"), F.col("household_sells")).alias("sell_share"),
        ratio(
            F.col("hh_buy_from_hh") + F.col("hh_sell_to_hh"),
            F.col("household_buys") + F.col("household_sells"),
        ).alias("total_share"),
    )


def volume_contributions(volumes: DataFrame) -> DataFrame:
    """Each category's share of the stock-day's buy and sell volume."""
    day = Window.partitionBy("stock", "date")
    return volumes.select(
        *KEYS,
        ratio(F.col("buy"), F.sum("buy").over(day)).alias("buy_volume_share"),
        ratio(F.col("sell"), F.sum("sell").over(day)).alias("sell_volume_share"),
    )


def total_volume_share(volumes: DataFrame) -> DataFrame:
    """Each category's share of the stock-day's whole traded volume."""
    day = Window.partitionBy("stock", "date")
    return volumes.select(
        *KEYS, ratio(F.col("total"), F.sum("total").over(day)).alias("total_volume_share")
    )


def group_activity(clean: DataFrame) -> DataFrame:
    """Distinct owners active on a day over the category's owners in the stock's
    whole history (all transaction types; the whole-history denominator is a
    deliberate look-ahead)."""
    owners = (
        clean.filter(F.col("owner_id").isNotNull())
        .select(*KEYS, "owner_id")
        .distinct()
    )
    active = owners.groupBy(*KEYS).agg(F.count("*").alias("active"))
    members = owners.groupBy("stock", "category").agg(
        F.count_distinct("owner_id").alias("members")
    )
    return active.join(members, ["stock", "category"]).select(
        *KEYS,
        "active",
        "members",
        ratio(F.col("active"), F.col("members")).alias("activity"),
    )


def category_dictionary(clean: DataFrame) -> DataFrame:
    """Distinct categories with 0-based codes in ascending binary string order.

    The distinct set is bounded by the attribute domains, so ranking it in
    one ordered window is cheap.
    """
    distinct = clean.select("category").distinct()
    return distinct.select(
        "category",
        (F.row_number().over(Window.orderBy("category")) - 1).cast("int").alias("code"),
    )


def category_list(clean: DataFrame) -> list[str]:
    """The sorted category list shared by every stock, bounded by the attribute domains."""
    return sorted(r["category"] for r in clean.select("category").distinct().collect())


#: The first day of the period that a date belongs to.
Period = Callable[[Column], Column]


def each_day(date: Column) -> Column:
    return date


def each_week(date: Column) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", date).cast("date")


def period_metrics(clean: DataFrame, household_sector: str = HOUSEHOLDS, period: Period = each_day) -> DataFrame:
    """The nine metrics for every (stock, period, category) with clean rows.

    ``date`` becomes the period's first day.  Buyers meet sellers of the same
    day and price however long the period is.  Undefined values are NULL
    here; ``flow_features`` turns them into 0.
    """
    cube = owner_cube(clean.withColumn("date", period(F.col("date"))))
    members = (
        cube.filter(F.col("owner_id").isNotNull())
        .groupBy("stock", "category")
        .agg(F.count_distinct("owner_id").alias("members"))
    )
    levels = price_levels(clean, household_sector).withColumn("date", period(F.col("date")))
    return with_activity(metrics_from_cubes(cube, levels), members)


def owner_cube(clean: DataFrame) -> DataFrame:
    """Volumes of each owner per stock, day and category; cubes of separate rows add up."""
    return clean.groupBy(*KEYS, "owner_id").agg(
        F.sum(buy_volume()).alias("buy"),
        F.sum(sell_volume()).alias("sell"),
    )


def metrics_from_cubes(cube: DataFrame, levels: DataFrame) -> DataFrame:
    """All metrics but the activity, and ``active``, the number of owners who traded."""
    owner_ratio = F.when(
        F.col("owner_id").isNotNull(), imbalance(F.col("buy"), F.col("sell"))
    )
    day = cube.withColumn("r", owner_ratio).groupBy(*KEYS).agg(
        F.sum("buy").alias("B"),
        F.sum("sell").alias("S"),
        F.avg("r").alias("net_scaled_volume2"),
        F.var_samp("r").alias("nsv_var"),
        F.count("owner_id").alias("active"),
    )
    stock_day = Window.partitionBy("stock", "date")
    day = day.select(
        *KEYS,
        imbalance(F.col("B"), F.col("S")).alias("net_scaled_volume1"),
        "net_scaled_volume2",
        F.sqrt("nsv_var").alias("nsv_std"),
        "nsv_var",
        ratio(F.col("B"), F.sum("B").over(stock_day)).alias("buy_volume_share"),
        ratio(F.col("S"), F.sum("S").over(stock_day)).alias("sell_volume_share"),
        "active",
    )
    return day.join(cross_flows(levels), KEYS, "left")


def with_activity(metrics: DataFrame, members: DataFrame) -> DataFrame:
    """The nine metrics, given each category's number of ``members`` per stock."""
    joined = metrics.join(members, ["stock", "category"], "left")
    return joined.withColumn("activity", ratio(F.col("active"), F.col("members"))).select(*KEYS, *METRICS)


def wide_name(category_name: str, metric: str) -> str:
    return f"{category_name}_{metric}"


def spread_categories(
    metrics: DataFrame, categories: Sequence[str], values: Sequence[str] = METRICS
) -> DataFrame:
    """One row per (stock, date) with a ``{category}_{metric}`` column for each
    category in the list and each metric; a missing category is 0."""
    aggregates = [F.first(col(m), ignorenulls=True).alias(m) for m in values]
    wide = metrics.groupBy("stock", "date").pivot("category", list(categories)).agg(*aggregates)
    if len(values) == 1:
        # With one aggregate, pivot names columns by the category alone.
        renamed = [
            F.coalesce(col(c), F.lit(0.0)).alias(wide_name(c, values[0])) for c in categories
        ]
    else:
        renamed = [
            F.coalesce(col(wide_name(c, m)), F.lit(0.0)).alias(wide_name(c, m))
            for c in categories
            for m in values
        ]
    return wide.select("stock", "date", *renamed)


def flow_features_from(
    clean: DataFrame,
    categories: Sequence[str] | None = None,
    household_sector: str = HOUSEHOLDS,
) -> tuple[DataFrame, list[str]]:
    """Wide flow features (zero-filled) and the category list used."""
    cats = list(categories) if categories is not None else category_list(clean)
    wide = spread_categories(period_metrics(clean, household_sector), cats)
    return wide, cats


def flow_features(
    clean: DataFrame,
    categories: Sequence[str] | None = None,
    household_sector: str = HOUSEHOLDS,
    period: Period = each_day,
) -> DataFrame:
    """Long flow features: every period a stock traded in times every category, 0-filled.

    Categories are looked up as values, never as column names, so those that
    differ only in case stay apart.
    """
    cats = list(categories) if categories is not None else category_list(clean)
    return fill_categories(period_metrics(clean, household_sector, period), cats)


def fill_categories(metrics: DataFrame, cats: Sequence[str]) -> DataFrame:
    """A row for every category on each stock and date of ``metrics``; what is missing is 0."""
    entry = F.struct("category", F.struct(*[col(m) for m in METRICS]))
    days = metrics.groupBy("stock", "date").agg(
        F.map_from_entries(F.collect_list(entry)).alias("found")
    )
    cells = days.select("stock", "date", "found", F.explode(F.array(*[F.lit(c) for c in cats]).cast("array<string>")).alias("category"))
    values = F.element_at("found", F.col("category"))
    return cells.select(*KEYS, *[F.coalesce(values[m], F.lit(0.0)).alias(m) for m in METRICS])


def densify_calendar(
    rows: DataFrame, clean: DataFrame, values: Sequence[str], categories: Sequence[str] | None = None
) -> DataFrame:
    """Give every category a row on every day its stock has a clean trade.

    ``rows`` holds (stock, date, category, values...); absent rows and NULL
    values become 0.
    """
    cats = list(categories) if categories is not None else category_list(clean)
    stock_days = clean.select("stock", "date").distinct()
    grid = stock_days.select("stock", "date", F.explode(F.array(*[F.lit(c) for c in cats])).alias("category"))
    joined = grid.join(rows, KEYS, "left")
    return joined.select(*KEYS, *[F.coalesce(col(v), F.lit(0.0)).alias(v) for v in values])


def descriptive_statistics(clean: DataFrame) -> DataFrame:
    """Trades, investors, days, volume, typical size and concentration per stock and category.

    Volumes are summed per owner first, so a nominee account with a large
    share of all trades is one row by the time the shares are compared.
    """
    keys = ["stock", "category"]
    traded = clean.filter(F.col("transaction_type").isin(BUY, SELL))
    owners = traded.groupBy(*keys, "owner_id").agg(F.count(F.lit(1)).alias("rows"), F.sum("volume").alias("volume"))
    totals = owners.groupBy(*keys).agg(
        F.sum("rows").alias("trades"),
        F.count("owner_id").alias("investors"),
        F.sum("volume").alias("volume"),
        F.max(F.when(F.col("owner_id").isNotNull(), F.col("volume"))).alias("largest"),
    )
    days = traded.select(*keys, "date").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("trading_days"))
    typical = traded.groupBy(*keys).agg(F.median("volume").alias("median_volume"))
    return totals.join(days, keys).join(typical, keys).select(
        *keys,
        "trades",
        "investors",
        "trading_days",
        "volume",
        "median_volume",
        ratio(F.col("largest"), F.col("volume")).alias("largest_share"),
    )


def flow_revisions(clean: DataFrame) -> DataFrame:
    """Net scaled volume as known on the trading day and as known in the end.

    ``clean`` keeps ``registration_date``.  Rows registered after their
    trading day, or without a readable registration date, are late.
    """
    traded = clean.filter(F.col("transaction_type").isin(BUY, SELL)).withColumn(
        "registered", parse_year_first(F.col("registration_date"))
    )
    known = F.coalesce(F.col("registered") <= F.col("date"), F.lit(False))
    sums = traded.groupBy(*KEYS).agg(
        F.sum(F.when(known, buy_volume()).otherwise(F.lit(0))).alias("known_buy"),
        F.sum(F.when(known, sell_volume()).otherwise(F.lit(0))).alias("known_sell"),
        F.sum(buy_volume()).alias("buy"),
        F.sum(sell_volume()).alias("sell"),
        F.max("registered").alias("complete_date"),
    )
    return sums.select(
        *KEYS,
        imbalance(F.col("known_buy"), F.col("known_sell")).alias("known_net_scaled_volume"),
        imbalance(F.col("buy"), F.col("sell")).alias("final_net_scaled_volume"),
        (F.col("buy") + F.col("sell") - F.col("known_buy") - F.col("known_sell")).alias("late_volume"),
        "complete_date",
    )


def trading_profits(clean: DataFrame, quotes: DataFrame) -> DataFrame:
    """Money made per stock and category, open positions valued at the last close.

    Trades without a price are left out; shares held before the first trade,
    costs and dividends are ignored.
    """
    priced = clean.filter(F.col("price").isNotNull() & F.col("transaction_type").isin(BUY, SELL))
    money = lambda volume: F.sum(F.col("price") * volume.cast("bigint")).cast("double")
    sums = priced.groupBy("stock", "category").agg(
        money(buy_volume()).alias("bought"),
        money(sell_volume()).alias("sold"),
        F.sum(buy_volume() - sell_volume()).alias("net_volume"),
    )
    closes = quotes.groupBy("stock").agg(F.max_by("close", "date").alias("last_close"))
    return sums.join(closes, "stock", "left").select(
        "stock",
        "category",
        "bought",
        "sold",
        "net_volume",
        "last_close",
        (F.col("sold") - F.col("bought") + F.col("net_volume") * F.col("last_close")).alias("profit"),
    )
