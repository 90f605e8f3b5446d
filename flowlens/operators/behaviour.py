"""How investors act together, around price jumps, and how their registry agrees with the quotes."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.expressions import BUY, SELL, buy_volume, col, sell_volume
from flowlens.operators.flows import wide_name

#: Prices this close to the day's range lie within it: half of the last recorded digit.
PRICE_TOLERANCE = 0.0000005


def _log_factorial(n: Column) -> Column:
    """Stirling's series, taken eight steps further up where it is exact to about 1e-12."""
    z = n + 9.0
    series = (z - 0.5) * F.ln(z) - z + 0.5 * math.log(2 * math.pi)
    series += 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
    steps = F.lit(1.0)
    for k in range(1, 9):
        steps = steps * (n + float(k))
    return series - F.ln(steps)


def mean_deviation(n: Column, p: Column) -> Column:
    """Expected ``|X / n - p|`` of a binomial X with ``n`` trials, by de Moivre's closed form."""
    m = F.floor(n * p) + 1.0
    log = _log_factorial(n) - _log_factorial(m) - _log_factorial(n - m) + m * F.ln(p) + (n - m + 1) * F.ln(1 - p)
    return F.when((p <= 0) | (p >= 1), 0.0).otherwise(2 * m * F.exp(log) / n)


def investor_herding(clean: DataFrame) -> DataFrame:
    """Excess agreement of a category's investors on buying or selling a stock in a quarter.

    The measure of Lakonishok, Shleifer and Vishny: how far the share of buyers
    lies from the category's share over all stocks, less what chance explains.
    """
    owners = (
        clean.where(F.col("owner_id").isNotNull() & F.col("transaction_type").isin(BUY, SELL))
        .groupBy("stock", F.trunc("date", "quarter").alias("quarter"), "category", "owner_id")
        .agg(F.sum(buy_volume() - sell_volume()).alias("net"))
    )
    counts = owners.groupBy("stock", "quarter", "category").agg(
        F.count_if(F.col("net") > 0).alias("buyers"), F.count_if(F.col("net") < 0).alias("sellers")
    )
    n = F.col("buyers") + F.col("sellers")
    everywhere = Window.partitionBy("quarter", "category")
    share = F.sum("buyers").over(everywhere) / F.sum(n).over(everywhere)
    active = counts.where(n > 0).withColumn("expected_share", share)
    distance = F.abs(F.col("buyers") / n - F.col("expected_share"))
    return active.withColumn("herding", distance - mean_deviation(n.cast("double"), F.col("expected_share")))


def registry_quote_audit(trades: DataFrame, quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """Per stock and day what the trade registry and the quotes say, side by side.

    Equal trades are counted first and prices next, so that what meets the
    quotes is one row per stock, day and price.
    """
    copies = trades.where(F.col("transaction_type").isin(BUY, SELL)).groupBy(*trades.columns).agg(F.count(F.lit(1)).alias("copies"))
    levels = copies.groupBy("stock", "date", "price").agg(
        F.sum("copies").alias("trades"),
        F.sum(F.col("copies") - 1).alias("repeated"),
        F.sum(buy_volume() * F.col("copies")).alias("buy_volume"),
        F.sum(sell_volume() * F.col("copies")).alias("sell_volume"),
    )
    price = F.col("price").cast("double")
    outside = (F.col("low") - price > PRICE_TOLERANCE) | (price - F.col("high") > PRICE_TOLERANCE)
    total = lambda value: F.sum(F.coalesce(value, F.lit(0))).cast("bigint")
    days = (
        levels.join(quotes.select("stock", "date", "low", "high", F.col("volume").alias("quoted_volume")), ["stock", "date"], "full")
        .groupBy("stock", "date")
        .agg(
            total(F.col("trades")).alias("trades"),
            total(F.col("buy_volume")).alias("buy_volume"),
            total(F.col("sell_volume")).alias("sell_volume"),
            F.max("quoted_volume").alias("quoted_volume"),
            total(F.when(outside, F.col("trades"))).alias("outside_range"),
            total(F.col("repeated")).alias("repeated"),
        )
    )
    within = (F.col("date") >= F.col("listing_date")) & (F.col("delisting_date").isNull() | (F.col("date") <= F.col("delisting_date")))
    listed = days.join(listings.select("stock", "listing_date", "delisting_date"), "stock", "left").withColumn("listed", within)
    return listed.select(*days.columns, F.when(F.col("listing_date").isNotNull(), F.col("listed")).alias("listed"))


def flows_around_jumps(
    panel: DataFrame, excess: DataFrame, categories: Sequence[str], jump: float = 0.05, reach: int = 10
) -> DataFrame:
    """Mean net flow of each category ``reach`` rows before to after a stock's jumps against the market.

    ``panel`` has a row per stock and day with the categories' flows, ``excess``
    the ``excess_return`` of these days.  Each row looks for events near it, so
    only rows near events are spread over categories and offsets.
    """
    flow = lambda c: F.struct(F.lit(c).alias("category"), F.coalesce(col(wide_name(c, "net_scaled_volume1")), F.lit(0.0)).alias("flow"))
    change = F.col("excess_return")
    rows = panel.select("stock", "date", F.array(*map(flow, categories)).alias("flows")).join(
        excess.select("stock", "date", F.when(change >= jump, "rise").when(change <= -jump, "fall").alias("event")), ["stock", "date"], "left"
    )
    series = Window.partitionBy("stock").orderBy("date")
    near = F.array(
        *(F.struct(F.lit(k).alias("offset"), F.lag("event", k).over(series).alias("direction")) for k in range(-reach, reach + 1))
    )
    events = (
        rows.select("stock", "flows", near.alias("near"))
        .select("stock", "flows", F.inline(F.filter("near", lambda event: event["direction"].isNotNull())))
        .select("stock", "direction", "offset", F.inline("flows"))
        .groupBy("stock", "direction", "offset", "category")
        .agg(F.count(F.lit(1)).alias("events"), F.sum("flow").alias("flow"))
    )
    usual = rows.select("stock", F.inline("flows")).groupBy("stock", "category").agg(F.avg("flow").alias("usual"))
    count = F.sum("events")
    return (
        events.join(usual, ["stock", "category"])
        .groupBy("direction", "category", "offset")
        .agg(
            count.alias("events"),
            (F.sum("flow") / count).alias("mean_flow"),
            (F.sum(F.col("flow") - F.col("events") * F.col("usual")) / count).alias("abnormal_flow"),
        )
    )
