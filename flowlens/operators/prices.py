"""Return and volatility features from clean daily quotes and the market index.

Every lag counts rows (trading days), not calendar days, within one stock's
series ordered by date.  A series holds one row per quoted day, so each
window partition is bounded by the calendar however large the data grows.
The market index is one daily series; its returns are taken on its own
calendar and then matched to the stock rows by date.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.expressions import ratio, simple_return

TRADING_DAYS = 252


def series_window(keys: Sequence[str] = ("stock",), order: str = "date"):
    return Window.partitionBy(*keys).orderBy(order)


def horizon_returns(quotes: DataFrame, horizons: Sequence[int] = (1,)) -> DataFrame:
    """Backward ``k``-row simple returns, one row per (stock, date, k)."""
    w = series_window()
    lagged = quotes.select(
        "stock",
        "date",
        *[
            simple_return(F.col("close"), F.lag("close", int(k)).over(w)).alias(f"_r{i}")
            for i, k in enumerate(horizons)
        ],
    )
    per_k = [
        F.struct(F.lit(int(k)).alias("k"), F.col(f"_r{i}").alias("return"))
        for i, k in enumerate(horizons)
    ]
    exploded = lagged.select("stock", "date", F.explode(F.array(*per_k)).alias("r"))
    return exploded.select("stock", "date", "r.k", "r.return")


def forward_returns(quotes: DataFrame, k: int = 1) -> DataFrame:
    """Return over the next ``k`` rows; NULL for a stock's last ``k`` rows."""
    w = series_window()
    return quotes.select(
        "stock",
        "date",
        simple_return(F.lead("close", k).over(w), F.col("close")).alias("forward_return"),
    )


def index_returns(index: DataFrame, k: int = 1) -> DataFrame:
    """One-row and ``k``-row index returns on the index's own calendar.

    Rows with a NULL close are kept, so they count as rows for the lags.
    The index is a single series that does not grow with the data (one
    row per calendar day), so its one ordered window is small.
    """
    w = Window.orderBy("date")
    return index.select(
        "date",
        "close",
        simple_return(F.col("close"), F.lag("close", 1).over(w)).alias("return_1"),
        simple_return(F.col("close"), F.lag("close", k).over(w)).alias("return_k"),
    )


def excess_returns(quotes: DataFrame, index: DataFrame, k: int = 1) -> DataFrame:
    """Stock ``k``-row return minus the index ``k``-row return of the same date."""
    w = series_window()
    stock = quotes.select(
        "stock",
        "date",
        simple_return(F.col("close"), F.lag("close", k).over(w)).alias("stock_return"),
    )
    idx = index_returns(index, k).select("date", F.col("return_k").alias("index_return"))
    joined = stock.join(idx, "date", "left")
    return joined.select(
        "stock",
        "date",
        "stock_return",
        "index_return",
        (F.col("stock_return") - F.col("index_return")).alias("excess_return"),
    )


def rolling_volatility_column(n: int, returns: str = "price_change"):
    """Annualised sample deviation of the last ``n`` returns; needs all ``n``."""
    frame = series_window().rowsBetween(-(n - 1), 0)
    complete = (F.count(returns).over(frame) == n) & (F.count(F.lit(1)).over(frame) == n)
    deviation = F.stddev_samp(returns).over(frame) * F.lit(math.sqrt(TRADING_DAYS))
    return F.when(complete & F.lit(n > 1), deviation)


def rolling_volatility(quotes: DataFrame, n: int = 30) -> DataFrame:
    """Annualised rolling volatility of daily returns per stock."""
    w = series_window()
    changes = quotes.select(
        "stock",
        "date",
        simple_return(F.col("close"), F.lag("close", 1).over(w)).alias("price_change"),
    )
    return changes.select("stock", "date", rolling_volatility_column(n).alias("volatility"))


def intraday_volatility(quotes: DataFrame) -> DataFrame:
    """Garman-Klass variance from open, high, low and close.

    NULL when any input is NULL or not positive.
    """
    positive = (
        (F.col("open") > 0) & (F.col("high") > 0) & (F.col("low") > 0) & (F.col("close") > 0)
    )
    hl = F.log(ratio(F.col("high"), F.col("low")))
    co = F.log(ratio(F.col("close"), F.col("open")))
    variance = F.lit(0.5) * hl * hl - F.lit(2.0 * math.log(2.0) - 1.0) * co * co
    return quotes.select(
        "stock", "date", F.when(F.coalesce(positive, F.lit(False)), variance).alias("intraday_variance")
    )


PRICE_FEATURE_COLUMNS = [
    "stock",
    "date",
    "open",
    "close",
    "volume",
    "price_change",
    "k_return",
    "k_excess_return",
    "volume_change",
    "volatility",
    "night_change",
    "day_change",
]


def price_features(quotes: DataFrame, index: DataFrame, k: int = 1, n: int = 1) -> DataFrame:
    """Daily price features per stock over its full quote history.

    ``k`` is the return horizon and ``n`` the volatility length (the input
    window).  The index join is on date only; the index is one small daily
    series, so the optimizer broadcasts it when its measured size allows.
    """
    w = series_window()
    base = quotes.select(
        "stock",
        "date",
        "open",
        "close",
        "volume",
        simple_return(F.col("close"), F.lag("close", 1).over(w)).alias("price_change"),
        simple_return(F.col("close"), F.lag("close", k).over(w)).alias("k_return"),
        simple_return(F.col("volume"), F.lag("volume", 1).over(w)).alias("volume_change"),
        simple_return(F.lead("open", 1).over(w), F.col("close")).alias("night_change"),
        simple_return(F.col("close"), F.col("open")).alias("day_change"),
    )
    with_vol = base.withColumn("volatility", rolling_volatility_column(n))
    idx = index_returns(index, k).select("date", F.col("return_k").alias("index_k_return"))
    joined = with_vol.join(idx, "date", "left")
    return joined.withColumn(
        "k_excess_return", F.col("k_return") - F.col("index_k_return")
    ).select(*PRICE_FEATURE_COLUMNS)

