"""The study panel: flow features on each stock's quote calendar.

A panel row is one quoted day of one stock inside the study period.  Price
features are computed on the full quote history first and only then
restricted to the period, so the first rows of the period keep their lags.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.expressions import col, simple_return

# Study period and split date of the investor-flow study.
STUDY_START = dt.date(2000, 1, 5)
STUDY_END = dt.date(2009, 10, 8)
SPLIT_DATE = dt.date(2005, 1, 5)

# Default feature patterns: the eight investor sectors.  Patterns match
# anywhere in a column name, case-sensitively, so "EU institutions" also
# matches "Non-EU institutions" columns.
SECTORS = [
    "Government institutions",
    "Households",
    "Non-Financial corporations",
    "Financial-Insurance corporations",
    "Non-Profit institutions",
    "EU institutions",
    "Rest-World",
    "Non-EU institutions",
]

# Default target pattern: the closing price.
CLOSE_TARGET = ["close"]

TRAIN = "train"
TEST = "test"


def in_period(df: DataFrame, start: dt.date = STUDY_START, end: dt.date = STUDY_END) -> DataFrame:
    """Keep ``start <= date < end``."""
    return df.filter((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))


def feature_panel(
    prices: DataFrame,
    wide_flows: DataFrame | None = None,
    start: dt.date = STUDY_START,
    end: dt.date = STUDY_END,
) -> DataFrame:
    """Price rows of the period joined with the wide flows of the same day.

    Quote days without trades get 0 features; trade days without a quote
    vanish.  Every NULL becomes 0 except the close.  Without flows the panel
    holds the price features alone.
    """
    joined = in_period(prices, start, end)
    if wide_flows is not None:
        joined = joined.join(wide_flows, ["stock", "date"], "left")
    kept = ("stock", "date", "close")
    return joined.select(
        *[
            col(c) if c in kept else F.coalesce(col(c).cast("double"), F.lit(0.0)).alias(c)
            for c in joined.columns
        ]
    )


def select_variables(
    columns: Sequence[str],
    feature_patterns: Sequence[str] = SECTORS,
    target_patterns: Sequence[str] = CLOSE_TARGET,
) -> tuple[list[str], list[str]]:
    """Feature and target columns whose names contain any pattern (sorted)."""

    def pick(patterns: Sequence[str]) -> list[str]:
        regexes = [re.compile(p) for p in patterns]
        return sorted(c for c in columns if any(r.search(c) for r in regexes))

    return pick(feature_patterns), pick(target_patterns)


def variables_frame(
    spark: SparkSession,
    columns: Sequence[str],
    feature_patterns: Sequence[str] = SECTORS,
    target_patterns: Sequence[str] = CLOSE_TARGET,
) -> DataFrame:
    features, targets = select_variables(columns, feature_patterns, target_patterns)
    rows = [(c, "feature") for c in features] + [(c, "target") for c in targets]
    return spark.createDataFrame(rows, "column string, role string")


def target_return(panel: DataFrame, h: int = 1, target: str = "close") -> DataFrame:
    """``y = close / close h rows back - 1`` per stock within the panel; rows
    without ``h`` rows of history get NULL ``y``."""
    w = Window.partitionBy("stock").orderBy("date")
    return panel.withColumn("y", simple_return(col(target), F.lag(col(target), h).over(w)))


def sides(split: dt.date = SPLIT_DATE, overlap: bool = True):
    """Array of the sides a row belongs to: train up to the split day, test
    from it; with ``overlap`` the split day is in both."""
    d = F.col("date")
    train = F.when(d <= F.lit(split), F.lit(TRAIN)) if overlap else F.when(d < F.lit(split), F.lit(TRAIN))
    test = F.when(d >= F.lit(split), F.lit(TEST))
    return F.filter(F.array(train, test), lambda s: s.isNotNull())


def time_split(df: DataFrame, split: dt.date = SPLIT_DATE, overlap: bool = True) -> DataFrame:
    """One row per (row, side); split-day rows appear twice with overlap."""
    return df.withColumn("side", F.explode(sides(split, overlap)))
