"""Parsing and validation of the raw registry tables.

Each ingest step turns raw text columns into typed ones and splits the rows
into clean rows and rejected rows with a reason, so nothing is lost
silently: clean plus rejected always equals the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.expressions import (
    HOUSEHOLDS,
    NO_AGE,
    NO_GENDER,
    category,
    decimal_comma,
    parse_day_first,
    parse_year_first,
)

DEFAULT_FIELDS = ("sector",)

# Reject reasons for trade rows, in the order they are tested.
UNDATED = "undated"
BAD_HOUSEHOLD = "bad_household"
UNCATEGORIZED = "uncategorized"

CLEAN_TRADE_COLUMNS = [
    "stock",
    "owner_id",
    "category",
    "gender",
    "age",
    "date",
    "transaction_type",
    "price",
    "volume",
]


def bad_household(sector: str = HOUSEHOLDS) -> Column:
    """Household rows whose gender or age is the undisclosed sentinel.

    NULL gender or age does not make a row bad, so the test is NULL-safe:
    a bare negation of a NULL comparison would drop such rows.
    """
    flagged = (F.col("sector") == sector) & (
        (F.col("gender") == NO_GENDER) | (F.col("age") == NO_AGE)
    )
    return F.coalesce(flagged, F.lit(False))


def tag_trades(
    trades: DataFrame,
    fields: Sequence[str] = DEFAULT_FIELDS,
    date_column: str = "trading_date",
) -> DataFrame:
    """Add ``date``, ``category`` and ``reject_reason`` (NULL for clean rows)."""
    date = parse_year_first(F.col(date_column))
    tagged = trades.withColumn("date", date).withColumn("category", category(fields))
    reason = (
        F.when(F.col("date").isNull(), F.lit(UNDATED))
        .when(bad_household(), F.lit(BAD_HOUSEHOLD))
        .when(F.col("category").isNull(), F.lit(UNCATEGORIZED))
    )
    return tagged.withColumn("reject_reason", reason)


def clean_trades(
    trades: DataFrame,
    fields: Sequence[str] = DEFAULT_FIELDS,
    date_column: str = "trading_date",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Clean trade rows: typed date, category, sector kept for cross flows.

    Repeated rows stay repeated (they are summed later); NULL owner, NULL
    price and transfer codes pass through.  ``keep`` names further raw columns.
    """
    tagged = tag_trades(trades, fields, date_column)
    return tagged.filter(F.col("reject_reason").isNull()).select(
        "stock",
        "owner_id",
        "sector",
        "category",
        "gender",
        "age",
        "date",
        "transaction_type",
        "price",
        "volume",
        *keep,
    )


def parse_quotes(quotes: DataFrame) -> DataFrame:
    """Typed quote rows, one per input row, with the raw date kept."""
    return quotes.select(
        "stock",
        F.col("quote_date"),
        parse_day_first(F.col("quote_date")).alias("date"),
        decimal_comma(F.col("opening_price")).alias("open"),
        decimal_comma(F.col("high_price")).alias("high"),
        decimal_comma(F.col("low_price")).alias("low"),
        decimal_comma(F.col("closing_price")).alias("close"),
        F.col("total_volume").alias("volume"),
        decimal_comma(F.col("average_price")).alias("average_price"),
        decimal_comma(F.col("turnover")).alias("turnover"),
        F.col("trade_count").cast("double").alias("trade_count"),
    )


def quote_rejects(quotes: DataFrame) -> DataFrame:
    """Quote rows that have a close but whose date cannot be parsed."""
    parsed = parse_quotes(quotes)
    return parsed.filter(F.col("close").isNotNull() & F.col("date").isNull()).withColumn(
        "reject_reason", F.lit("unparseable_date")
    )


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """One quote row per (stock, date) that has at least one row with a close.

    Rows without a close are dropped first; rows sharing (stock, date) are
    then collapsed into their mean (volume rounded down).
    """
    parsed = parse_quotes(quotes).filter(
        F.col("close").isNotNull() & F.col("date").isNotNull()
    )
    return parsed.groupBy("stock", "date").agg(
        F.avg("open").alias("open"),
        F.avg("high").alias("high"),
        F.avg("low").alias("low"),
        F.avg("close").alias("close"),
        F.floor(F.avg("volume")).cast("bigint").alias("volume"),
        F.avg("average_price").alias("average_price"),
        F.avg("turnover").alias("turnover"),
        F.avg("trade_count").alias("trade_count"),
    )


def clean_index(index: DataFrame) -> DataFrame:
    """The market index as a dated series; NULL closes are kept as rows.

    Rows whose date cannot be parsed are left out (see ``index_rejects``).
    """
    return index.select(
        F.try_to_date(F.trim(F.col("index_date")), "dd.MM.yyyy").alias("date"),
        F.col("close").cast("double").alias("close"),
    ).filter(F.col("date").isNotNull())


def index_rejects(index: DataFrame) -> DataFrame:
    """Index rows whose date cannot be parsed day-first."""
    return index.filter(
        F.try_to_date(F.trim(F.col("index_date")), "dd.MM.yyyy").isNull()
    ).withColumn("reject_reason", F.lit("unparseable_date"))
