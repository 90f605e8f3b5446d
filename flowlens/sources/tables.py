"""Readers for the raw market tables, always with an explicit schema.

The registry tables arrive as Parquet files named ``trades``, ``quotes``,
``market_index`` and ``stock_list`` inside one folder.  Text fields are raw
(dates as text, prices with decimal commas); parsing happens in the ingest
steps, never here, so a reader only fixes the physical schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRADES_SCHEMA = T.StructType(
    [
        T.StructField("stock", T.StringType()),
        T.StructField("owner_id", T.LongType()),
        T.StructField("sector", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("trading_date", T.StringType()),
        T.StructField("registration_date", T.StringType()),
        T.StructField("transaction_type", T.IntegerType()),
        T.StructField("price", T.DecimalType(18, 6)),
        T.StructField("volume", T.LongType()),
    ]
)

QUOTES_SCHEMA = T.StructType(
    [
        T.StructField("stock", T.StringType()),
        T.StructField("quote_date", T.StringType()),
        T.StructField("opening_price", T.StringType()),
        T.StructField("high_price", T.StringType()),
        T.StructField("low_price", T.StringType()),
        T.StructField("closing_price", T.StringType()),
        T.StructField("average_price", T.StringType()),
        T.StructField("total_volume", T.LongType()),
        T.StructField("turnover", T.StringType()),
        T.StructField("trade_count", T.LongType()),
    ]
)

INDEX_SCHEMA = T.StructType(
    [
        T.StructField("index_date", T.StringType()),
        T.StructField("close", T.DoubleType()),
    ]
)

STOCK_LIST_SCHEMA = T.StructType(
    [
        T.StructField("stock", T.StringType()),
        T.StructField("isin", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("listing_date", T.DateType()),
        T.StructField("delisting_date", T.DateType()),
    ]
)

SCHEMAS = {
    "trades": TRADES_SCHEMA,
    "quotes": QUOTES_SCHEMA,
    "market_index": INDEX_SCHEMA,
    "stock_list": STOCK_LIST_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trades")


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quotes")


def read_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_index")


def read_stock_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_list")
