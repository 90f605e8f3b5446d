"""Ingest jobs: raw registry tables to clean, typed tables plus quarantines.

Each job scans its raw table once, tags every row with a status, writes the
tagged rows in one pass partitioned by status (clean rows and each reject
reason land in their own folder), and reconciles row counts: clean plus
quarantined rows must equal the input rows, or the job fails.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.plans.flows import CLEAN_TRADES_SQL
from flowlens.session import fresh_folder
from flowlens.sources.files import read_index_file, read_ledger_files, read_quote_files
from flowlens.sources.ingest import (
    CLEAN_TRADE_COLUMNS,
    clean_index,
    clean_quotes,
    index_rejects,
    parse_quotes,
    tag_trades,
)
from flowlens.sources.sinks import write_parquet
from flowlens.sources.tables import read_index, read_quotes, read_trades

CLEAN = "clean"


@dataclass
class IngestResult:
    clean: DataFrame
    quarantine: DataFrame
    reconciliation: DataFrame
    path: str


def _reconcile(spark: SparkSession, tagged_path: str, input_rows: int) -> DataFrame:
    counts = spark.read.parquet(tagged_path).groupBy("status").count()
    by_status = {r["status"]: r["count"] for r in counts.collect()}
    written = sum(by_status.values())
    if written != input_rows:
        raise RuntimeError(f"ingest lost rows: read {input_rows}, wrote {written}")
    rows = [("input", input_rows)] + sorted(by_status.items())
    return spark.createDataFrame(rows, "status string, rows bigint")


def ingest_trades(spark: SparkSession, trades: DataFrame, out_dir: str) -> IngestResult:
    """Validate trades and write clean rows and the quarantine (with reasons)."""
    tagged = tag_trades(trades).withColumn(
        "status", F.coalesce(F.col("reject_reason"), F.lit(CLEAN))
    )
    tagged_path = f"{out_dir}/trades"
    write_parquet(tagged.drop("reject_reason"), tagged_path, partition_by=["status"])
    reconciliation = _reconcile(spark, tagged_path, trades.count())
    write_parquet(reconciliation, f"{out_dir}/trades_reconciliation")
    stored = spark.read.parquet(tagged_path)
    clean = stored.filter(F.col("status") == CLEAN).drop("status")
    quarantine = stored.filter(F.col("status") != CLEAN).withColumnRenamed("status", "reject_reason")
    return IngestResult(clean, quarantine, reconciliation, out_dir)


def trades_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trade rows after validation, written with their quarantine."""
    result = ingest_trades(spark, read_trades(spark, data_dir), fresh_folder(spark, "trades_ingest"))
    return result.clean.select(*CLEAN_TRADE_COLUMNS)


def ingest_quotes(spark: SparkSession, quotes: DataFrame, out_dir: str) -> IngestResult:
    """Parse quotes, drop rows without a close, quarantine bad dates, collapse
    repeated days and write the clean quote table."""
    parsed = parse_quotes(quotes)
    status = (
        F.when(F.col("close").isNull(), F.lit("no_close"))
        .when(F.col("date").isNull(), F.lit("unparseable_date"))
        .otherwise(F.lit(CLEAN))
    )
    tagged_path = f"{out_dir}/quotes_parsed"
    write_parquet(parsed.withColumn("status", status), tagged_path, partition_by=["status"])
    reconciliation = _reconcile(spark, tagged_path, quotes.count())
    stored = spark.read.parquet(tagged_path)
    quarantine = stored.filter(F.col("status") == "unparseable_date").withColumnRenamed(
        "status", "reject_reason"
    )
    # Collapsing repeated days runs on the already parsed rows.
    parsed_clean = stored.filter(F.col("status") == CLEAN).drop("status")
    clean = clean_quotes_from_parsed(parsed_clean)
    clean_path = f"{out_dir}/quotes"
    write_parquet(clean, clean_path)
    return IngestResult(spark.read.parquet(clean_path), quarantine, reconciliation, out_dir)


def clean_quotes_from_parsed(parsed: DataFrame) -> DataFrame:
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


QUOTE_COLUMNS = [
    "stock",
    "date",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "average_price",
    "turnover",
    "trade_count",
]


def quotes_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean quote row per stock and day, written with its quarantine."""
    result = ingest_quotes(spark, read_quotes(spark, data_dir), fresh_folder(spark, "quotes_ingest"))
    return result.clean.select(*QUOTE_COLUMNS)


def index_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market index as a clean dated series, written."""
    raw = read_index(spark, data_dir)
    out_dir = fresh_folder(spark, "index_ingest")
    write_parquet(clean_index(raw), f"{out_dir}/market_index")
    write_parquet(index_rejects(raw), f"{out_dir}/market_index_quarantine")
    return spark.read.parquet(f"{out_dir}/market_index").select("date", "close")


def ledger_files_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trade rows of all ledger files in ``folder``, written with their quarantine."""
    result = ingest_trades(spark, read_ledger_files(spark, folder), fresh_folder(spark, "ledger_files_ingest"))
    return result.clean.select(*CLEAN_TRADE_COLUMNS)


def market_files_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean quotes of all quote files in ``folder`` with the index's close of the day, both written."""
    out_dir = fresh_folder(spark, "market_files_ingest")
    index = read_index_file(spark, folder)
    write_parquet(clean_index(index), f"{out_dir}/market_index")
    write_parquet(index_rejects(index), f"{out_dir}/market_index_quarantine")
    closes = spark.read.parquet(f"{out_dir}/market_index").withColumnRenamed("close", "index_close")
    quotes = ingest_quotes(spark, read_quote_files(spark, folder), out_dir).clean
    return quotes.join(closes, "date", "left").select(*QUOTE_COLUMNS, "index_close")


def lazy_clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean quotes without writing anything (for jobs that only need them)."""
    return clean_quotes(read_quotes(spark, data_dir))


TRADES_INGEST_SQL = f"""
WITH {CLEAN_TRADES_SQL}
SELECT stock, owner_id, category, gender, age, date, transaction_type, price, volume
FROM clean
"""

CLEAN_QUOTES_SQL = """
parsed_quotes AS (
  SELECT stock,
         CAST(try_strptime(trim(quote_date), '%d.%m.%Y') AS DATE) AS date,
         TRY_CAST(replace(trim(opening_price), ',', '.') AS DOUBLE) AS open,
         TRY_CAST(replace(trim(high_price), ',', '.') AS DOUBLE) AS high,
         TRY_CAST(replace(trim(low_price), ',', '.') AS DOUBLE) AS low,
         TRY_CAST(replace(trim(closing_price), ',', '.') AS DOUBLE) AS close,
         total_volume AS volume,
         TRY_CAST(replace(trim(average_price), ',', '.') AS DOUBLE) AS average_price,
         TRY_CAST(replace(trim(turnover), ',', '.') AS DOUBLE) AS turnover,
         CAST(trade_count AS DOUBLE) AS trade_count
  FROM quotes
),
clean_quotes AS (
  SELECT stock, date, avg(open) AS open, avg(high) AS high, avg(low) AS low, avg(close) AS close,
         CAST(floor(avg(volume)) AS BIGINT) AS volume, avg(average_price) AS average_price,
         avg(turnover) AS turnover, avg(trade_count) AS trade_count
  FROM parsed_quotes WHERE close IS NOT NULL AND date IS NOT NULL
  GROUP BY stock, date
)"""

QUOTES_INGEST_SQL = f"""
WITH {CLEAN_QUOTES_SQL}
SELECT * FROM clean_quotes
"""

CLEAN_INDEX_SQL = """
clean_index AS (
  SELECT CAST(try_strptime(trim(index_date), '%d.%m.%Y') AS DATE) AS date, close
  FROM market_index WHERE try_strptime(trim(index_date), '%d.%m.%Y') IS NOT NULL
)"""

INDEX_INGEST_SQL = f"""
WITH {CLEAN_INDEX_SQL}
SELECT date, close FROM clean_index
"""

MARKET_FILES_INGEST_SQL = f"""
WITH {CLEAN_QUOTES_SQL},
{CLEAN_INDEX_SQL}
SELECT q.*, i.close AS index_close FROM clean_quotes q LEFT JOIN clean_index i USING (date)
"""
