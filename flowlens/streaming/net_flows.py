"""Daily net scaled volume maintained over the trade registry read as a stream.

The stream keeps one running (buy, sell) total per (stock, date, category)
in Spark's checkpointed state store; late rows for old dates simply update
their key, so no watermark is needed and nothing is dropped.  The state is
bounded by the number of keys (stocks x days x categories), not by the
number of trades.

Each micro-batch emits the keys it changed (update mode).  The sink writes
them to a folder named after the batch id, replacing that folder if the
batch is replayed after a failure, so a restart neither loses nor doubles
a batch.  The current table is the newest version of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.functions.expressions import BUY, SELL, buy_volume, ratio, sell_volume
from flowlens.sources.ingest import clean_trades
from flowlens.sources.tables import TRADES_SCHEMA

KEYS = ["stock", "date", "category"]
COLUMNS = [*KEYS, "buy_volume", "sell_volume", "net_scaled_volume1"]


def running_volumes(trades: DataFrame) -> DataFrame:
    """Buy and sell totals per key over clean market trades (streaming or batch)."""
    market = clean_trades(trades).filter(F.col("transaction_type").isin(BUY, SELL))
    return market.groupBy(*KEYS).agg(
        F.sum(buy_volume()).cast("bigint").alias("buy_volume"),
        F.sum(sell_volume()).cast("bigint").alias("sell_volume"),
    )


def as_stream_path(source: str) -> str:
    """A path the file stream source can list.

    The source treats a plain path as a folder; a single file is passed as a
    one-file glob instead (its last letter as a character class).
    """
    path = source.rstrip("/")
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _write_versions(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch has the same id and the same rows: overwriting its
        # own folder keeps the sink exactly-once.
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return write


def start_net_flows(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    out_path: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over Parquet trade files at ``source`` (a folder of
    files, a glob, or one file).

    ``checkpoint`` holds the offsets and the aggregation state; restarting
    with the same checkpoint resumes after the last committed batch.
    """
    reader = spark.readStream.schema(TRADES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    volumes = running_volumes(reader.parquet(as_stream_path(source)))
    writer = (
        volumes.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_versions(out_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_net_flows(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest version of every key written by the stream."""
    versions = spark.read.parquet(out_path)
    latest = versions.groupBy(*KEYS).agg(
        F.max_by(F.struct("buy_volume", "sell_volume"), F.col("batch_id")).alias("v")
    )
    return latest.select(
        *KEYS,
        F.col("v.buy_volume").alias("buy_volume"),
        F.col("v.sell_volume").alias("sell_volume"),
        ratio(
            F.col("v.buy_volume") - F.col("v.sell_volume"), F.col("v.buy_volume") + F.col("v.sell_volume")
        ).alias("net_scaled_volume1"),
    )
