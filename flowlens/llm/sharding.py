"""Deal documents into shards of near-equal bytes by sampled splitters.

Records are ordered by a hash of their text, so equal texts lie together.  A
size-weighted sample of the order's keys gives splitters at equal quantiles of
bytes, and the ranges between them are measured exactly.  Ranges larger than a
shard are subdivided; a group of equal texts only if it is that large by itself.
Large ranges go to the emptiest shards, and consecutive small ones fill up one
shard after the other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.storage import written

SHARDS = 24
#: Bytes a record costs besides its text.
RECORD_BYTES = 8
#: Ranges a shard is put together from, at least, and documents in a range, about.
RANGES_PER_SHARD = 64
ROWS_PER_RANGE = 20_000
#: Sampled keys per splitter.
KEYS_PER_SPLITTER = 40
#: Ranges larger than a shard over this are placed one by one, before the others.
LARGE_SHARE = 16


def _splitters(keyed: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Upper ends of the ranges, from a sample in which each byte has the same chance."""
    chance = F.col("size") * F.lit(ranges * KEYS_PER_SPLITTER / total)
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit("sample")), 11) / F.lit(float(2**53)) < chance
    quantiles = F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 20 * ranges)
    ends = np.array(keyed.where(drawn).agg(quantiles).first()[0] or [], dtype=np.int64)
    values, times = np.unique(ends, return_counts=True)
    # A key that takes several quantiles gets a range of its own.
    heavy = values[(times > 1) & (values > np.iinfo(np.int64).min)]
    return np.union1d(values, heavy - 1)


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Return ``doc_id, size, text_crc32, shard, slot`` for every row.

    ``size`` is the text's UTF-8 bytes (none for null) plus ``RECORD_BYTES``;
    ``slot`` counts a shard's records from 0 without gaps.  Other columns are
    ignored.  The placement depends on ``doc_id`` and text alone; exact
    repeats of a row get neighbouring slots.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = written(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            # As many bits as quantiles keep exactly.
            F.shiftrightunsigned(F.xxhash64(text), 11).alias("key"),
        ),
        "shard-keys",
    )
    rows, total = keyed.agg(F.count(F.lit(1)), F.sum("size")).first()
    if not rows:
        return keyed.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    ends = _splitters(keyed, total, max(shards * RANGES_PER_SHARD, rows // ROWS_PER_RANGE))

    @F.pandas_udf("long")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(ends, key.to_numpy()))

    ranged = written(keyed.withColumn("range", range_of("key")), "shard-ranges")
    # These tables have a row per range, as many as there are splitters.
    pieces = F.ceil(F.col("bytes") * (shards * RANGES_PER_SHARD) / total)
    parts = (
        ranged.groupBy("range")
        .agg(F.sum("size").alias("bytes"), (F.min("key") == F.max("key")).alias("one_text"))
        .select("range", "one_text", F.when(F.col("bytes") * shards > total, pieces).otherwise(1).alias("parts"))
    )
    dealt_by = F.when(F.col("one_text"), F.xxhash64("doc_id", F.lit("part"))).otherwise(F.xxhash64("key", F.lit("part")))
    divided = ranged.join(F.broadcast(parts), "range").withColumn(
        "part", F.when(F.col("parts") > 1, F.pmod(dealt_by, "parts")).otherwise(0)
    )
    measured = written(
        divided.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")), "shard-parts"
    )
    is_large = F.col("bytes") * (shards * LARGE_SHARE) > total
    # At most LARGE_SHARE a shard.
    large = measured.where(is_large).orderBy(F.desc("bytes"), "range", "part").collect()
    filled, chosen = [0] * shards, []
    for row in large:
        shard = filled.index(min(filled))
        filled[shard] += row["bytes"]
        chosen.append((row["range"], row["part"], row["rows"], shard))
    rooms = np.maximum(total / shards - np.array(filled), 0)
    edges = np.cumsum(rooms)[:-1] * ((total - sum(filled)) / max(rooms.sum(), 1))
    middle = F.sum("bytes").over(Window.orderBy("range", "part")) - F.col("bytes") / 2
    small = measured.where(~is_large).withColumn("middle", middle).select(
        "range", "part", "rows", F.size(F.filter(F.lit(edges.tolist()), lambda edge: edge <= F.col("middle"))).alias("shard")
    )
    by_hand = docs.sparkSession.createDataFrame(chosen, "range long, part long, rows long, shard int")
    earlier = F.sum("rows").over(Window.partitionBy("shard").orderBy("range", "part")) - F.col("rows")
    places = small.unionByName(by_hand).select("range", "part", "shard", earlier.alias("first_slot"))
    within = Window.partitionBy("range", "part").orderBy("key", "doc_id", "text_crc32", "size")
    return (
        divided.withColumn("row", F.row_number().over(within) - 1)
        .join(F.broadcast(places), ["range", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("row")).alias("slot"))
    )


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, rows_per_file: int = 1_000_000) -> None:
    """Write documents to one folder per shard under ``path``, which must not exist yet.

    ``doc_id`` identifies a row here.
    """
    if "shard" in docs.columns:
        raise ValueError("the documents already have a column named shard")
    placed = shard_documents(docs, shards).select(F.col("doc_id").alias("placed_id"), "shard", "slot")
    rows = docs.join(placed, F.col("doc_id").eqNullSafe(F.col("placed_id")))
    file = F.floor(F.col("slot") / rows_per_file)
    rows.repartition("shard", file).select(*docs.columns, "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, 24 shards of near-equal bytes."""
    placed = shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
