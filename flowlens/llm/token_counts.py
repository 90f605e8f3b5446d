"""Tokens per document in flat token files that have no index.

A file holds nothing but token ids, each document closed by an end-of-document
id.  Files are read in blocks; each block is searched for the closing id at
once, and a running total over the blocks carries the open document from one
to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20


def count_tokens(spark: SparkSession, path: str, end_id: int, id_bytes: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Return ``file, document, tokens`` for each document of the files under ``path``.

    Ids are little-endian and unsigned, 2 or 4 bytes each.  ``document`` counts
    a file's documents from 0; ``tokens`` leaves the closing id out.  Ids after
    the last closing id are one more document.  An empty file has none.  A file
    whose size is no multiple of ``id_bytes`` is an error.
    """
    width = block_tokens * id_bytes
    files = spark.read.format("binaryFile").load(path).where(F.col("length") > 0)
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(width).cast("long"))
    blocks = files.select(F.col("path").alias("file"), "content", F.posexplode(starts).alias("block", "start")).select(
        "file", "block", F.substring("content", (F.col("start") + 1).cast("int"), F.lit(width)).alias("ids")
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block, ids in zip(*batch.columns):
                tokens = np.frombuffer(ids.as_py(), dtype=f"<u{id_bytes}")
                ends = np.flatnonzero(tokens == end_id)
                lengths = np.diff(ends, prepend=-1) - 1
                tail = len(tokens) - 1 - (ends[-1] if len(ends) else -1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file.as_py()]), pa.array([block.as_py()], pa.int32()), pa.array([lengths], pa.list_(pa.int64())), pa.array([tail], pa.int64())],
                    ["file", "block", "lengths", "tail"],
                )

    scanned = blocks.mapInArrow(scan, "file string, block int, lengths array<long>, tail long")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("file").orderBy("block")
    none = F.lit(0).cast("long")
    ended = F.size("lengths") > 0
    # What is open before a block: all tails so far, less those before the last block that closed a document.
    stitched = (
        scanned.withColumn("first", F.coalesce(F.sum(F.size("lengths").cast("long")).over(earlier), none))
        .withColumn("tails", F.coalesce(F.sum("tail").over(earlier), none))
        .withColumn("closed", F.coalesce(F.max(F.when(ended, F.col("tails"))).over(earlier), none))
        .withColumn("open", F.col("tails") - F.col("closed"))
        .withColumn("is_last", F.lead("block").over(later).isNull())
    )
    rest = F.col("tail") + F.when(ended, none).otherwise(F.col("open"))
    joined = F.when(
        ended, F.concat(F.array(F.element_at("lengths", 1) + F.col("open")), F.slice("lengths", F.lit(2), F.size("lengths")))
    ).otherwise(F.col("lengths"))
    lengths = F.when(F.col("is_last") & (rest > 0), F.concat(joined, F.array(rest))).otherwise(joined)
    return stitched.select("file", "first", F.posexplode(lengths).alias("at", "tokens")).select(
        "file", (F.col("first") + F.col("at")).alias("document"), "tokens"
    )
