"""Draw documents that resemble a target collection.

Texts become counts of hashed one- and two-word features.  A feature bucket
gains weight by how much more common it is in the target than in the corpus;
a document's weight is the mean gain of its features.  Adding hash-random
Gumbel noise to the weights and taking the highest sums draws documents
without replacement in proportion to their weights.  The cut-off is found by
quickselect over the whole table, so only the drawn documents are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.numbering import numbered
from flowlens.llm.storage import written
from flowlens.llm.words import word_blocks

BUCKETS = 10_000
#: Gains and scores are whole numbers of this fraction.
UNITS = 1_000
MIN_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
#: Random keys that each pass over the scores compares with; the range left shrinks about so many times.
PIVOTS = 16

_OTHERS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: A-Z become a-z and every other ASCII character but digits and letters a space.
_CLEAN = bytes.maketrans(_OTHERS, bytes(b | 0x20 if 0x41 <= b <= 0x5A else 0x20 for b in _OTHERS))


def feature_buckets(text: str, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """Words and feature buckets of a text, portion by portion.

    Features are the words and the pairs of neighbouring words, each with a
    space between; a pair's checksum continues that of its first word.
    """
    last = None
    for words in word_blocks(text.encode().translate(_CLEAN)):
        if not words:
            continue
        single = np.fromiter(map(crc32, words), np.int64, len(words))
        seconds = [b" " + word for word in (words if last is not None else words[1:])]
        firsts = single.tolist() if last is None else [last, *single.tolist()]
        pairs = np.fromiter(map(crc32, seconds, firsts), np.int64, len(seconds))
        last = int(single[-1])
        yield len(words), np.concatenate([single, pairs]) % buckets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``text`` values fall into each bucket; one row per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                for _, found in feature_buckets(text.as_py() or "", buckets):
                    totals += np.bincount(found, minlength=buckets)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(buckets), "n": totals})

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(buckets, np.int64)
    for row in counted.collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed share of the target and of the corpus, in ``UNITS``."""
    buckets = len(corpus)
    in_corpus, in_target = float(corpus.sum() + buckets), float(target.sum() + buckets)
    return np.array(
        [
            math.floor(UNITS * math.log((t + 1) * in_corpus / ((s + 1) * in_target)))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        np.int64,
    )


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the floored mean gain of each text's features, 0 if it has none."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, weights = [], [], []
            for text in batch.column("text"):
                words = features = gain = 0
                for count, found in feature_buckets(text.as_py() or "", len(gains)):
                    words, features, gain = words + count, features + len(found), gain + int(gains[found].sum())
                n_words.append(words)
                n_features.append(features)
                weights.append(gain // features if features else 0)
            columns = [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (n_words, n_features, weights))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {id_type}, n_words long, n_features long, weight long"
    )


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Noise in ``UNITS`` that depends on the seed and ``doc_id`` alone; a missing ``doc_id`` counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    return F.floor(F.log(-F.log(uniform)) * -UNITS)


def key_at(rows: DataFrame, key: str, count: int) -> Column:
    """The ``count``-th smallest value of ``key``, a struct column, as a literal.

    Each pass picks random keys of the range left and counts the rows below
    and equal to each, until one of them is the key sought.  Only those keys
    and counts reach the driver.
    """
    fields = rows.schema[key].dataType.fields
    column = F.col(key)
    low = high = None
    turn = 0
    while True:
        turn += 1
        left = rows
        if low is not None:
            left = left.where(column > low)
        if high is not None:
            left = left.where(column < high)
        picked = left.orderBy(F.xxhash64(column, F.lit(turn))).select(key).limit(PIVOTS).orderBy(key).collect()
        pivots = [
            F.struct(*(F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(row[0], fields)))
            for row in picked
        ]
        counts = rows.agg(
            *(F.struct(F.count_if(column < pivot), F.count_if(column == pivot)).alias(str(i)) for i, pivot in enumerate(pivots))
        ).first()
        for pivot, (below, equal) in zip(pivots, counts):
            if below >= count:
                high = pivot
                break
            if below + equal >= count:
                return pivot
            low = pivot


def resample(
    docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED
) -> DataFrame:
    """Score all documents by their likeness to ``target`` and rank those drawn.

    Takes ``doc_id, text`` and the target's ``text``, ignores other columns and
    returns ``doc_id, n_features, weight, score, rank`` for every row.  Of the
    documents with at least ``min_words`` words, ``percent`` per cent (rounded
    down) with the highest scores are drawn, ties to the smaller ``doc_id``,
    a missing one first; ``rank`` counts them from 1 and is null for others.
    Null texts have no words.  Rows that repeat a ``doc_id`` count one by one,
    each by its own text.  Without documents the result is empty; without a
    target, rare features weigh most.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = written(
        weigh(docs, gains)
        .withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
        .withColumn("key", F.struct((-F.col("score")).alias("score"), "doc_id", "n_features")),
        "scores",
    )
    columns = ["doc_id", "n_features", "weight", "score"]
    long_enough = F.col("n_words") >= min_words
    count = scored.where(long_enough).count() * percent // 100
    if not count:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = long_enough & (F.col("key") <= key_at(scored.where(long_enough), "key", count))
    place = F.col("place") + 1
    # Rows that tie with the last one drawn can lie beyond the count.
    ranked = numbered(scored.where(drawn), ["key"], "place").select(*columns, F.when(place <= count, place).alias("rank"))
    return ranked.union(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents drawn for their likeness to the benchmark texts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    drawn = resample(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return drawn.withColumn("doc_id", F.col("doc_id").cast("long"))
