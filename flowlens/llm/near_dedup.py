"""Near-duplicate documents by 64-bit SimHash with ring-of-segments filtering.

A document's fingerprint is the bitwise majority over the hashes of its word
shingles.  Two fingerprints at most ``max_bits`` bits apart are linked, and
linked documents form one group.

Candidates come from a ring argument: cut the 64 bits into ``max_bits + 1``
segments on a ring.  When two fingerprints differ in at most ``max_bits``
bits, some segment starts a chain in which the first l segments differ in at
most ``l * max_bits / segments`` bits, for every l.  The first budget is 0 and
the second is 1, so the join key is a segment taken exactly together with its
neighbour up to one flipped bit; the longer chains are checked before the full
distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.components import connected_components
from flowlens.llm.storage import written

HASH_SEED = 42
FINGERPRINT_BITS = 64


def simhash(text: bytes | None, shingle: int) -> int:
    """Signed 64-bit fingerprint of a UTF-8 text; 0 without words.

    A-Z are lower-cased and words end at ASCII white space, which is what
    ``bytes`` methods do.  A text shorter than a shingle counts as one.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype="<u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_documents(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fingerprint`` (signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([simhash(t.as_py(), shingle) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of each segment."""
    count = max_bits + 1
    cuts = [FINGERPRINT_BITS * i // count for i in range(count + 1)]
    return [(low, high - low) for low, high in zip(cuts, cuts[1:])]


def _segment(value: Column, low: int, width: int) -> Column:
    return F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << width) - 1))


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``x, y`` of different fingerprints at most ``max_bits`` bits apart.

    ``prints`` holds distinct fingerprints.  Every pair is found; one that
    several chains find comes up as often.
    """
    if not 1 <= max_bits <= 15:
        raise ValueError("max_bits must be between 1 and 15")
    segments = _segments(max_bits)
    count = len(segments)
    fingerprint = F.col("fingerprint")

    stored, probes = [], []
    for start in range(count):
        (low, width), (next_low, next_width) = segments[start], segments[(start + 1) % count]
        pair = F.shiftleft(_segment(fingerprint, low, width), next_width).bitwiseOR(
            _segment(fingerprint, next_low, next_width)
        )
        stored.append(F.struct(F.lit(start).alias("start"), pair.alias("key")))
        # Of two values that differ in one bit, the one with the 0 there finds the other.
        flips = [
            F.when(pair.bitwiseAND(F.lit(1 << bit)) == 0, pair.bitwiseOR(F.lit(1 << bit)))
            for bit in range(next_width)
        ]
        probes += [
            F.struct(F.lit(start).alias("start"), key.alias("key"), F.lit(same).alias("same"))
            for key, same in [(pair, True)] + [(flip, False) for flip in flips]
        ]
    table = prints.select(fingerprint.alias("y"), F.explode(F.array(*stored)).alias("at")).select("y", "at.*")
    wanted = (
        prints.select(fingerprint.alias("x"), F.explode(F.array(*probes)).alias("at"))
        .select("x", "at.*")
        .where(F.col("key").isNotNull())
    )

    difference = F.col("x").bitwiseXOR(F.col("y"))
    chain = F.lit(False)
    for start in range(count):
        total, within = F.lit(0), F.lit(True)
        for length in range(1, count + 1):
            total = total + F.bit_count(_segment(difference, *segments[(start + length - 1) % count]))
            within = within & (total <= length * max_bits // count)
        chain = F.when(F.col("wanted.start") == start, within).otherwise(chain)
    return (
        wanted.alias("wanted")
        .join(
            table.alias("stored"),
            (F.col("wanted.start") == F.col("stored.start"))
            & (F.col("wanted.key") == F.col("stored.key"))
            & (~F.col("same") | (F.col("x") < F.col("y")))
            & chain
            & (F.bit_count(difference) <= max_bits),
        )
        .select("x", "y")
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are at most ``max_bits`` bits apart.

    Takes ``doc_id`` and ``text``, ignores other columns and returns one row
    per row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` of the group (null if no member
    has one).  Null and blank texts have fingerprint 0 and are linked like
    any other.  Equal fingerprints are reduced to one before the search, so
    thousands of copies cost one candidate.
    """
    prints = written(fingerprint_documents(docs, shingle), "fingerprints")
    classes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    members = connected_components(link_fingerprints(classes.select("fingerprint"), max_bits), "x", "y")
    members = members.withColumnRenamed("node", "fingerprint").join(classes, "fingerprint")
    first = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = classes.join(
        members.join(first, "component").select("fingerprint", "component_id", F.lit(True).alias("linked")),
        "fingerprint",
        "left",
    ).select("fingerprint", F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("first_id")).alias("component_id"))
    labels = written(labels, "fingerprint-labels")
    return prints.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents left when of each near-duplicate group the smallest ``doc_id`` stays.

    Rows that repeat a ``doc_id`` count as one document; documents without a
    ``doc_id`` cannot be named as copies and stay.
    """
    groups = near_duplicates(docs.where(F.col("doc_id").isNotNull()), shingle, max_bits)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where(F.col("doc_id").isNull()))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at most three bits."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
