"""Document fingerprints from weighted term votes, and their lookup by bit distance.

Every word of a text votes with its length on each of 128 bits, for 1 or for 0
as its hash says; the majority sets the bit.  Common short words weigh little,
so texts agree in bits as far as they share content.

Fingerprints within a given number of bits of each other are found through
block tables: with one block more than bits may differ, two such fingerprints
agree in some block, so a table keyed by each block in turn brings them together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BITS = 128
#: Two 32-bit counters in one long: a text has fewer than 2**31 characters to vote with.
TWO_LANES = 0x0000000100000001


def fingerprint_texts(rows: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Return ``keys``, ``high`` and ``low``, the two halves of the fingerprint.

    Rows with the same keys count as one text.  A text without words, or a
    null one, has fingerprint 0.  The votes are summed per text before they
    leave the task that read it.
    """
    words = rows.select(*keys, F.explode(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE)).alias("word"))
    votes = words.select(
        *keys,
        F.length("word").cast("long").alias("weight"),
        F.xxhash64("word").alias("high"),
        F.xxhash64("word", F.lit(1)).alias("low"),
    )
    sums = [
        F.sum(F.col("weight") * F.shiftrightunsigned(half, bit).bitwiseAND(F.lit(TWO_LANES))).alias(f"{half}_{bit}")
        for half in ("high", "low")
        for bit in range(32)
    ]
    summed = votes.groupBy(*keys).agg(F.sum("weight").alias("weight"), *sums)

    def majority(half: str) -> Column:
        bits = []
        for bit in range(32):
            both = F.col(f"{half}_{bit}")
            for count, place in ((both.bitwiseAND(F.lit(0xFFFFFFFF)), bit), (F.shiftrightunsigned(both, 32), bit + 32)):
                bits.append(F.when(count * 2 > F.col("weight"), F.shiftleft(F.lit(1).cast("long"), place)).otherwise(F.lit(0)))
        return reduce(Column.bitwiseOR, bits)

    return summed.select(*keys, majority("high").alias("high"), majority("low").alias("low"))


def digits(high: str = "high", low: str = "low") -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def distance(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    """Bits in which two fingerprints differ."""
    return F.bit_count(high.bitwiseXOR(other_high)) + F.bit_count(low.bitwiseXOR(other_low))


def likeness(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    """Share of equal bits, from 0 to 1."""
    return 1 - distance(high, low, other_high, other_low) / F.lit(float(BITS))


def within_radius(wanted: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """All fingerprints of ``prints`` at most ``radius`` (0 to 3) bits from one of ``wanted``.

    Both tables have ``high`` and ``low``.  Returns each found pair once, as
    ``high, low, found_high, found_low, bits``, a fingerprint itself included.
    Equal fingerprints are reduced to one on either side first.
    """
    if not 0 <= radius <= 3:
        raise ValueError("radius must be between 0 and 3")

    def block_tables(df: DataFrame) -> DataFrame:
        blocks = [
            F.struct(F.lit(2 * (half == "low") + part).alias("table"), F.shiftrightunsigned(half, 32 * part).bitwiseAND(F.lit(0xFFFFFFFF)).alias("block"))
            for half in ("high", "low")
            for part in (0, 1)
        ]
        return df.select("high", "low").distinct().select("high", "low", F.inline(F.array(*blocks)))

    a, b = block_tables(wanted).alias("a"), block_tables(prints).alias("b")
    bits = distance(F.col("a.high"), F.col("a.low"), F.col("b.high"), F.col("b.low"))

    def block_differs(table: int) -> Column:
        half, part = ("high", "low")[table // 2], table % 2
        return F.shiftrightunsigned(F.col(f"a.{half}").bitwiseXOR(F.col(f"b.{half}")), 32 * part).bitwiseAND(F.lit(0xFFFFFFFF)) != 0

    # A pair that agrees in several blocks comes from the first of them alone.
    first = F.lit(True)
    for table in range(1, 4):
        earlier = reduce(Column.__and__, [block_differs(t) for t in range(table)])
        first = F.when(F.col("a.table") == table, earlier).otherwise(first)
    return a.join(
        b, (F.col("a.table") == F.col("b.table")) & (F.col("a.block") == F.col("b.block")) & (bits <= radius) & first
    ).select(
        F.col("a.high").alias("high"),
        F.col("a.low").alias("low"),
        F.col("b.high").alias("found_high"),
        F.col("b.low").alias("found_low"),
        bits.alias("bits"),
    )
