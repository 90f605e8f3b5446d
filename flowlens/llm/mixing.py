"""Mix document sources to target shares of words.

Each source has a weight.  The mix is a share of all words; a source's target
is its weighted part of it, but at most a given number of its own words, and
what that cuts off goes to the other sources by weight.  Within a source the
documents come in a hash-random order; running totals over that order find the
document at which the source's budget is used up, after as many whole epochs
as the budget holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MOST_EPOCHS = 2
#: Documents ordered together when running totals are built.
ROWS_PER_RANGE = 1_000


def source_targets(
    sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE, most_epochs: int = MOST_EPOCHS
) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size``, one row per source.

    Sources take the weights in turn, by code point, null last.  Filling every
    source in proportion to its weight, those with the least room per unit of
    weight reach their limit first; ``level`` is the amount per unit of weight
    at which the mix is full.  One task orders the sources, which are few
    beside the documents.
    """
    everywhere = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(everywhere) - 1) % len(weights) + 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn)).withColumn(
        "limit", F.col("source_size") * F.lit(float(most_epochs))
    )
    by_room = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ) / F.sum("weight").over(rest)
    # The first source that does not fill up fixes the level for all after it.
    found = F.min(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct("turn", "level"))).over(everything)
    return (
        weighed.withColumn("turn", F.row_number().over(by_room))
        .withColumn("level", level)
        .withColumn("found", found)
        .withColumn(
            "target",
            F.when(F.col("turn") < F.coalesce(F.col("found.turn"), F.lit(2**31 - 1)), F.col("limit")).otherwise(
                F.col("found.level") * F.col("weight")
            ),
        )
        .drop("weight", "limit", "turn", "level", "found")
    )


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE, most_epochs: int = MOST_EPOCHS
) -> DataFrame:
    """How many words the mix takes from each document.

    Takes ``doc_id, text, source``, ignores other columns and returns
    ``doc_id, size, source, source_size, target, taken``.  ``taken`` counts
    repeats: whole epochs first, then documents in hash order until the
    target, rounded to whole words, is met exactly; the last one is cut.  A
    null text has size 0 and is never taken.  The order depends on ``doc_id``
    and size alone, so a rerun takes the same words.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    order = F.xxhash64("doc_id", "size")
    sized = written(
        docs.select(F.col("doc_id"), F.col("source"), size.alias("size")).withColumn("order", order), "sizes"
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    targets = written(source_targets(sources, weights, share, most_epochs), "targets")

    # The hash order is cut into ranges of about ROWS_PER_RANGE documents of a
    # source; totals of earlier ranges and those within a range add up.
    ranges = F.ceil(F.col("rows") / ROWS_PER_RANGE)
    place = (F.shiftrightunsigned("order", 11) / F.lit(float(2**53)) * ranges).cast("long")
    same_source = F.col("sized.source").eqNullSafe(F.col("targets.source"))
    # One row per source: as bounded as the task that made it.
    ranged = sized.alias("sized").join(F.broadcast(targets).alias("targets"), same_source).select(
        "sized.*", "source_size", "target", place.alias("range")
    )
    totals = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        F.col("source").alias("range_source"),
        F.col("range").alias("range_no"),
        F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("before"),
    )
    within = (
        Window.partitionBy("source", "range").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = ranged.withColumn("upto", F.sum("size").over(within)).join(
        totals, F.col("source").eqNullSafe(F.col("range_source")) & (F.col("range") == F.col("range_no"))
    )
    budget = F.round("target").cast("long")
    epochs = F.coalesce(F.expr("try_divide(round(target), source_size)"), F.lit(0.0)).cast("long")
    left = budget - epochs * F.col("source_size") - (F.col("before") + F.col("upto") - F.col("size"))
    part: Column = F.greatest(F.lit(0), F.least(F.col("size"), left))
    return running.select(
        "doc_id", "size", "source", "source_size", "target", (epochs * F.col("size") + part).alias("taken")
    )


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document once, as ``document`` and a ``key`` of its own.

    Rows that repeat a ``doc_id`` are one document.  Every row without one is a
    document, told from the others by a hash of its text and a repeat number;
    rows that share both text and source can take each other's number.
    """
    whole = F.struct("*").alias("document")
    text_hash = F.sha2("document.text", 256)
    repeat = F.row_number().over(Window.partitionBy(text_hash).orderBy("document.source"))
    named = docs.where(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"]).select(whole)
    nameless = docs.where(F.col("doc_id").isNull()).select(whole)

    def key(text_hash: Column, repeat: Column) -> Column:
        # Nulls leave a hash as it is, so a key with a doc_id hashes like the doc_id.
        return F.struct("document.doc_id", text_hash.alias("text_hash"), repeat.alias("repeat")).alias("key")

    return named.select("document", key(F.lit(None).cast("string"), F.lit(None).cast("int"))).union(
        nameless.select("document", key(text_hash, repeat))
    )


def repeat_to_mix(docs: DataFrame) -> DataFrame:
    """The documents as the mix holds them: one row per epoch, the last one cut after its last taken word.

    Rows keep their columns; ``n_chars``, if there, follows the text.
    Documents that the mix leaves out are dropped.  ``doc_id`` names a
    document; rows that repeat one count as one document, rows without one as
    a document each.
    """
    once = _keyed(docs)
    taken = mix_sources(once.select(F.col("key").alias("doc_id"), "document.text", "document.source")).where("taken > 0")
    epochs = F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")))
    # As one column, the document's own columns can have any names.
    rows = once.join(taken, F.col("key") == F.col("doc_id"))
    rows = rows.select("document", "size", "taken", epochs.alias("epoch"))
    words = F.col("taken") - (F.col("epoch") - 1) * F.col("size")
    cut_after_words = F.split("document.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    head = F.array_join(F.slice(cut_after_words, F.lit(1), words.cast("int")), "")
    text = F.when(words >= F.col("size"), F.col("document.text")).otherwise(head)
    mixed = rows.select(F.col("document").withField("text", text).alias("document")).select("document.*")
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document for a mix of 150% of all words, weights 3, 1 and 2."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
