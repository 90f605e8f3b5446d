"""Remove passages that repeat an earlier document.

A passage repeats when at least ``LENGTH`` of its words stand in the same
order in a document with a smaller ``doc_id``.  Every run of ``LENGTH`` words
has one anchor, the short word sequence in it with the smallest hash, and
documents are joined on the anchors they share.  From an anchor the match is
extended to both sides as far as the runs that it stands for.  Where these are
the same in all documents the whole stretch is one match; where documents go on
differently, run after run is looked up.  Matches that touch join to maximal
repeats.

Anchors and runs are grouped by their 64-bit hashes and compared with the first
document that has them, so a passage shared by many documents never meets each
of them in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.storage import written
from flowlens.llm.words import word_blocks

LENGTH = 13
#: Words of an anchor; shorter ones are fewer but more of them are shared by chance.
ANCHOR_WORDS = 5
ROW = ["doc_id", "version"]

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xD6E8FEB86659FD93)


def _word_hashes(text: str) -> np.ndarray:
    parts = [np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) for words in word_blocks(text.encode())]
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def _run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words."""
    runs = max(0, len(words) - length + 1)
    total = np.zeros(runs, np.uint64)
    for i in range(length):
        total = total * _FACTOR + words[i : i + runs]
    total = (total ^ (total >> np.uint64(32))) * _MIXER
    return total ^ (total >> np.uint64(29))


def stretches(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text: their hashes and the first and last run of ``length`` words that each one stands for."""
    if len(words) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    size = min(ANCHOR_WORDS, length)
    grams = _run_hashes(words, size)
    runs = len(words) - length + 1
    places = np.arange(runs) + np.lib.stride_tricks.sliding_window_view(grams, length - size + 1).argmin(axis=1)
    starts = np.flatnonzero(np.diff(places, prepend=-1))
    return grams[places[starts]], starts, np.append(starts[1:], runs) - 1


def _joined(parts: list[np.ndarray]) -> pa.Array:
    """Parts as one Arrow column; hashes become signed numbers of the same bits."""
    values = np.concatenate(parts) if parts else np.empty(0, np.int64)
    return pa.array(values.view(np.int64))


def _repeated(batch: pa.RecordBatch, names: list[str], sizes: list[int]) -> list[pa.Array]:
    """Columns of a batch with each row as many times as ``sizes`` says."""
    rows = pa.array(np.repeat(np.arange(len(sizes)), sizes))
    return [batch.column(name).take(rows) for name in names]


def _shared_anchors(texts: DataFrame, length: int) -> DataFrame:
    """``anchor, first_doc, varied`` of anchors found more than once; ``varied``: they stand for different runs."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, reach = [], []
            for text in batch.column("text"):
                words = _word_hashes(text.as_py())
                found, starts, _ = stretches(words, length)
                anchors.append(found)
                reach.append(np.add.reduceat(_run_hashes(words, length), starts) if len(starts) else found)
            columns = _repeated(batch, ["doc_id"], list(map(len, anchors)))
            yield pa.RecordBatch.from_arrays([*columns, _joined(anchors), _joined(reach)], names=["doc_id", "anchor", "reach"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    anchors = texts.select("doc_id", "text").mapInArrow(find, f"doc_id {id_type}, anchor long, reach long")
    shared = anchors.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("found"), F.min("doc_id").alias("first_doc"), (F.min("reach") < F.max("reach")).alias("varied")
    )
    return written(shared.where("found > 1").drop("found"), "shared-anchors")


def _seeds(texts: DataFrame, shared: DataFrame, length: int) -> DataFrame:
    """Per row, by number, its anchors that match an earlier document (``matched``) or may do so in part (``varied``)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = [stretches(_word_hashes(text.as_py()), length)[0] for text in batch.column("text")]
            sizes = list(map(len, anchors))
            numbers = _joined([np.arange(size) for size in sizes])
            yield pa.RecordBatch.from_arrays(
                [*_repeated(batch, ROW, sizes), numbers, _joined(anchors)], names=[*ROW, "number", "anchor"]
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    anchors = texts.mapInArrow(find, f"doc_id {id_type}, version int, number long, anchor long")
    seeds = anchors.join(shared, "anchor").where("varied or doc_id > first_doc").groupBy(*ROW).agg(
        F.collect_list(F.when(~F.col("varied"), F.col("number"))).alias("matched"),
        F.collect_list(F.when(F.col("varied"), F.col("number"))).alias("varied"),
    )
    return written(seeds, "seeds")


def _extended(texts: DataFrame, seeds: DataFrame, length: int) -> DataFrame:
    """Words ``first`` to before ``end`` of each row's matches, and of the runs to look up, which have a ``run`` hash."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, firsts, ends, runs, known = [], [], [], [], []
            for text, matched, varied in zip(*map(batch.column, ("text", "matched", "varied"))):
                words = _word_hashes(text.as_py())
                _, start, last = stretches(words, length)
                whole, parts = (found.values.to_numpy().astype(np.int64) for found in (matched, varied))
                inside = np.zeros(len(words) + 1, np.int64)
                np.add.at(inside, start[parts], 1)
                np.add.at(inside, last[parts] + 1, -1)
                single = np.flatnonzero(np.cumsum(inside))
                sizes.append(len(whole) + len(single))
                firsts += [start[whole], single]
                ends += [last[whole] + length, single + length]
                runs += [np.zeros(len(whole), np.uint64), _run_hashes(words, length)[single]]
                known += [np.ones(len(whole), np.int64), np.zeros(len(single), np.int64)]
            hashes = pc.if_else(pc.equal(_joined(known), 1), None, _joined(runs))
            yield pa.RecordBatch.from_arrays(
                [*_repeated(batch, ROW, sizes), _joined(firsts), _joined(ends), hashes], names=[*ROW, "first", "end", "run"]
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    matches = texts.join(seeds, ROW).mapInArrow(extend, f"doc_id {id_type}, version int, first long, end long, run long")
    return written(matches, "matches")


def repeated_stretches(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, version, repeats``: what each row shares with earlier documents, as ``first`` and ``end`` words.

    ``texts`` holds ``doc_id``, ``version``, which tells apart rows that repeat
    a ``doc_id``, and ``text``, all without nulls.  Rows without repeats are
    left out; stretches may overlap.
    """
    found = _extended(texts, _seeds(texts, _shared_anchors(texts, length), length), length)
    runs = found.where(F.col("run").isNotNull())
    # As a table of its own, so that a run found very often can be spread over tasks when joined.
    firsts = runs.groupBy("run").agg(F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("found"))
    firsts = written(firsts.where("found > 1").drop("found"), "first-runs")
    place = [*ROW, "first", "end"]
    repeats = found.where(F.col("run").isNull()).select(*place).union(
        runs.join(firsts, "run").where("doc_id > first_doc").select(*place)
    )
    return written(repeats.groupBy(*ROW).agg(F.collect_list(F.struct("first", "end")).alias("repeats")), "repeats")


def cut(text: str, repeats: list[dict]) -> tuple[int, list[dict], str]:
    """Number of words, the repeats joined where they touch, and the other words with single spaces."""
    change = np.zeros(max((r["end"] for r in repeats), default=0) + 1, np.int64)
    for repeat in repeats:
        change[repeat["first"]] += 1
        change[repeat["end"]] -= 1
    repeated = np.cumsum(change) > 0
    edges = np.flatnonzero(np.diff(repeated, prepend=False)).tolist()
    joined = [{"first": first, "end": end} for first, end in zip(edges[::2], edges[1::2])]
    count, kept = 0, []
    for words in word_blocks(text.encode()):
        gone = repeated[count : count + len(words)].tolist()
        kept += [word for word, drop in zip(words, gone) if not drop] + words[len(gone) :]
        count += len(words)
    return count, joined, b" ".join(kept).decode()


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut passages of ``length`` or more words that a document with a smaller ``doc_id`` holds too.

    Takes ``doc_id, text``, ignores other columns and returns for every row
    ``doc_id, n_words, n_removed, repeats, kept``: the maximal repeats as the
    places of their first word and of the word after them, and the words left,
    joined by spaces.  Repeats are found on the texts as given, not on what
    is left of them.  A null text has no words.  Rows that repeat a ``doc_id``
    are compared with smaller ids only, each by its own text; a row without one
    has no place in the order, so it neither loses words nor takes any.
    """
    keyed = docs.select("doc_id", F.hash("text").alias("version"), "text")
    repeats = repeated_stretches(keyed.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()), length)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [cut(text.as_py() or "", found.as_py() or []) for text, found in zip(batch.column("text"), batch.column("repeats"))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([count for count, _, _ in results], pa.int64()),
                    pa.array([sum(r["end"] - r["first"] for r in joined) for _, joined, _ in results], pa.int64()),
                    pa.array([joined for _, joined, _ in results], pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
                    pa.array([kept for _, _, kept in results], pa.string()),
                ],
                names=["doc_id", "n_words", "n_removed", "repeats", "kept"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(repeats, ROW, "left").select("doc_id", "text", "repeats").mapInArrow(
        apply,
        f"doc_id {id_type}, n_words long, n_removed long, repeats array<struct<first:long,end:long>>, kept string",
    )


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 or more words from earlier ones."""
    left = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
