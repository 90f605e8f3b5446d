"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents are tokenized, cut where they exceed a sequence, and their lengths
dealt evenly over tasks.  Each task fills sequences by best fit, largest piece first, and
then improves them by local search: the emptiest sequence gives its pieces
away by moves, one-for-one and two-for-one exchanges, each of which makes the
fuller side fuller, until it is empty.  What lies in each task's emptiest
sequence is then packed again together, until one task holds it all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.storage import written
from flowlens.llm.tokens import vocabulary_path, word_tokenizer

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Pieces packed together in one task, by their lengths alone.
PIECES_PER_TASK = 16_384
OUTPUT_BYTES = 8 << 20


def tokenize_pieces(
    docs: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID, vocabulary: str | None = None
) -> DataFrame:
    """Cut every document's ids into pieces of at most ``sequence_tokens``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit).  ``end_id`` closes
    each document; a null or empty text is that id alone.  Other columns are
    ignored.
    """
    path = vocabulary or vocabulary_path()
    step = 4 * sequence_tokens
    end = np.array([end_id], dtype="<u4").tobytes()
    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((doc.as_py(), piece, at // 4, len(part) // 4, part))
                held += len(ids)
                if held > OUTPUT_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary"
    )


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each size: every size in turn goes where it leaves the least room."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    bins = np.empty(len(sizes), dtype=np.int64)
    count = 0
    for item, size in enumerate(sizes.tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, count
            count += 1
        bins[item] = chosen
        by_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins


def improve(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empty underfull bins by moves and exchanges that raise the squared fill.

    Ends when the total could not fit fewer bins, or when no bin gains from
    another exchange.
    """
    bins = bins.copy()
    fill = np.bincount(bins, weights=sizes).astype(np.int64)
    fewest = -(-int(sizes.sum()) // capacity)
    alive = int((fill > 0).sum())
    stuck = np.zeros(len(fill), dtype=bool)

    def exchange(source: int, given: list[int]) -> bool:
        """Give items of ``source`` for one smaller item, or none, of a fuller bin."""
        size = int(sizes[given].sum())
        room = capacity - fill
        if len(given) == 1:
            open_bins = np.flatnonzero((room >= size) & (fill >= fill[source]))
            open_bins = open_bins[open_bins != source]
            if len(open_bins):
                target = open_bins[np.argmin(room[open_bins])]
                bins[given] = target
                fill[target] += size
                fill[source] -= size
                return True
        gain = size - sizes
        other = np.flatnonzero((gain > 0) & (gain <= room[bins]) & (bins != source) & (fill[bins] + gain > fill[source]))
        if not len(other):
            return False
        # The squared fill grows by 2 * gain * (gain + difference in fill).
        worth = gain[other] * (gain[other] + fill[bins[other]] - fill[source])
        taken = other[np.argmax(worth)]
        target = bins[taken]
        bins[given], bins[taken] = target, source
        fill[target] += gain[taken]
        fill[source] -= gain[taken]
        return True

    while alive > fewest:
        candidates = np.flatnonzero((fill > 0) & (fill < capacity) & ~stuck)
        if not len(candidates):
            break
        source = int(candidates[np.argmin(fill[candidates])])
        moved, before = True, int(fill[source])
        while moved and fill[source]:
            items = np.flatnonzero(bins == source)
            items = items[np.argsort(-sizes[items], kind="stable")]
            _, first = np.unique(sizes[items], return_index=True)
            singles = items[np.sort(first)].tolist()
            moved = any(exchange(source, [i]) for i in singles)
            if not moved:
                moved = any(exchange(source, list(pair)) for pair in _pairs(items, sizes))
        if fill[source] != before:
            stuck[:] = False  # other bins may gain from what changed
        stuck[source] = True
        alive -= not fill[source]
    return bins


def _pairs(items: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Two items for each pair of sizes among ``items``."""
    seen = set()
    by_size: dict[int, list[int]] = {}
    for item in items.tolist():
        by_size.setdefault(int(sizes[item]), []).append(item)
    choice = [i for same in by_size.values() for i in same[:2]]
    for a, b in combinations(choice, 2):
        key = int(sizes[a]) + int(sizes[b])
        if key not in seen:
            seen.add(key)
            yield a, b


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``length`` 0 to ``capacity``.

    All columns are kept; ``doc_id`` and ``piece`` deal the pieces over tasks
    and settle ties, so a rerun places every piece alike.  Offsets within a
    sequence start at 0 and leave no gap.  Pieces without a ``doc_id`` are
    packed like all others.
    """
    # As one column, the pieces' own columns can have any names.
    rows = written(pieces.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("content")), "pieces")
    left = rows.select("row", *(F.col(f"content.{name}").cast("long").alias(name) for name in ("doc_id", "piece", "length")))
    tasks = max(1, -(-left.count() // pieces_per_task))
    turns = []
    while True:
        turn = _pack_in_tasks(left, capacity, tasks, len(turns))
        if tasks == 1:
            turns.append(turn)
            break
        turn = written(turn, "packed")
        turns.append(turn.where(~F.col("open")))
        left = turn.where("open").select(*left.columns)
        # At least halved, so that this ends.
        tasks = min(tasks // 2, max(1, -(-left.count() // pieces_per_task)))
    places = reduce(DataFrame.unionByName, turns).select("row", "sequence_id", "offset")
    return rows.join(places, "row").select("content.*", "sequence_id", "offset")


def _pack_in_tasks(pieces: DataFrame, capacity: int, tasks: int, turn: int) -> DataFrame:
    """Pack ``row, doc_id, piece, length`` within tasks; ``open`` marks what lies in a task's emptiest sequence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        order = pa.compute.sort_indices(
            table, [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("row", "ascending")]
        )
        sizes = table["length"].take(order).to_numpy()
        if sizes[0] > capacity:
            raise ValueError(f"a piece of {sizes[0]} tokens exceeds a sequence of {capacity}")
        bins = improve(sizes, best_fit(sizes, capacity), capacity)
        by_bin = np.argsort(bins, kind="stable")
        before = np.cumsum(sizes[by_bin]) - sizes[by_bin]
        starts = np.flatnonzero(np.diff(bins[by_bin], prepend=-1))
        offsets = before - np.repeat(before[starts], np.diff(starts, append=len(bins)))
        fill = np.bincount(bins, weights=sizes)
        fill[np.bincount(bins, minlength=len(fill)) == 0] = capacity
        emptiest = int(fill.argmin())
        is_open = (bins[by_bin] == emptiest) & (fill[emptiest] < capacity)
        first_id = (turn << 56) + (TaskContext.get().partitionId() << 28)
        packed = table.take(order.take(pa.array(by_bin)))
        packed = packed.append_column("sequence_id", pa.array(bins[by_bin] + first_id, pa.int64()))
        packed = packed.append_column("offset", pa.array(offsets, pa.int64()))
        yield from packed.append_column("open", pa.array(is_open)).to_batches(max_chunksize=4096)

    spread = F.when(F.col("doc_id").isNull(), F.col("row"))
    return pieces.repartition(tasks, "doc_id", "piece", spread).mapInArrow(
        run, "row long, doc_id long, piece long, length long, sequence_id long, offset long, open boolean"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in 4096-token sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = tokenize_pieces(docs).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces)
