from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from flowlens.llm.packing import best_fit, improve, pack, tokenize_pieces
from flowlens.llm.storage import written
from flowlens.llm.tokens import vocabulary_path, word_tokenizer

TEXTS = [None, "", "Hello, world. It's a test...", "Où est l’été ? ½ ª.", "a,b.c d.,e", "tab\tnew\nline\x1cunit \x85next", "x" * 3000]
TEXTS += ["<|endoftext|> in text", "é composed", "ΟΔΥΣΣΕΥΣ", "word " * 5000, "Été,", "a b", "don't.", "9.9, 10."]


def test_remembered_words_give_the_tokenizers_ids():
    reference = Tokenizer.from_file(vocabulary_path())
    tokenizer = word_tokenizer(vocabulary_path())
    for text in filter(None, TEXTS * 2):
        want = np.array(reference.encode(text, add_special_tokens=False).ids, dtype="<u4")
        assert tokenizer.encode(text) == want.tobytes()


def test_pieces_are_packed_without_gaps_and_round_trip(spark):
    rows = [(i, t, "clash", 5) for i, t in enumerate(TEXTS)] + [(2, TEXTS[2], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, length int")
    pieces = tokenize_pieces(docs, sequence_tokens=256)
    packed = pack(pieces, 256).collect()
    assert len(packed) == pieces.count()
    reference = Tokenizer.from_file(vocabulary_path())
    for doc, text in enumerate(TEXTS):
        if doc != 2:
            own = sorted((r for r in packed if r.doc_id == doc), key=lambda r: r.piece)
            want = reference.encode(text or "", add_special_tokens=False).ids + [1]
            assert np.frombuffer(b"".join(r.ids for r in own), dtype="<u4").tolist() == want
            assert [r.start for r in own] == [256 * i for i in range(len(own))]
            assert all(r.length == 256 for r in own[:-1])
    for sequence in {r.sequence_id for r in packed}:
        inside = sorted((r for r in packed if r.sequence_id == sequence), key=lambda r: (r.offset, r.length))
        assert [r.offset for r in inside] == np.cumsum([0] + [r.length for r in inside])[:-1].tolist()
        assert sum(r.length for r in inside) <= 256


def test_exchanges_empty_bins_that_best_fit_leaves():
    # 6+3, 5+4, 5+4 and 3 become 6+4, 5+5 and 4+3+3.
    sizes = np.array([6, 5, 5, 4, 4, 3, 3])
    improved = improve(sizes, np.array([0, 1, 2, 1, 2, 0, 3]), 10)
    assert len(set(improved.tolist())) == 3
    rng = np.random.default_rng(1)
    for _ in range(30):
        sizes = -np.sort(-rng.integers(1, 70, 300))
        first = best_fit(sizes, 100)
        last = improve(sizes, first, 100)
        fill = np.bincount(last, weights=sizes)
        assert fill.max() <= 100
        assert len(np.unique(last)) <= len(np.unique(first))
        assert (fill**2).sum() >= (np.bincount(first, weights=sizes) ** 2).sum()


def test_too_long_pieces_are_an_error_and_no_pieces_are_none(spark):
    schema = "doc_id long, piece int, length long"
    assert pack(spark.createDataFrame([], schema)).count() == 0
    with pytest.raises(Exception, match="exceeds a sequence"):
        pack(spark.createDataFrame([(1, 0, 5000)], schema)).collect()


def test_a_rerun_places_pieces_alike(spark):
    rng = random.Random(2)
    rows = [(i, 0, rng.randint(1, 4096)) for i in range(500)]
    schema = "doc_id long, piece int, length long"
    runs = []
    for _ in range(2):
        rng.shuffle(rows)
        runs.append(sorted(pack(spark.createDataFrame(rows, schema), pieces_per_task=200).collect()))
    assert runs[0] == runs[1]


def test_what_tasks_leave_over_is_packed_together(spark):
    rng = random.Random(5)
    rows = [(i if i % 3 else None, i, rng.randint(1, 20)) for i in range(5000)]
    packed = pack(spark.createDataFrame(rows, "doc_id long, piece int, length long"), 1000, pieces_per_task=300).collect()
    assert sorted((r.doc_id or -1, r.piece, r.length) for r in packed) == sorted((d or -1, p, n) for d, p, n in rows)
    fill = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) <= 1000
    assert len(fill) == -(-sum(r[2] for r in rows) // 1000)


def test_written_tables_are_well_compressed(spark):
    ids = np.random.default_rng(1).integers(0, 49_000, 200_000).astype("<u4").tobytes()
    (path,) = written(spark.createDataFrame([(bytearray(ids),)], "ids binary").coalesce(1), "ids").inputFiles()
    assert os.path.getsize(path.removeprefix("file://")) < 0.8 * len(ids)
