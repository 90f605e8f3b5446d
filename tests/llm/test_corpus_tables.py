"""Importance resampling, repeated passages and the manifest against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from flowlens.llm.importance import key_at, resample
from flowlens.llm.manifest import fold, manifest
from flowlens.llm.repeats import without_repeats

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, weight string, hash string"


def sample_rows(n: int, seed: int) -> list[tuple]:
    """Texts of a small vocabulary with shared passages, copies, odd characters and repeated ids."""
    rng = random.Random(seed)
    words = ["Wort", "two", "ÄÖ", "x-1", "a", "Ünit", "7", "don't", "É", "end."] + [f"w{i}" for i in range(40)]
    passages = [[rng.choice(words) for _ in range(rng.choice([13, 14, 30]))] for _ in range(5)]
    rows = []
    for i in range(n):
        parts = [rng.choice(words) for _ in range(rng.choice([0, 5, 40]))]
        for _ in range(rng.choice([0, 1, 2])):
            at = rng.randrange(len(parts) + 1)
            parts[at:at] = rng.choice(passages)
        text = "".join(word + rng.choice([" "] * 60 + ["  ", "\n", "\t", "\x0b", "\u00a0"]) for word in parts)
        rows.append((i, text, rng.choice([None, "", "b", "ü"] + ["a"] * 4), rng.choice([None, "en"]), len(text), "clash", None))
    rows += [(n, rows[3][1], "a", None, 0, None, None), (n + 1, None, "a", "en", None, None, None), (n + 2, "", None, None, 0, None, None)]
    rows += [(5, rows[7][1], "a", None, 0, None, None), rows[9], rows[9], (None, rows[4][1], None, None, None, None, None)]
    rng.shuffle(rows)
    return rows


def test_repeats_against_windows(spark):
    rows = sample_rows(150, 1)
    rows.append((1000, " ".join(["same"] * 60) + " tail", None, None, None, None, None))
    rows.append((1001, " ".join(["same"] * 20), None, None, None, None, None))
    split = [re.findall(r"[^\x20\x09-\x0D]+", row[1] or "") for row in rows]
    first: dict[tuple, int] = {}
    for row, words in zip(rows, split):
        for i in range(len(words) - 12):
            if row[0] is not None:
                window = tuple(words[i : i + 13])
                first[window] = min(first.get(window, row[0]), row[0])
    want = []
    for row, words in zip(rows, split):
        gone = set()
        for i in range(len(words) - 12):
            if row[0] is not None and first[tuple(words[i : i + 13])] < row[0]:
                gone.update(range(i, i + 13))
        want.append((row[0], len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    docs = spark.createDataFrame(rows, SCHEMA)
    got = without_repeats(docs.repartition(5)).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_removed, r.kept) for r in got], key=str) == sorted(want, key=str)
    assert sum(r[2] for r in want) > 1000
    assert all(r.n_removed == sum(p.end - p.first for p in r.repeats) and all(p.end - p.first >= 13 for p in r.repeats) for r in got)
    assert without_repeats(docs.limit(0)).count() == 0


def features(text: str | None) -> tuple[int, list[int]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [crc32(run.encode()) % 10_000 for run in runs]


def test_resampling_against_plain_scores(spark):
    rows = [r for r in sample_rows(300, 2) if r[0] is not None]
    target = [("Wort two a a 7 x-1 " * 5,), (None,), ("w1 w2 w3",)]
    s, t = [0] * 10_000, [0] * 10_000
    for counts, texts in ((s, [r[1] for r in rows]), (t, [r[0] for r in target])):
        for text in texts:
            for bucket in features(text)[1]:
                counts[bucket] += 1
    gain = [
        math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)))) for a, b in zip(s, t)
    ]
    want, enough = [], []
    for row in rows:
        n_words, found = features(row[1])
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{row[0]}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append((row[0], len(found), weight, score))
        if n_words >= 20:
            enough.append((-score, row[0], len(found), weight))
    drawn = sorted(enough)[: len(enough) * 25 // 100]
    docs, likes = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(target, "text string")
    got = resample(docs.repartition(4), likes).collect()
    assert sorted(tuple(r)[:4] for r in got) == sorted(want)
    ranked = sorted((r.rank, -r.score, r.doc_id, r.n_features, r.weight) for r in got if r.rank is not None)
    assert ranked == [(i + 1, *key) for i, key in enumerate(drawn)]
    assert resample(docs.limit(0), likes).count() == 0
    assert resample(docs, likes.limit(0)).count() == len(rows)


def test_key_at_with_ties(spark):
    values = [(i % 7, None if i % 5 == 0 else i % 11) for i in range(500)]
    rows = spark.createDataFrame(values, "a int, b int").select(F.struct("a", "b").alias("key"))
    order = sorted(values, key=lambda v: (v[0], v[1] is not None, v[1] or 0))
    for count in (1, 250, 499, 500):
        found = rows.select(key_at(rows, "key", count).alias("found")).first().found
        assert tuple(found) == order[count - 1]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str], siblings: list[list[str]], members: list[list[int]]) -> str:
    """Root of a tree; adds to ``siblings`` of every member of a node those it has on each level."""
    while len(nodes) > 1:
        parents, below = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for i in range(len(run)):
                for member in members[start + i]:
                    siblings[member] += run[:i] + run[i + 1 :]
            parents.append(digest(*run))
            below.append([m for group in members[start : start + 16] for m in group])
        nodes, members = parents, below
    return nodes[0]


@pytest.mark.parametrize("n", [1, 17, 600])
def test_manifest_against_recursion(spark, n):
    rows = [r for r in sample_rows(n, 3) if r[0] is not None] if n > 17 else [(i, "Text", "a", None, 4, "", "") for i in range(n)]

    def leaf(row: tuple) -> str:
        values = [row[0], row[2], row[3], row[4], row[1]]
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    rows.sort(key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0], leaf(r)))
    siblings: list[list[str]] = [[] for _ in rows]
    subroots, members = [], []
    for source in dict.fromkeys(r[2] for r in rows):
        places = [i for i, r in enumerate(rows) if r[2] == source]
        subroots.append(climb([leaf(rows[i]) for i in places], siblings, [[i] for i in places]))
        members.append(places)
    root = climb(subroots, siblings, members)
    subroot = {i: s for s, places in zip(subroots, members) for i in places}
    want = sorted((r[0], leaf(r), subroot[i], root, "".join(siblings[i])) for i, r in enumerate(rows))

    proved = manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), received={"text": F.lower("text")})
    got = proved.withColumn("folded", fold(F.col("received_leaf"), F.col("path"))).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, "".join(p.left + p.right for p in r.path)) for r in got) == want
    assert all((r.folded == root) == (r.leaf == r.received_leaf) for r in got)
    assert any(r.folded != root for r in got)


def test_manifest_of_no_rows(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).count() == 0
