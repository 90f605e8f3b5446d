from __future__ import annotations

import random
import re
from collections import Counter

import xxhash

from flowlens.llm.components import connected_components
from flowlens.llm.near_dedup import keep_one_per_group, link_fingerprints, near_duplicates

SCHEMA = "doc_id long, text string, fingerprint int, component_id string"


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    votes = Counter()
    for shingle in shingles:
        value = xxhash.xxh64_intdigest(shingle.encode(), 42)
        votes.update(bit for bit in range(64) if value >> bit & 1)
    return sum(1 << bit for bit, count in votes.items() if 2 * count > len(shingles))


def brute_groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    group = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                    group[a], changed = group[b], True
    return group


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(40)] + ["É", "Straße", " x"]
    base = [" ".join(rng.choices(words, k=400)) for _ in range(12)]
    texts = base + [t.replace("w1 ", "w2 ", 1) for t in base] + [t.upper() for t in base[:3]]
    texts += [None, "", " \t\n", "one", "one two", "ONE  two", "a b", base[0], "lone\x1cword here now"]
    rows = [(i * 7 % 101, t, 1, "x") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    assert {d: int(r.fingerprint, 16) for d, r in got.items()} == prints
    assert {d: r.component_id for d, r in got.items()} == brute_groups(prints, 3)
    assert all(len(r.fingerprint) == 16 for r in got.values())


def test_links_find_every_close_pair(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(30)} | {0, 2**64 - 1}
    for value in list(prints):
        for bits in range(1, 6):
            prints.add(value ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = lambda v: v - 2**64 if v >> 63 else v
    table = spark.createDataFrame([(signed(v),) for v in prints], "fingerprint long")
    for max_bits in (1, 2, 3, 6):
        found = {frozenset((r.x % 2**64, r.y % 2**64)) for r in link_fingerprints(table, max_bits).collect()}
        want = {frozenset((a, b)) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= max_bits}
        assert found == want


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95), (7, 7), (None, 3), (100, 90)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in got} == {**{i: 1 for i in range(1, 41)}, 90: 90, 95: 90, 100: 90}


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "same text here", 1, "x"), (1, "same text here", 1, "x"), (2, "other words", None, None)]
    rows += [(1, "same text here", 1, "x"), (None, "same text here", 1, "x"), (None, None, None, None)]
    kept = keep_one_per_group(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "fingerprint", "component_id"]
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 2, None, None]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).count() == 0
    assert keep_one_per_group(empty).count() == 0
