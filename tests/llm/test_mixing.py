from __future__ import annotations

import random
import re

import pytest

from flowlens.llm.mixing import mix_sources, repeat_to_mix

SCHEMA = "doc_id long, text string, source string, size string, n_chars long"


def plain_targets(sizes: dict, weights=(3, 1, 2), share=1.5, most=2) -> dict:
    """Share out by weight, fix what is above its limit, share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed: dict = {}
    while True:
        left = share * sum(sizes.values()) - sum(fixed.values())
        free = [s for s in order if s not in fixed]
        given = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s: float(most * sizes[s]) for s in free if given[s] > most * sizes[s]}
        if not above:
            return fixed | given
        fixed |= above


def make_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    sources = ["a", "b", "Z", "é", "\U0001f600", "�", None, "empty"]
    rows = []
    for i in range(600):
        source = "a" if i % 3 == 0 else rng.choice(sources[:-1])
        text = " ".join("wört" for _ in range(rng.randint(0, 60)))
        rows.append((i, rng.choice([text, text + "\n", " " + text]), source, "clash", len(text)))
    return rows + [(1000, None, "empty", None, None), (1001, "", "empty", None, 0)]


def test_targets_and_taken_words(spark):
    rows = make_rows(1)
    got = {r.doc_id: r for r in mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    by_source: dict = {}
    for r in rows:
        by_source[r[2]] = by_source.get(r[2], 0) + size[r[0]]
    want = plain_targets(by_source)
    for r in rows:
        row = got[r[0]]
        assert (row["size"], row.source_size) == (size[r[0]], by_source[r[2]])
        assert row.target == pytest.approx(want[r[2]])
        assert 0 <= row.taken <= 2 * size[r[0]]
    for source, target in want.items():
        assert sum(got[r[0]].taken for r in rows if r[2] == source) == round(target)


def test_the_mix_holds_the_taken_words(spark):
    rows = make_rows(2)
    docs = spark.createDataFrame(rows, SCHEMA)
    taken = {r.doc_id: r.taken for r in mix_sources(docs).collect()}
    mixed = repeat_to_mix(docs)
    assert mixed.columns == docs.columns
    held: dict = {}
    texts = {r[0]: r[1] for r in rows}
    for r in mixed.collect():
        assert texts[r.doc_id].startswith(r.text) and r.n_chars == len(r.text)
        held[r.doc_id] = held.get(r.doc_id, 0) + len(r.text.split())
    assert held == {d: t for d, t in taken.items() if t}


def test_empty_and_wordless_tables(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = mix_sources(spark.createDataFrame([(1, None, None, None, None), (2, " ", "a", None, None)], SCHEMA)).collect()
    assert [(r.taken, r.target) for r in rows] == [(0, 0.0), (0, 0.0)]
    assert repeat_to_mix(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents_without_an_id_stay_apart(spark):
    rows = [(None, f"text {i // 2} of some words", "ab"[i % 2], None, 0) for i in range(40)] + [(None, "twice", "a", None, 0)] * 2
    rows += [(7, "one document", "a", None, 0)] * 3
    mixed = repeat_to_mix(spark.createDataFrame(rows, SCHEMA)).collect()
    taken = sum(len(r.text.split()) for r in mixed)
    words = sum(len(r[1].split()) for r in rows[:42]) + 2
    assert taken == round(1.5 * words)
    assert len({(r.text, r.source) for r in mixed if r.doc_id is None}) > 20
