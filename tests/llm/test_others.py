from __future__ import annotations

import json
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.llm.chat_format import format_chats
from flowlens.llm.fingerprints import digits, fingerprint_texts, within_radius
from flowlens.llm.language_id import document_languages, fit_languages, identify_languages, keep_identified
from flowlens.llm.sharding import shard_documents, write_shards
from flowlens.llm.token_counts import count_tokens
from flowlens.llm.vector_search import nearest_vectors


def test_vector_search_against_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 48))
    vectors = centres[rng.integers(0, 20, 1500)] + rng.normal(size=(1500, 48)) * 0.7
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 48, [float("nan")] + [1.0] * 47, [float("inf")] + [1.0] * 47, [None] + [1.0] * 47, [], [1.0, 2.0]]
    rows += [(2000 + 20 * i, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string")
    got = defaultdict(list)
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.rank, r.vec_id, r.score))
    hits = total = 0
    for query in range(0, 1500, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:20]
        assert [r[0] for r in got[query]] == list(range(1, 21))
        assert all(score == pytest.approx(scores[i]) for _, i, score in got[query])
        hits += len(set(order) & {i for _, i, _ in got[query]})
        total += 20
    assert hits / total >= 0.98
    assert set(got) == set(range(0, 1500, 20))
    assert nearest_vectors(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_token_counts_across_blocks(spark, tmp_path):
    rng = random.Random(1)
    want = {}
    for name, width in (("a.bin", 2), ("b.bin", 2), ("c.bin", 2)):
        documents = [rng.choice([0, 0, 1, 5, 40]) for _ in range(200)]
        ids = [i for n in documents for i in [*rng.choices(range(9), k=n), 9]]
        if name == "b.bin":
            ids, documents = ids + [1, 2, 3] * 10, documents + [30]
        (tmp_path / name).write_bytes(np.array(ids, dtype=f"<u{width}").tobytes())
        want[name] = documents
    (tmp_path / "d.bin").write_bytes(b"")
    for block in (7, 64, 1 << 20):
        got = defaultdict(dict)
        for r in count_tokens(spark, str(tmp_path), end_id=9, block_tokens=block).collect():
            got[r.file.rsplit("/", 1)[1]][r.document] = r.tokens
        assert {name: [found[i] for i in range(len(found))] for name, found in got.items()} == want


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held_out = [r for r in document_languages(spark, folder).collect() if r.held_out]
    assert len(held_out) > 200
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in held_out]) > 0.95


def test_texts_without_letters_or_labels(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "123 !?", None), (4, "word", None), (None, "Wort", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert fit_languages(docs.where("lang is not null")) is None
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, None).collect()}
    assert got == {1: ("und", 1.0), 2: ("und", 1.0), 3: ("und", 1.0), 4: ("und", 0.0), None: ("und", 0.0)}


def test_texts_stay_when_no_language_can_be_learned(spark):
    rows = [(1, None, None), (2, "", None), (3, "123 !?", None), (4, "word", None), (None, "Wort", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.text for r in keep_identified(docs).collect()} == {"word", "Wort"}


def test_each_text_is_judged_by_itself_whatever_its_id(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("lang is not null and length(text) > 200")
    odd = docs.limit(3).withColumn("doc_id", F.lit(None).cast("long"))
    odd = odd.unionByName(odd.withColumn("text", F.lit(None).cast("string"))).unionByName(odd.withColumn("text", F.lit("12 34")))
    kept = keep_identified(docs.unionByName(odd))
    assert kept.schema == docs.schema
    assert kept.where("doc_id is null").count() == 3
    assert kept.where("text is null or text = '12 34'").count() == 0


def test_equal_texts_below_a_shards_size_stay_together(spark):
    rng = random.Random(8)
    rows = [(i, f"{i} " * rng.randint(1, 150)) for i in range(8000)]
    rows += [(10_000 + 1000 * k + i, f"{k} the same text again " * 10) for k in range(5) for i in range(400)]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sizes, homes = Counter(), defaultdict(set)
    for r in got:
        sizes[r["shard"]] += r["size"]
        homes[r["text_crc32"]].add(r["shard"])
    assert all(len(shards) == 1 for shards in homes.values())
    assert len(sizes) == 24 and max(sizes.values()) < 1.1 * min(sizes.values())


def test_shards_are_even_whole_and_gapless(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, "é" * rng.randint(0, 900) + str(i), "x") for i in range(6000)]
    rows += [(10_000 + i, "copied many times " * 20, "x") for i in range(3000)] + [(20_000 + i, f"few copies {i % 50}", "x") for i in range(500)]
    rows += [(30_000, None, None), (30_001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string")
    got = shard_documents(docs).collect()
    assert len(got) == len(rows)
    shards, places = Counter(), defaultdict(list)
    texts = {r[0]: r[1] for r in rows}
    homes = defaultdict(set)
    for r in got:
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 8
        shards[r.shard] += r["size"]
        places[r.shard].append(r.slot)
        homes[texts[r.doc_id]].add(r.shard)
    assert set(shards) == set(range(24))
    assert max(shards.values()) < 1.15 * min(shards.values())
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    assert max(len(s) for t, s in homes.items() if (t or "").startswith("few")) == 1
    assert shard_documents(docs.limit(0)).count() == 0
    write_shards(docs, str(tmp_path / "few"), shards=4)
    assert {r["shard"] for r in spark.read.parquet(str(tmp_path / "few")).select("shard").distinct().collect()} <= set(range(4))
    write_shards(docs, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)


def test_fingerprints_and_their_neighbours(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 12))) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(20)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, t.replace(t.split()[5], "other", 1)) for i, t in enumerate(texts)]
    rows += [(200, None), (201, " \n"), (202, texts[0])]
    prints = fingerprint_texts(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"])
    table = {r.doc_id: int(r.d, 16) for r in prints.select("doc_id", digits().alias("d")).collect()}
    assert len(table) == len(rows) and table[200] == table[201] == 0 and table[202] == table[0]
    near, far = [], []
    for i in range(20):
        near.append((table[i] ^ table[100 + i]).bit_count())
        far.append((table[i] ^ table[(i + 1) % 20]).bit_count())
    assert max(near) < 20 < min(far)
    values = set(table.values())
    for radius in (0, 3):
        found = within_radius(prints, prints, radius).collect()
        pairs = [((r.high % 2**64) << 64 | r.low % 2**64, (r.found_high % 2**64) << 64 | r.found_low % 2**64) for r in found]
        assert len(pairs) == len(set(pairs))
        assert set(pairs) == {(a, b) for a in values for b in values if (a ^ b).bit_count() <= radius}


TOOLS = {"search": {"query": ("string", True), "limit": ("integer", False)}}
CALLS = "array<struct<id:string,name:string,arguments:string>>"


def test_chats_put_results_after_their_calls(spark):
    """The conversation is made up for the test."""
    rows = [
        (1, 0, "user", "find it", None, None),
        (1, 1, "tool", "found", None, "a"),
        (1, 2, "assistant", None, [("a", "search", '{"limit": 3,\n "query": "it"}'), ("b", "search", '{"limit": "x", "z": 1}')], None),
        (1, 3, "tool", "lost", None, "q"),
        (1, 4, "assistant", "done", [("c", "fly", "{}"), ("d", "search", "not json"), (None, None, None)], None),
        (None, None, None, None, None, None),
        (2, 0, "tool", "elsewhere", None, "a"),
    ]
    messages = spark.createDataFrame(rows, f"conv_id long, turn long, role string, text string, tool_calls {CALLS}, tool_call_id string")
    lines = format_chats(messages, TOOLS).orderBy("conv_id", "place_turn", "place_step", "turn", "at").collect()
    chat = [(r.json, r.errors) for r in lines if r.conv_id == 1]
    assert [j for j, _ in chat] == [
        '{"content":"find it","role":"user"}',
        '{"tool_call":{"arguments":{"limit":3,"query":"it"},"id":"a","name":"search"}}',
        '{"tool_call":{"arguments":{"limit":"x","z":1},"id":"b","name":"search"}}',
        '{"content":"found","role":"tool","tool_call_id":"a"}',
        '{"content":"lost","role":"tool","tool_call_id":"q"}',
        '{"content":"done","role":"assistant"}',
        '{"tool_call":{"arguments":{},"id":"c","name":"fly"}}',
        '{"tool_call":{"id":"d","name":"search"}}',
        "{\"tool_call\":{}}",
    ]
    assert chat[1][1] == [] and chat[3][1] == []
    assert chat[2][1] == ["missing query", "limit is no integer", "unexpected z", "no result b"]
    assert chat[4][1] == ["no call q"]
    assert chat[6][1] == ["unknown tool fly", "no result c"]
    assert chat[7][1] == ["arguments are no JSON object", "no result d"]
    assert [r.errors for r in lines if r.conv_id == 2] == [["no call a"]]
    assert len(lines) == 11 and all(json.loads(r.json) is not None for r in lines)
    assert format_chats(messages.limit(0), TOOLS).count() == 0
