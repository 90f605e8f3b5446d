"""All credentials here are made up for the tests."""

from __future__ import annotations

import base64
import random
import re
import string
import time

from flowlens.llm.secret_scan import KINDS, find_secrets, redact, secret_spans

SCHEMA = "doc_id long, text string, spans string, n_chars long"
ASSIGN = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def plain_spans(text: str | None) -> list[tuple[int, int, int]]:
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def make_texts() -> list[str | None]:
    rng = random.Random(4)
    key = lambda letters, n: "".join(rng.choices(letters, k=n))
    hexes, upper = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    parts = ["é 😀", "token: token: abcdef", "PASSWORD='hunter22'", 'api_key" = "abc', "Apikey=====", "secret==x=y=z==", " "]
    parts += ["AKIA" + key(upper, 16), "AKIAKIA" + key(upper, 13), "AKIA" + key(upper, 15), key(hexes, 40), key(hexes, 23), "ſecret: abcdefg"]
    parts += ["token=" + key(hexes, 32), "the quick\nfox", "xAKIA" + key(upper, 20) + "y"]
    return [None, "", *parts, *(" ".join(rng.choices(parts, k=12)) for _ in range(60)), "token=abcdef " * 300]


def test_known_forms_match_brute_force(spark):
    texts = make_texts()
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)]
    got = {r.doc_id: r.spans for r in find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text in enumerate(texts):
        assert [(s.start, s.kind, s.end) for s in got[i] if s.kind < 3] == plain_spans(text)


def test_random_tokens_are_told_from_ordinary_ones(spark):
    rng = random.Random(9)
    random_texts = ["key " + base64.b64encode(rng.randbytes(30)).decode().replace("=", "") + " end" for _ in range(60)]
    ordinary = ["/usr/share/lib/python3/dist-packages", "version-1-of-the-document-title", "zzzzzzzzzzzzzzzzzzzzzzzz1", "12345678901234567890123", "chapter-3-the-return-of-the-king"]
    rows = [(i, t, None, None) for i, t in enumerate(random_texts + ordinary * 5)]
    found = {r.doc_id for r in find_secrets(spark.createDataFrame(rows, SCHEMA)).collect() if r.spans}
    assert len([i for i in found if i < 60]) >= 54
    assert not [i for i in found if i >= 60]


def test_random_letters_without_a_digit_are_found(spark):
    rng = random.Random(12)
    keys = ["".join(rng.choices(string.ascii_letters, k=24)) for _ in range(60)]
    ordinary = ["InternationalizationOfTheProgram", "well-known-names-in-the-documentation", "path/to/another/folder/of/texts"]
    rows = [(i, f"a {t} b", None, None) for i, t in enumerate(keys + ordinary * 5)]
    found = {r.doc_id for r in find_secrets(spark.createDataFrame(rows, SCHEMA)).collect() if r.spans}
    assert len([i for i in found if i < 60]) >= 54
    assert not [i for i in found if i >= 60]


def test_a_text_full_of_secrets(spark):
    key = base64.b64encode(random.Random(3).randbytes(18)).decode()
    text = f"token=abcdef x {key} " * 50_000
    start = time.monotonic()
    clean = redact(spark.createDataFrame([(1, text, None, len(text))], SCHEMA)).first()
    same = clean.text == "[SECRET] x [SECRET] " * 50_000
    assert same, clean.text[:100]
    assert time.monotonic() - start < 60


def test_redaction_leaves_no_secret_and_all_else(spark):
    texts = make_texts()
    docs = spark.createDataFrame([(i, t, "clash", len(t or "")) for i, t in enumerate(texts)] + [(None, "x", None, None)], SCHEMA)
    spans = {r.doc_id: r.spans for r in find_secrets(docs).collect()}
    clean = redact(docs)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    for row in clean.where("doc_id is not null").collect():
        text = texts[row.doc_id]
        if text is not None:
            covered = {i for s in spans[row.doc_id] for i in range(s.start, s.end)}
            assert row.text.replace("[SECRET]", "") == "".join(c for i, c in enumerate(text) if i not in covered)
            assert row.n_chars == len(row.text)


def test_redaction_goes_by_the_row_and_not_its_id(spark):
    texts = ["my password=hunter2222 ends", "a longer opening, then token=abcdef123 and more", "nothing to hide in this text"]
    rows = [(i, t, None, len(t)) for i in (None, 5) for t in texts]
    clean = redact(spark.createDataFrame(rows, SCHEMA)).collect()
    want = ["my [SECRET] ends", "a longer opening, then [SECRET] and more", texts[2]]
    key = lambda row: (row[0] is None, row[1])
    assert sorted([(r.doc_id, r.text, r.n_chars) for r in clean], key=key) == sorted([(i, t, len(t)) for i in (None, 5) for t in want], key=key)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert find_secrets(empty).count() == 0 and redact(empty).count() == 0


def test_digest_columns(spark, sf001):
    row = secret_spans(spark, sf001).where("n_assign > 0").first()
    assert row.spans.split(":")[0] in KINDS and len(row.base_sha256) == 64
