"""Source divergence, license notices and vector codes against plain loops, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from quarry.llm import divergence, licenses, vector_codes

LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _plain_divergence(rows, top=200):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = LETTERS.findall(text.translate(LOWER))
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10 ** 9 * (c[t] + 1) // (total + len(kept)) for t in kept}
        of = {s: shares(counts[lang, s]) for s in sources}
        q = shares(whole)
        for s in sources:
            pairs = [(o, sum((of[s][t] - of[o][t]) ** 2 // of[o][t] for t in kept)) for o in sources if o != s]
            terms = [(t, (of[s][t] - q[t]) ** 2 // q[t]) for t in kept if counts[lang, s][t] and of[s][t] > q[t]]
            for part, found, last in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda r: (-r[1], r[0].encode()))
                out |= {(lang, s, part, item, value, k) for k, (item, value) in enumerate(found[:last], 1)}
    return out


@pytest.mark.parametrize("sources_per_block, terms_per_block", [(32, 16_384), (2, 7)])
def test_divergence_equals_plain_loops_whatever_the_blocks(spark, monkeypatch, sources_per_block, terms_per_block):
    monkeypatch.setattr(divergence, "SOURCES_PER_BLOCK", sources_per_block)
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", terms_per_block)
    draw = random.Random(5)
    vocabulary = [f"wort{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60)] + ["Über", "ÉCOLE", "日本"]
    rows = [(" ".join(draw.choices(vocabulary, k=draw.randrange(40))), draw.choice(["de", "en", None]), draw.choice(["a", "b", "c", "d", None]))
            for _ in range(90)]
    rows += [(None, "de", "empty"), ("12 34", "fr", "x"), ("12", "fr", "y"), ("lone word", "it", "z")] + [("same text", "es", "s")] * 3
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int")
    got = [tuple(r) for r in divergence.source_divergence(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain_divergence(rows)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def _plain_phrases(text):
    words = WORDS.findall((text or "").translate(LOWER))
    found = set()
    for phrase, label in licenses.PHRASES.items():
        p = phrase.split()
        found |= {(k, label) for k in range(len(words)) if words[k:k + len(p)] == p}
    return len(words), found


def test_license_places_and_labels(spark):
    draw = random.Random(3)
    pool = "under the mit license apache version 2 cc by nc of software 0 and copy".split() + ["river"] * 10
    texts = [" ".join(draw.choices(pool, k=draw.randrange(300))) for _ in range(150)]
    texts += [None, "", "Licensed under the Apache License, Version 2.0.", "word " * 5000 + "CC BY-NC 4.0, under the MIT-License", "under the mit",
              "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions hold:"]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, label string")
    rows = {r["doc_id"]: r for r in licenses.license_report(docs).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        n, found = _plain_phrases(text)
        places = [at for at, _ in found]
        assert (rows[k]["n_words"], rows[k]["n_base"], rows[k]["first_word"], rows[k]["last_word"]) == (
            n, len(found), min(places, default=None), max(places, default=None))
        assert rows[k]["base_labels"] == ",".join(sorted({label for _, label in found}))
        assert set(rows[k]["base_labels"].split(",")) <= set(rows[k]["labels"].split(",")) | {""}
        assert 0 <= rows[k]["score"] <= 1 and (rows[k]["score"] > 0) == (rows[k]["labels"] != "")
    assert rows[len(texts) - 1]["labels"] == "bsd" and rows[len(texts) - 1]["base_labels"] == ""
    assert licenses.license_report(docs.limit(0)).count() == 0


def test_every_block_over_the_share_is_found(spark):
    draw = random.Random(8)
    notices = [("a", "p q r s t u v w x y"), ("b", "a b c d e"), ("c", "p a q b r c")]
    texts = [" ".join(draw.choices("pqrstuvwxyabcde" + "z" * 9, k=draw.randrange(80))) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    finder = licenses.license_finder(docs, notices, {}, 0.7)
    got = {(r["doc_id"], r["label"], r["first_word"], round(r["share"], 9)) for r in licenses.license_blocks(docs, finder=finder).collect()}
    expected = set()
    for k, text in enumerate(texts):
        words = text.split()
        for start in range(0, max(len(words), 1), finder.step):
            for label, notice in notices:
                template = set(notice.split())
                common = len(template & set(words[start:start + 2 * finder.step]))
                if common >= math.ceil(0.7 * len(template) - 1e-9):
                    expected.add((k, label, start, round(common / len(template), 9)))
    assert expected and got >= expected and {g[:2] for g in got} == {e[:2] for e in expected}


def _plain_codes(rows):
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 8
    parts = [[v[p * width:(p + 1) * width] for _, v, _ in kept] for p in range(8)]
    books = [[list(x) for x in column[:16]] for column in parts]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))
    for _ in range(6):
        for column, book in zip(parts, books):
            codes = [nearest(x, book)[1] for x in column]
            for k in range(len(book)):
                mine = [x for x, c in zip(column, codes) if c == k]
                if mine:
                    book[k] = [sum(c) // len(mine) for c in zip(*mine)]
    found = [[nearest(x, book) for x in column] for column, book in zip(parts, books)]
    errors = [sum(found[p][k][0] for p in range(8)) for k in range(len(kept))]
    by_label = Counter()
    for (_, _, label), error in zip(kept, errors):
        by_label[label] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return {(i, "".join(f"{found[p][k][1]:02x}" for p in range(8)), errors[k], by_label[label], digest) for k, (i, _, label) in enumerate(kept)}


@pytest.mark.parametrize("n", [5, 300])
def test_codes_equal_plain_rounds(spark, n):
    draw = random.Random(n)
    # Few different values, so that many distances tie.
    rows = [(k * 7 % 1000, [draw.choice([-0.25, 0.0, 0.125, 0.3]) for _ in range(16)], draw.choice([1, 2, None])) for k in range(n)]
    rows += [(2001, None, 1), (2002, [None] * 16, 1), (2003, [float("nan")] * 16, None), (2004, [float("inf")] + [0.0] * 15, 2)]
    vectors = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, label int, code string").repartition(5)
    exact = [(i, v, label) for i, v, label in [(r[0], r[1], r[2]) for r in vectors.collect()]]
    assert {tuple(r) for r in vector_codes.compress_vectors(vectors).collect()} == _plain_codes(exact)
    assert vector_codes.compress_vectors(vectors.limit(0)).count() == 0


def test_only_entries_that_moved_are_compared_again():
    import numpy as np
    draw = np.random.default_rng(1)
    parts, book = draw.integers(-9, 9, (200, 2, 3)), draw.integers(-9, 9, (2, 6, 3))
    codes, away = vector_codes.nearest_entries(parts, book, None, None, np.ones((2, 6), bool))
    new = book.copy()
    new[0, 2] += 4
    moved = (new != book).any(-1)
    again = vector_codes.nearest_entries(parts, new, codes, away, moved)
    whole = vector_codes.nearest_entries(parts, new, None, None, np.ones((2, 6), bool))
    assert all((a == b).all() for a, b in zip(again, whole))
