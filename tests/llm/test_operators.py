"""Document operators against brute-force versions, exact round trips and odd rows."""

from __future__ import annotations

import base64
import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import decontaminate, language_id, language_model, nearest, pieces, quality, secrets, sharding, similar, textbytes, warc
from quarry.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, texts, langs=None):
    """Documents with a column `score` that clashes with result names."""
    rows = [(k, t, (langs or [None] * len(texts))[k], "s", len(t or ""), 0.5) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n, words="river stone light garden window paper silver morning quiet distant harbour letter".split()):
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + draw.choice(["", "s", "ed", "ly", str(draw.randrange(99))]) for _ in range(n))


ODD = [None, "", "   ", "one", "x" * 50_000, "two words", "Ünïcode ☃ 😀", "same text here for all", "same text here for all"]


def test_every_operator_takes_odd_and_empty_tables(spark, tmp_path):
    bench = spark.createDataFrame([(1, prose(1, 30)), (2, None), (3, "short")], "item_id long, text string")
    labels = spark.createDataFrame([(3, 1), (5, 0), (7, None)], "doc_id long, quality int")
    for docs, n in ((documents(spark, ODD, [None, "en", None, "de", *["en"] * 5]), len(ODD)), (documents(spark, []), 0)):
        found = language_id.identify_languages(docs, docs).collect()
        assert len(found) == n and all(0 <= r["score"] <= 1 for r in found)
        assert {r["doc_id"] for r in found if r["lang_pred"] == "und"} >= ({0, 1, 2} if n else set())
        scored = quality.score_quality(docs, docs, labels=labels).collect()
        assert len(scored) == n and all(0 <= r["score"] <= 1 for r in scored)
        assert secrets.secret_report(docs).where("spans <> ''").count() == 0
        assert sharding.assign_shards(docs, 1000).count() == n
        assert decontaminate.find_leaks(docs, bench).count() == 0
        groups = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar.similar_documents(docs).collect()}
        assert len(groups) == n and (not n or (groups[0], groups[8], groups[3]) == ((0, 0), (1, 7), (1, 3)))
        encoded = pieces.encode_documents(docs).collect()
        assert len(encoded) == n and all(r["exact"] for r in encoded)
        texts = language_model.score_texts(docs, docs).collect()
        assert len(texts) == n and all(np.isfinite(r["score"]) and r["n_tokens"] >= 1 for r in texts)
        pages = docs.select(F.col("doc_id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.col("text").alias("html"))
        assert warc.archive_report(pages, str(tmp_path / f"odd{n}")).count() == n


def test_language_and_quality_generalise_to_unseen_texts(spark):
    german = "garten strasse licht wasser morgen brücke fenster zeitung wetter schiff".split()
    texts = [prose(k, 40) if k % 2 else prose(k, 40, german) for k in range(160)]
    langs = ["en" if k % 2 else "de" for k in range(160)]
    docs = documents(spark, texts, langs)
    held_out = F.col("doc_id") >= 120
    found = language_id.identify_languages(docs.where(held_out), docs.where(~held_out)).collect()
    assert np.mean([r["lang_pred"] == langs[r["doc_id"]] for r in found]) > 0.95
    junk = documents(spark, [t if k % 2 else t.replace(" ", "$$$ ") for k, t in enumerate(texts)]).withColumn("quality", (F.col("doc_id") % 2).cast("int"))
    scored = quality.score_quality(junk.where(held_out), junk.where(~held_out)).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 2 == 1) for r in scored]) > 0.95


@pytest.mark.parametrize("width, share", [(3, 90), (5, 80), (3, 50)])
def test_similar_documents_match_brute_force(spark, width, share):
    draw, texts = random.Random(width * share), []
    for k in range(40):
        base = prose(k, draw.choice([4, 12, 60, 200])).split()
        for _ in range(draw.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(draw.randrange(3)):
                copy[draw.randrange(len(copy))] = f"edit{draw.randrange(10**6)}"
            texts.append(" ".join(copy) + draw.choice(["", " ", "\n"]))
    for n in range(width + 1, 40):  # the only copy of a text lacks its last word
        words = [f"own{n}x{k}" for k in range(n)]
        texts += [" ".join(words), " ".join(words[:-1])]
    sets = [(lambda w: frozenset(tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))))(WORD.findall(t)) for t in texts]
    smallest = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= share * len(sets[a] | sets[b]):
            low, high = sorted((smallest[a], smallest[b]))
            smallest = [low if x == high else x for x in smallest]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar.similar_documents(documents(spark, texts), width=width, share=share).collect()}
    assert found == {k: (len(s), smallest[k]) for k, s in enumerate(sets)}


def test_one_of_each_keeps_one_row_whatever_the_keys(spark):
    same, other, third = prose(1, 40), prose(2, 40), prose(3, 40)
    rows = [(None, same), (4, same), (4, same), (2, same), (None, other), (7, third), (7, third), (7, prose(4, 40)), (None, None), (None, "")]
    kept = similar.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [(2, same), (None, other), (7, third), (7, prose(4, 40)), (None, None), (None, "")]))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 120)] + [(5, 5), (119, 100)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(21)}, **{k: 100 for k in range(100, 120)}}


def test_reordered_benchmark_passages_are_caught(spark):
    item = [f"w{k}" for k in range(40)]
    moved = item[20:] + ["between"] + item[:20]
    docs = documents(spark, [" ".join([*prose(1, 50).split(), *moved]), " ".join(item[:12]) + " " + prose(2, 80), " ".join(item).upper()])
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r["doc_id"]: (r["covered"], r["n_tiles"]) for r in decontaminate.find_leaks(docs, bench).collect()}
    assert found == {0: (40, 2), 2: (40, 1)}


def test_secrets_are_found_where_constants_are_written():
    # Made-up credentials and code.
    text = 'k = "Zx81kqPw93mm"\ndb_password = k\napi_key: "Q1W2E3R4T5"\nname = "bob"\npassword = "${HOME}"\nAKIA' + "A1" * 10
    found = secrets.find_spans(text)
    assert [(kind, text[a:b]) for kind, a, b in found] == [
        ("literal", "Zx81kqPw93mm"), ("assign", 'api_key: "Q1W2E3R4T5'), ("access", "AKIA" + "A1" * 10)]
    assert "Zx81kqPw93mm" not in secrets.mask(text) and 'name = "bob"' in secrets.mask(text)


@pytest.mark.parametrize("before", ["see https://host/a ", "# ", "x = 1 // old: ", "-- ", "url = https://host/a#b "])
def test_secrets_are_found_behind_addresses_and_comment_signs(before):
    # Made-up credentials.
    text = before + 'db_pwd = "Zx81kqPw93mm"\nname = "bob"'
    assert [(kind, text[a:b]) for kind, a, b in secrets.find_spans(text)] == [("literal", "Zx81kqPw93mm")]
    assert secrets.mask(text) == before + 'db_pwd = "[secret]"\nname = "bob"'


def test_pieces_match_the_library_and_round_trip():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = pieces.Pieces.load(pieces.default_model())
    spec = proto.ModelProto()
    with open(pieces.default_model(), "rb") as file:
        spec.ParseFromString(file.read())
    spec.trainer_spec.model_type = 1  # the library's own Viterbi over the same log scores
    for piece, score in zip(spec.pieces, model.score, strict=True):
        piece.score = score
    library = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
    texts = ["a  b\n c", " a", "", "Hello world, größer 😀 ☃x", "été\x00 ", " ", prose(3, 12), "y" * 3000]
    ids, at = model.encode(pa.array(texts))
    assert model.decode(ids, at).to_pylist() == texts
    for k, text in enumerate(texts):
        own, theirs = ids[at[k]:at[k + 1]], library.encode(text)
        assert len(own) == len(theirs) or np.isclose(model.score[own].sum(), model.score[theirs].sum(), rtol=1e-5)


def test_model_beats_word_frequencies_and_matches_their_formula(spark):
    docs = documents(spark, [prose(k, 80) for k in range(120)])
    train = docs.where("doc_id < 100")
    found = {r["doc_id"]: r for r in language_model.score_texts(docs, train).collect()}
    counts = {}
    for k in range(100):
        for w in [*WORD.findall(prose(k, 80)), None]:
            counts[w] = counts.get(w, 0) + 1
    n, v = sum(counts.values()), len(counts)
    for k in (3, 110):
        tokens = [*WORD.findall(prose(k, 80)), None]
        assert found[k]["base_score"] == pytest.approx(sum(np.log10((counts.get(w, 0) + 0.5) / (n + 0.5 * (v + 1))) for w in tokens))
        assert (found[k]["n_tokens"], found[k]["n_known"], found[k]["train_tokens"]) == (81, sum(w in counts for w in tokens), n)


def test_model_counts_all_pieces_and_learns_from_all_texts(spark):
    texts = [prose(k, 60) if k % 2 else " ".join(["zebra quartz"] * 30) for k in range(300)]
    docs, vocabulary = documents(spark, [*texts, None, ""]), pieces.Pieces.load(pieces.default_model())
    sent = spark.sparkContext.broadcast(vocabulary)
    words, ids, at = language_model.Reader(vocabulary).read(*textbytes.utf8(pa.array(texts)))
    counts = np.bincount(ids, minlength=len(vocabulary.score))
    found = {r["word"]: r["n"] for r in language_model.token_counts(docs, sent).where("is_piece").collect()}
    assert found == {int(k): int(counts[k]) for k in np.flatnonzero(counts)}
    start = language_model.Network.fresh(counts.astype(float))
    mean = lambda net: language_model.piece_logs(net, *language_model.with_ends(words, ids, at, len(counts))[:2]).mean()
    assert mean(language_model.train_on_all(start, docs, sent, lanes=8, rate=0.01)) > mean(start) + 1


def test_archives_hold_repeats_once_and_payloads_that_look_like_records(spark, tmp_path):
    bodies = ["a", "b", "a", None, "", "x WARC/1.1\r\nWARC-Type: response\r\n\r\ny", "a"]
    pages = spark.createDataFrame(list(enumerate(["http://h/\r\nX: 1"] * 7)), "page_id long, url string").join(
        spark.createDataFrame(list(enumerate(bodies)), "page_id long, html string"), "page_id").coalesce(1)
    found = {r["page_id"]: tuple(r)[1:5] for r in warc.archive_report(pages, str(tmp_path / "w")).collect()}
    first, expected = {}, {}
    for k, body in enumerate(bodies):
        raw = (body or "").encode()
        at = first.setdefault(raw, k)
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        expected[k] = (len(raw), digest, "response" if at == k else "revisit", None if at == k else at)
    assert found == expected
    payloads = {bytes(r["payload"]) for r in warc.read_records(spark, str(tmp_path / "w")).where("type = 'response'").collect()}
    assert payloads == {(b or "").encode() for b in bodies}


def test_top_k_is_exact_with_ties_and_unusable_vectors(spark):
    draw = np.random.default_rng(5)
    vectors = [[float(x) for x in draw.normal(size=6).astype(np.float32)] for _ in range(150)] + [[0.5] * 6] * 30
    rows = [(k, v) for k, v in enumerate(vectors)] + [(500, None), (550, [1.0, None]), (600, [float("nan")] * 6)]
    found = nearest.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(np.array(vectors, np.float32).astype(float) * 256)
    expected = {}
    for q in range(0, 180, 50):
        score = whole @ whole[q]
        order = [k for k in np.lexsort((np.arange(180), -score)) if k != q][:5]
        expected |= {(q, rank + 1): (k, int(score[k])) for rank, k in enumerate(order)}
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found} == expected


def test_shards_keep_to_the_limit_and_split_only_where_needed(spark):
    docs = documents(spark, [prose(k, k % 40) for k in range(600)])
    rows = sharding.assign_shards(docs, 5000).collect()
    shards = {}
    for r in rows:
        shards.setdefault(r["shard"], []).append(r)
    assert all(sum(r["n_bytes"] for r in own) == own[0]["shard_bytes"] <= 5000 for own in shards.values())
    for a, b in itertools.combinations(shards, 2):
        assert not a.startswith(b) and not b.startswith(a)
        if a[:-1] == b[:-1]:  # halves of one bucket, which was too large
            assert shards[a][0]["shard_bytes"] + shards[b][0]["shard_bytes"] > 5000
