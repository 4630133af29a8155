"""Cases in which nothing may get lost or grow without bound: short items, very long texts, joined constants, odd keys."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import decontaminate, secrets, similar
from quarry.llm.tables import staged

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, rows):
    return spark.createDataFrame([(k, t, None, "s", len(t or "")) for k, t in rows], SCHEMA)


def test_short_benchmark_items_match_as_a_whole(spark):
    docs = _docs(spark, [(1, "we saw the quick brown fox run"), (2, "quick the brown fox"), (3, "brown"), (4, None)])
    bench = spark.createDataFrame([(10, "quick brown fox"), (11, "brown"), (12, ""), (13, "one two three four five six")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["coverage"]) for r in decontaminate.find_leaks(docs, bench).collect()}
    assert found == {(1, 10, 1.0), (1, 11, 1.0), (2, 11, 1.0), (3, 11, 1.0)}


def test_clean_documents_stay_whatever_their_keys(spark):
    leak = "one two three four five six seven"
    rows = [(None, f"a {leak} b"), (None, "clean text of its own"), (5, leak), (5, "another clean text"), (6, None)]
    kept = decontaminate.without_leaks(_docs(spark, rows), spark.createDataFrame([(1, leak)], "item_id long, text string"))
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in kept.collect()))) == sorted(map(str, [rows[1], rows[3], rows[4]]))


def test_links_between_very_large_sets_are_exact():
    large = np.arange(800_010, dtype=np.int64)
    one = lambda key, grams: (np.array([key]), np.array([len(grams)]), grams)
    assert similar.links_between(one(1, large), one(2, large[:720_009]), 90) == [(2, 1)]
    assert similar.links_between(one(1, large), one(2, large[:720_008]), 90) == []


def test_constants_that_double_stay_small():
    # Made-up source text whose constant doubles on every line.
    text = 'x = "Zx81kq"\n' + "x = x + x\n" * 2000 + "db_pwd = x\n"
    began = time.perf_counter()
    spans = secrets.find_spans(text)
    assert [text[a:b] for kind, a, b in spans if kind == "literal"] == ["Zx81kq"]
    many = "\n".join(f'db_pwd = "Zx81kqPw93mm{k}"; token = "Ab12Cd34Ef{k}"' for k in range(8000))
    assert len(secrets.find_spans(many)) == 16_000
    assert time.perf_counter() - began < 20


@pytest.mark.parametrize("stored", [False, True])
def test_one_of_each_group_stays_whatever_the_keys(spark, tmp_path, stored):
    text = " ".join(f"word{k}" for k in range(60))
    rows = [(None, text), (3, text), (3, text), (2, text + " end"), (None, "another text stands here alone now"), (7, None), (7, "")]
    docs = _docs(spark, rows)
    if stored:
        docs.repartition(3).write.parquet(str(tmp_path / "docs"))
        docs = spark.read.parquet(str(tmp_path / "docs"))
    kept = similar.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in kept.collect()))) == sorted(map(str, [rows[3], rows[4], rows[5], rows[6]]))


def test_staged_steps_leave_no_shuffle_files(spark):
    def shuffle_files():
        blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {path for path in blocks.split("\n") if path.endswith(".data")}

    before = shuffle_files()
    counts = spark.range(5000).groupBy((F.col("id") % 1000).alias("k")).count()
    assert staged(counts).count() == 1000 and counts.count() == 1000  # the query itself can still run again
    staged(counts)
    wait = time.monotonic() + 5
    while len(shuffle_files() - before) > 2 and time.monotonic() < wait:  # the two counts may leave one each
        time.sleep(0.1)
    assert len(shuffle_files() - before) <= 2
