"""How the vocabulary of each source differs from that of the other sources in its language.

A source's share of a term is compared with another source's by the chi-square-like sum of (p - q)^2 / q over
all terms of the language, in whole numbers, so that results don't depend on the order of additions.

The sums over all pairs of sources form a cube: source by source by term. It is cut into cells of a block of sources, another
block of sources and a block of terms. Each task gets the two slices of counts that its cell needs and returns the partial sum
of every pair; these are added up along the term axis. So no task holds a whole vocabulary or all sources, however
much text one of them has.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import staged
from quarry.llm.words import Words, lowered

TERMS = Words(r"\x00-\x40\x5B-\x60\x7B-\x7F")  # letters: A to Z and everything beyond ASCII
SHARE_UNIT = 1_000_000_000  # shares are counted in billionths
SOURCES_PER_BLOCK = 32
TERMS_PER_BLOCK = 16_384
_HELD = 200_000  # counts that a task keeps before it passes them on


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source; a row without a term marks that the group exists."""
    found: dict = defaultdict(lambda: (Counter(), Counter()))

    def rows() -> pa.RecordBatch:
        out: list[list] = [[], [], [], [], []]
        for (lang, source), (counts, docs) in found.items():
            terms = [None, *counts]
            for column, values in zip(out, ([lang] * len(terms), [source] * len(terms), terms,
                                            [0, *counts.values()], [0, *(docs[t] for t in counts)])):
                column.extend(values)
        found.clear()
        return pa.record_batch([pa.array(v, t) for v, t in zip(out, [pa.string()] * 3 + [pa.int64()] * 2)],
                               names=["lang", "source", "term", "n", "docs"])

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            counts, docs = found[lang, source]
            before, seen = len(counts), set()
            for terms in TERMS.lists(lowered(text)):
                counts.update(terms)
                seen.update(terms)
            docs.update(seen)
            held += len(counts) - before
            if held > _HELD:
                yield rows()
                held = 0
    if found:
        yield rows()


def _share(count: Column, total: Column) -> Column:
    """1 + floor(SHARE_UNIT * (count + 1) / total), exact at any size."""
    return F.call_function("div", (count.cast("decimal(20,0)") + 1) * F.lit(SHARE_UNIT).cast("decimal(10,0)"), total.cast("decimal(20,0)")) + 1


def _difference(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q)."""
    return F.call_function("div", (p - q) * (p - q), q)


def _cell(cell: pa.Table) -> pa.Table:
    """Partial differences of all ordered pairs of sources in one cell of the cube.

    Rows without a term list the cell's sources, each with its share of a term that it lacks. Only the terms that stand in the
    slices are added up; `seen` is their number.
    """
    marks = pc.is_null(cell["term"])
    members, slices = cell.filter(marks), cell.filter(pc.invert(marks))
    names = members["source"].to_pylist()
    lacking = members["p"].to_numpy()
    block = members["block"].to_numpy()
    row_of = {name: k for k, name in enumerate(names)}
    terms = slices["term"].combine_chunks().dictionary_encode()
    seen = len(terms.dictionary)
    shares = np.repeat(lacking[:, None], seen, axis=1)
    sources = slices["source"].combine_chunks().dictionary_encode()
    rows = np.array([row_of[s] for s in sources.dictionary.to_pylist()], dtype=np.int64)
    if seen:
        shares[rows[sources.indices.to_numpy()], terms.indices.to_numpy()] = slices["p"].to_numpy()
    low, high = cell["low"][0].as_py(), cell["high"][0].as_py()
    out: list[list] = [[], [], [], []]
    for k, name in enumerate(names):
        others = np.flatnonzero(block == (high if block[k] == low else low))
        others = others[others != k]
        apart = shares[k] - shares[others]
        out[0].extend([name] * len(others))
        out[1].extend(names[o] for o in others)
        out[2].extend((apart * apart // shares[others]).sum(axis=1).tolist())
        out[3].extend(((lacking[k] - lacking[others]) ** 2 // lacking[others]).tolist())
    n = len(out[0])
    return pa.table({"lang": pa.array([cell["lang"][0].as_py()] * n, pa.string()), "source": pa.array(out[0], pa.string()),
                     "item": pa.array(out[1], pa.string()), "part_sum": pa.array(out[2], pa.int64()),
                     "lacking": pa.array(out[3], pa.int64()), "seen": pa.array([seen] * n, pa.int64())})


def source_divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Per source and language: how far each other source is from it, and the terms that set it apart.

    `docs` holds text, lang and source; nulls count as ''. Terms are runs of letters, only A to Z in lower case. Each language
    keeps the terms that stand in at least `least_docs` of its documents. A term's share p in a source, and in the
    language, comes from its count plus one, so that no share is 0.

    Returns lang, source, part, item, value and rank. In part 'pair' the item is another source of the language and the value the
    sum of (p - q)^2 / q over the kept terms, with all ranks. In part 'term' it is a term that the source uses more than
    the language as a whole, with the `top_terms` highest values. Rank 1 has the highest value; ties go by item. A source without
    terms takes part, repeated rows count each time, and an empty table gives no rows.
    """
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = staged(texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
                    .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    kept = (counts.where(F.col("term").isNotNull()).groupBy("lang", "term")
            .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).drop("docs"))
    used = staged(counts.where(F.col("term").isNotNull()).drop("docs").join(kept, ["lang", "term"]))

    groups = (counts.where(F.col("term").isNull()).select("lang", "source")
              .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").na.fill(0, ["total"]))
    languages = (groups.groupBy("lang").agg(F.count("*").alias("sources"), F.sum("total").alias("lang_total"))
                 .join(used.groupBy("lang", "term").count().groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left")
                 .na.fill(0, ["terms"])
                 .select("lang", "lang_total", "terms",
                         F.ceil(F.col("sources") / SOURCES_PER_BLOCK).alias("source_blocks"),
                         F.greatest(F.ceil(F.col("terms") / TERMS_PER_BLOCK), F.lit(1)).alias("term_blocks")))
    total = F.greatest(F.col("total") + F.col("terms"), F.lit(1))
    groups = staged(groups.join(languages, "lang").select(
        "*", F.pmod(F.xxhash64("source"), "source_blocks").alias("block"),
        F.when(F.col("terms") > 0, _share(F.lit(0), total)).otherwise(1).alias("lacking")))

    shares = staged(used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("n"), total).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total") + F.col("terms")).alias("q"),
        "block", "source_blocks", F.pmod(F.xxhash64("term"), "term_blocks").alias("term_block")))
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("source_blocks") - 1)).alias("other")
    slices = (shares.select("lang", "source", "term", "p", "block", "term_block", blocks)
              .unionByName(groups.select("lang", "source", F.lit(None).cast("string").alias("term"), F.col("lacking").alias("p"), "block",
                                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("term_blocks") - 1)).alias("term_block"), "source_blocks")
                           .select("lang", "source", "term", "p", "block", "term_block", blocks)))
    cells = (slices.select("lang", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                           "term_block", "source", "term", "p", "block")
             .groupBy("lang", "low", "high", "term_block")
             .applyInArrow(_cell, "lang string, source string, item string, part_sum long, lacking long, seen long"))
    pairs = (cells.groupBy("lang", "source", "item")
             .agg(F.sum("part_sum").alias("found"), F.first("lacking").alias("lacking"), F.sum("seen").alias("seen"))
             .join(languages.select("lang", "terms"), "lang")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     (F.col("found") + F.col("lacking") * (F.col("terms") - F.col("seen"))).alias("value")))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    words = (shares.where(F.col("p") > F.col("q"))
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     _difference(F.col("p"), F.col("q")).alias("value")))
    return pairs.select("*", place).unionByName(words.select("*", place).where(F.col("rank") <= top_terms))
