"""Benchmark decontamination by greedy string tiling.

Documents are joined to benchmark items through shared runs of words. Each such pair
is tiled: the longest run of words that both texts share and no tile covers yet
becomes a tile, again and again, until no run of the least length is left. Runs are
compared by rolling (Karp-Rabin) hashes. Tiles may lie in any order, so a
passage is caught when its sentences were moved around, and the share of the item's
words under tiles says whether it leaked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import textbytes

#: UTF-8 bytes of benchmark text held by a task at a time; a larger benchmark takes several passes.
ITEM_BYTES = 32 << 20
_FILTER = 1 << 22


def shared_runs(item: np.ndarray, document: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (in the item, in the document) where the next `least` words agree, by rolling hashes."""
    a, _ = textbytes.shingles(item, np.array([0, len(item)]), least)
    b, _ = textbytes.shingles(document, np.array([0, len(document)]), least)
    order = np.argsort(a, kind="stable")
    lo, hi = np.searchsorted(a[order], b, "left"), np.searchsorted(a[order], b, "right")
    count = hi - lo
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return order[np.repeat(lo, count) + nth], np.repeat(np.arange(len(b)), count)


def tiles(item: np.ndarray, document: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Non-overlapping (place in the item, place in the document, words), the longest first.

    Of equally long runs the earliest in the item, then in the document, is taken first.
    """
    if min(len(item), len(document)) < least:
        return []
    i, j = shared_runs(item, document, least)
    free_i, free_j, out = np.ones(len(item), bool), np.ones(len(document), bool), []
    order = np.lexsort((i, j - i))
    i, j = i[order], j[order]
    while len(i):
        new = np.concatenate(([True], (np.diff(j - i) != 0) | (np.diff(i) != 1)))
        first = np.flatnonzero(new)
        words = np.diff(np.concatenate((first, [len(i)]))) + least - 1
        longest = words.max()
        best = first[words == longest]
        for k in best[np.lexsort((j[best], i[best]))]:
            a, b = slice(i[k], i[k] + longest), slice(j[k], j[k] + longest)
            if free_i[a].all() and free_j[b].all():
                free_i[a] = free_j[b] = False
                out.append((int(i[k]), int(j[k]), int(longest)))
        whole = lambda free, at: np.convolve(free, np.ones(least, int), "valid")[at] == least
        left = whole(free_i, i) & whole(free_j, j)
        i, j = i[left], j[left]
    return out


class Items:
    """Benchmark items as word hashes, with an index of their runs of `least` words."""

    def __init__(self, ids: list, texts: list[str], least: int):
        data, offsets = textbytes.utf8(pa.array(texts, pa.large_string()))
        words = textbytes.Words(data, offsets)
        self.ids, self.least = ids, least
        self.words = np.split(words.hash, words.of_row[1:-1])
        runs, at = textbytes.shingles(words.hash, words.of_row, least)
        owner = np.repeat(np.arange(len(ids)), np.diff(at))
        runs, owner = runs[words.counts()[owner] >= least], owner[words.counts()[owner] >= least]
        order = np.argsort(runs, kind="stable")
        self.runs, self.owner = runs[order], owner[order]
        self.seen = np.zeros(_FILTER, bool)
        self.seen[self.runs & np.uint64(_FILTER - 1)] = True

    def candidates(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of a text's runs occur in items, as (place in `runs`, item)."""
        at = np.flatnonzero(self.seen[runs & np.uint64(_FILTER - 1)])
        lo, hi = np.searchsorted(self.runs, runs[at], "left"), np.searchsorted(self.runs, runs[at], "right")
        count = hi - lo
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(at, count), self.owner[np.repeat(lo, count) + nth]


def _sent_items(documents: DataFrame, benchmark: DataFrame, text: str, item: str, least: int) -> Iterator:
    """The benchmark in parts of bounded size, sent to the tasks.

    Each part is a list of indexes: one for all items of `least` words or more, and one for each length below it, whose items are
    matched as one whole run.
    """
    items = benchmark.select(F.col(item), F.col(text).alias("text")).where(F.length("text") > 0)
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-total // ITEM_BYTES))
    for part in range(parts):
        by_length: dict[int, tuple[list, list]] = {}
        for key, words in items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect():
            count = len(Items([key], [words], least).words[0])
            if count:
                ids, texts = by_length.setdefault(min(count, least), ([], []))
                ids.append(key)
                texts.append(words)
        yield documents.sparkSession.sparkContext.broadcast([Items(ids, texts, n) for n, (ids, texts) in by_length.items()])


def find_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               least: int = 5, coverage: float = 0.5) -> DataFrame:
    """Documents that hold benchmark text: `key`, `item`, `covered` words, `item_words`, `coverage`, `n_tiles`.

    One row for each document and item whose tiles of at least `least` words cover at
    least `coverage` of the item's words. Items of fewer than `least` words match where all their words follow one another. Null and
    empty texts match nothing. Repeated documents and items each get their rows. The benchmark is sent
    to the tasks in parts of bounded size, each compared with every document.
    """
    kinds = {c: df.schema[c].dataType.simpleString() for c, df in ((key, documents), (item, benchmark))}
    schema = f"`{key}` {kinds[key]}, `{item}` {kinds[item]}, covered int, item_words int, coverage double, n_tiles int"
    return reduce(DataFrame.union, [documents.select(F.col(key), F.col(text)).mapInArrow(_matcher(sent, coverage, key, item), schema)
                                    for sent in _sent_items(documents, benchmark, text, item, least)])


def _leaks(items: Items, column: pa.Array, coverage: float) -> tuple[list, list]:
    """Rows of a text column that hold items, and what they hold: (item, covered words, its words, coverage, tiles)."""
    data, offsets = textbytes.utf8(column)
    rows, out = [], []
    for first, last in textbytes.blocks(offsets) if len(items.runs) else ():
        at = offsets[first:last + 1]
        words = textbytes.Words(data[at[0]:at[-1]], at - at[0])
        runs, run_at = textbytes.shingles(words.hash, words.of_row, items.least)
        place, which = items.candidates(runs)
        row = np.searchsorted(run_at, place, "right") - 1
        for r, k in np.unique(np.stack((row, which), 1), axis=0):
            found = tiles(items.words[k], words.hash[words.of_row[r]:words.of_row[r + 1]], items.least)
            covered, size = sum(t[2] for t in found), len(items.words[k])
            if found and covered >= coverage * size:
                rows.append(first + r)
                out.append((items.ids[k], covered, size, covered / size, len(found)))
    return rows, out


def _matcher(sent, coverage: float, key: str, item: str):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for items in sent.value:
                rows, out = _leaks(items, batch.column(1), coverage)
                columns = list(zip(*out, strict=True)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(columns[0], pa.int64() if not out else None),
                     *(pa.array(c, t) for c, t in zip(columns[1:], (pa.int32(), pa.int32(), pa.float64(), pa.int32()), strict=True))],
                    [key, item, "covered", "item_words", "coverage", "n_tiles"])
    return match


def without_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", least: int = 5,
                  coverage: float = 0.5) -> DataFrame:
    """The documents that hold no benchmark item as :func:`find_leaks` finds them.

    Each row is judged by its own text, so ids may be null or repeat.
    """
    at = documents.columns.index(text)

    def keeper(sent):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for items in sent.value:
                    clean[_leaks(items, batch.column(at), coverage)[0]] = False
                yield batch.filter(pa.array(clean))
        return keep

    for sent in _sent_items(documents, benchmark, text, item, least):
        documents = documents.mapInArrow(keeper(sent), documents.schema)
    return documents
