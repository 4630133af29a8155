"""License notices in texts, found by an exact set-similarity join of text blocks with notice templates.

Texts are cut into overlapping blocks of words. A block holds a template if it has at least a given share of the
template's different words. To find all such pairs without comparing all, words are put in one global order, rarest in the
corpus first:

* prefix: a block that lacks all of a template's few rarest words can't reach the share, so only blocks with one of them are looked at;
* length: a block with too few template words can't either;
* position: where the first common word stands in both orders bounds how many more they can share.

The pairs that are left are counted in full. Only words of the templates matter to their overlap with a block, so only these are
ordered, and their number doesn't depend on the corpus.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import Words, lowered

WORDS = Words(r"\x00-\x2F\x3A-\x60\x7B-\x7F")  # words: letters A to Z, digits and everything beyond ASCII

#: Phrases that count only where their words follow one another, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Customary license notices, as (label, text).
NOTICES = [
    ("mit", "released under the MIT license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "licensed under the Apache license version 2 0"),
    ("apache-2", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("gpl-2", "licensed under the GNU general public license version 2"),
    ("gpl-3", "licensed under the GNU general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the GNU general public license as published by the free software foundation"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the GNU lesser general public license"),
    ("mpl-2", "this source code form is subject to the terms of the Mozilla public license v 2 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-nc", "licensed under CC BY NC 4 0"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]


@dataclass(frozen=True)
class Template:
    """A notice: its label, its different words in the global order, and how many of them a block must hold."""

    label: str
    ranks: tuple[int, ...]
    needed: int
    phrase: tuple[int, ...] | None  # all its words in order, if they must follow one another

    @property
    def prefix(self) -> tuple[int, ...]:
        """The rarest words, of which a block that holds the template has at least one."""
        return self.ranks[:len(self.ranks) - self.needed + 1]


def _words(text: str) -> list[str]:
    return [word for part in WORDS.lists(lowered(text)) for word in part]


def _count(vocabulary: set[str]):
    """Task function: how often each word of the templates occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                for words in WORDS.lists(lowered(text)):
                    found.update(filter(vocabulary.__contains__, words))
        yield pa.record_batch([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])
    return count


class LicenseFinder:
    """Finds the templates that the blocks of a text hold, with the places of exact phrases."""

    def __init__(self, order: dict[str, int], notices: list[tuple[str, str]], phrases: dict[str, str], share: float):
        self.order, self.templates = order, []
        for label, text, exact in [*((l, t, False) for l, t in notices), *((l, t, True) for t, l in phrases.items())]:
            ranks = [order[w] for w in _words(text)]
            needed = len(set(ranks)) if exact else math.ceil(share * len(set(ranks)) - 1e-9)
            self.templates.append(Template(label, tuple(sorted(set(ranks))), needed, tuple(ranks) if exact else None))
        self.step = max(len(_words(text)) for text in [*phrases, *(t for _, t in notices)])  # a notice lies whole in one block
        self.starts: dict[int, list[int]] = {}  # rare word: templates that have it in their prefix
        for k, template in enumerate(self.templates):
            for rank in template.prefix:
                self.starts.setdefault(rank, []).append(k)
        self.rare = np.zeros(len(order) + 1, dtype=bool)
        self.rare[list(self.starts)] = True

    def ranks(self, text: str | None) -> np.ndarray:
        """The global rank of each word of a text; -1 where no template has the word."""
        get = self.order.get
        parts = [np.fromiter((get(w, -1) for w in words), dtype=np.int32, count=len(words)) for words in WORDS.lists(lowered(text))]
        return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int32)

    def find(self, ranks: np.ndarray) -> Iterator[tuple[Template, int, float, list[int]]]:
        """Each template that a block holds: the template, the block's first word, the share held and the phrase's places."""
        candidates: dict[int, set[int]] = {}
        for at in np.flatnonzero(self.rare[ranks]).tolist():
            for block in {max(at // self.step - 1, 0), at // self.step}:
                candidates.setdefault(block, set()).update(self.starts[int(ranks[at])])
        for block, wanted in sorted(candidates.items()):
            start = block * self.step
            words = ranks[start:start + 2 * self.step]
            held = np.unique(words[words >= 0]).tolist()
            place = {rank: k for k, rank in enumerate(held)}
            for template in (self.templates[k] for k in sorted(wanted)):
                if len(held) < template.needed:
                    continue
                first = next((k for k, rank in enumerate(template.ranks) if rank in place), None)
                if first is None or min(len(template.ranks) - first, len(held) - place[template.ranks[first]]) < template.needed:
                    continue
                common = sum(rank in place for rank in template.ranks)
                if common < template.needed:
                    continue
                places = []
                if template.phrase:
                    n = len(template.phrase)
                    places = [start + k for k in np.flatnonzero(words[:len(words) - n + 1] == template.phrase[0]).tolist()
                              if tuple(words[k:k + n].tolist()) == template.phrase]
                    if not places:
                        continue
                yield template, start, common / len(template.ranks), places


def license_finder(docs: DataFrame, notices: list[tuple[str, str]] | None = None, phrases: dict[str, str] | None = None,
                   share: float = 0.9) -> LicenseFinder:
    """A finder whose word order comes from the counts of the templates' words in all of `docs`."""
    notices, phrases = NOTICES if notices is None else notices, PHRASES if phrases is None else phrases
    vocabulary = {word for text in [*phrases, *(t for _, t in notices)] for word in _words(text)}
    counted = docs.select("text").mapInArrow(_count(vocabulary), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = {r["word"]: r["n"] for r in counted.collect()}  # at most the templates' vocabulary
    order = {word: rank for rank, word in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}
    return LicenseFinder(order, notices, phrases, share)


def license_blocks(docs: DataFrame, key: str = "doc_id", finder: LicenseFinder | None = None) -> DataFrame:
    """One row per block and template that it holds: the key, label, first_word and last_word of the block, share of the
    template's words, and places (where an exact phrase starts; empty for other templates). Words count from 0.

    Null and empty texts have no blocks. Repeated rows are reported each time, also under a null key.
    """
    finder = finder or license_finder(docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, rows = [], []
            for k, text in enumerate(batch.column("text").to_pylist()):
                ranks = finder.ranks(text)
                for template, start, held, places in finder.find(ranks):
                    at.append(k)
                    rows.append((template.label, start, min(start + 2 * finder.step, len(ranks)) - 1, held, places))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.record_batch([batch.column("key").take(pa.array(at, pa.int64())), *(
                pa.array(v, t) for v, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64()))))],
                names=[key, "label", "first_word", "last_word", "share", "places"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), "text").mapInArrow(
        scan, f"{key} {kind}, label string, first_word long, last_word long, share double, places array<long>")


def license_report(docs: DataFrame, key: str = "doc_id", finder: LicenseFinder | None = None) -> DataFrame:
    """Licenses named in each text, one row per row of `docs`.

    Returns the key, n_words, n_base (places of exact phrases), first_word and last_word (the first and last of these places,
    null without any), base_labels (of exact phrases), labels (of all templates) and score (the largest share of a template's words that
    one block holds; 0 if no template was found). Labels are sorted and joined with commas. Null texts count as empty.
    """
    finder = finder or license_finder(docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                ranks = finder.ranks(text)
                exact, labels, best = set(), set(), 0.0
                for template, _, held, places in finder.find(ranks):
                    exact.update((at, template.label) for at in places)
                    labels.add(template.label)
                    best = max(best, held)
                starts = [at for at, _ in exact]
                rows.append((len(ranks), len(exact), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted({label for _, label in exact})), ",".join(sorted(labels)), best))
            columns = list(zip(*rows)) or [()] * 7
            yield pa.record_batch([batch.column("key"), *(pa.array(v, t) for v, t in zip(
                columns, [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]))],
                names=[key, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), "text").mapInArrow(
        scan, f"{key} {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
