"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RANGE = 1 << 40


def label_counts(rows: DataFrame, label: str) -> dict:
    """Rows per label value (nulls left out). Labels are a small closed set."""
    counted = rows.where(F.col(label).isNotNull()).groupBy(label).count()
    return {r[label]: r["count"] for r in sorted(counted.collect(), key=lambda r: str(r[label]))}


def balanced_sample(rows: DataFrame, label: str, key: str, counts: dict, per_label: int) -> DataFrame:
    """About `per_label` rows of each label, or all where there are fewer.

    A row is drawn when the hash of its key falls under its label's share, so
    the draw is spread over the whole table, repeats on every run and needs no sort.
    """
    draw = F.pmod(F.xxhash64(F.col(key)), F.lit(_RANGE))
    share: Column = F.lit(0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(min(_RANGE, _RANGE * per_label // max(n, 1)))).otherwise(share)
    return rows.where(F.col(label).isNotNull() & (draw < share))


def excerpts(text: str, width: int, count: int) -> Column:
    """`count` excerpts of `width` characters spread evenly over a text (the text itself if shorter)."""
    room = F.greatest(F.length(text) - width, F.lit(0))
    starts = F.array_distinct(F.transform(F.sequence(F.lit(0), F.lit(count - 1)),
                                          lambda i: (room * i / max(count - 1, 1)).cast("int") + 1))
    return F.transform(starts, lambda at: F.substring(F.col(text), at, F.lit(width)))
