"""Exact top-k inner-product search over a pivot-distance index.

Component values become integers, so scores are exact. One more coordinate gives all
vectors the same length, which turns "largest inner product" into "smallest
distance". Each vector is keyed by its nearest pivot and its distance to it;
neighbours in that order form annuli around the pivots. A query visits annuli
from the nearest outwards and stops once the triangle inequality rules out every
annulus that is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import staged

ANNULUS = 1024       # vectors looked at together
QUERY_BLOCK = 4096   # queries sent to the tasks at once
SAMPLE = 1024        # vectors from which pivots and first score bounds come


def whole_components(vector: str, scale: int) -> Column:
    """The vector with each component x as floor(scale * x); null if any component is null or not finite."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(rows: list, size: int) -> np.ndarray:
    """Vectors as float rows, which hold these integers exactly; shorter ones are filled with zeros."""
    out = np.zeros((len(rows), size))
    for k, row in enumerate(rows):
        out[k, :len(row)] = row
    return out


def _column_matrix(column: pa.Array, size: int) -> np.ndarray:
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy().astype(np.float64)
    if len(lengths) and (lengths == size).all():
        return values.reshape(-1, size)
    return _matrix(np.split(values, np.cumsum(lengths)[:-1]), size)


def _distances(vectors: np.ndarray, lift: np.ndarray, pivots: np.ndarray, pivot_lift: np.ndarray) -> np.ndarray:
    """Distances to the pivots, the added coordinate included."""
    squares = ((vectors ** 2).sum(1) + lift ** 2)[:, None] + (pivots ** 2).sum(1) + pivot_lift ** 2
    return np.sqrt(np.maximum(squares - 2 * (vectors @ pivots.T + lift[:, None] * pivot_lift), 0))


class Best:
    """The k best (score, id) of each query so far; ties go to the smaller id."""

    def __init__(self, floor: np.ndarray, k: int):
        self.k, self.floor = k, floor.astype(np.float64).copy()
        self.query = np.zeros(0, np.int64)
        self.score, self.id = np.zeros(0), np.zeros(0, np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        full = rank == self.k - 1
        self.floor[query[full]] = np.maximum(self.floor[query[full]], score[full])
        kept = rank < self.k
        self.query, self.score, self.id = query[kept], score[kept], ids[kept]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
          scale: int = 256, pivots: int = 64) -> DataFrame:
    """For each query row its `k` rows of highest inner product: query_id, rank (from 1), `key`, score.

    `is_query` picks the queries among the rows; a query is no candidate of its own.
    Fewer than `k` other rows: all of them. Ties go to the smaller id. Rows
    whose vector is null, or holds a null or non-finite component, take no part. Vectors
    of unequal length are compared over the components they share. Keys must be
    unique. Scores are exact while they stay below 2**53.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col(key).cast("long").alias("id"), whole_components(vector, scale).alias("v"),
                           F.coalesce(is_query, F.lit(False)).alias("is_query")).where("v is not null and id is not null"))
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    span = rows.agg(F.max(square).alias("square"), F.max(F.size("v")).alias("size"), F.count_if("is_query").alias("queries")).first()
    out = "query_id long, id long, score long"
    if not span["queries"]:
        return _ranked(spark.createDataFrame([], out), k, key)
    size, top = span["size"], float(span["square"])
    sample = rows.select("id", "v").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    sample_id, sample_v = np.array([r["id"] for r in sample]), _matrix([r["v"] for r in sample], size)
    centre = np.unique(sample_v, axis=0)
    centre = centre[np.random.default_rng(1).permutation(len(centre))[:pivots]]
    centre_lift = np.sqrt(np.maximum(top - (centre ** 2).sum(1), 0))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _column_matrix(batch.column(1), size)
            away = _distances(v, np.sqrt(np.maximum(top - (v ** 2).sum(1), 0)), centre, centre_lift)
            near = away.argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.astype(np.int32)),
                                              pa.array(away[np.arange(len(v)), near])], ["id", "v", "pivot", "away"])

    index = staged(rows.select("id", "v").mapInArrow(keyed, "id long, v array<long>, pivot int, away double")
                   .repartitionByRange("pivot", "away", "id").sortWithinPartitions("pivot", "away", "id"))

    def searcher(ids: np.ndarray, wanted: np.ndarray):
        first = sample_v @ wanted.T
        first[sample_id[:, None] == ids] = -np.inf
        floor = np.sort(first, 0)[-k] if len(sample_id) > k else np.full(len(ids), -np.inf)
        sent = spark.sparkContext.broadcast((ids, wanted, floor))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, wanted, floor = sent.value
            away = _distances(wanted, np.zeros(len(ids)), centre, centre_lift)
            length, best = (wanted ** 2).sum(1), Best(floor, k)
            for batch in batches:
                _search_annuli(batch, size, ids, wanted, length, away, top, best)
            yield pa.RecordBatch.from_arrays([pa.array(ids[best.query]), pa.array(best.id), pa.array(best.score.astype(np.int64))],
                                             ["query_id", "id", "score"])
        return search

    blocks = -(-span["queries"] // QUERY_BLOCK)
    asked = rows.where("is_query").select("id", "v", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    found = []
    for block in range(blocks):
        part = asked.where(F.col("block") == block).collect()
        if part:
            search = searcher(np.array([r["id"] for r in part]), _matrix([r["v"] for r in part], size))
            found.append(index.mapInArrow(search, out))
    return _ranked(reduce(DataFrame.union, found), k, key)


def _search_annuli(batch: pa.RecordBatch, size: int, ids: np.ndarray, wanted: np.ndarray, length: np.ndarray,
                   away: np.ndarray, top: float, best: Best) -> None:
    """Visit a batch's annuli for every query, the nearest first, while the bound allows a better score."""
    own = batch.column(0).to_numpy()
    pivot, ring = batch.column(2).to_numpy(), batch.column(3).to_numpy()
    v = _column_matrix(batch.column(1), size)
    turns = np.flatnonzero(np.diff(pivot)) + 1
    edges = np.unique(np.concatenate((np.arange(0, len(own), ANNULUS), turns, [len(own)])))
    lo, hi, centre = ring[edges[:-1]], ring[edges[1:] - 1], pivot[edges[:-1]]
    gap = np.maximum(np.maximum(lo - away[:, centre], away[:, centre] - hi), 0)
    bound = (length[:, None] + top - gap ** 2) / 2 + 1e-6 * (top + length[:, None]) + 1e-3
    order = np.argsort(-bound, 1, kind="stable")
    for turn in range(order.shape[1]):
        ring_of = order[:, turn]
        open_ = np.flatnonzero(bound[np.arange(len(ids)), ring_of] >= best.floor)
        if not len(open_):
            break
        for annulus in np.unique(ring_of[open_]):
            asking = open_[ring_of[open_] == annulus]
            part = slice(edges[annulus], edges[annulus + 1])
            score = wanted[asking] @ v[part].T
            hit, at = np.nonzero((score >= best.floor[asking][:, None]) & (own[part] != ids[asking][:, None]))
            best.add(asking[hit], score[hit, at], own[part][at])


def _ranked(found: DataFrame, k: int, key: str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", place).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
