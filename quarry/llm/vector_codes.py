"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are learned from all vectors by Lloyd's rounds in whole numbers: assign every part to its nearest entry, then move
each entry to the mean of its parts. Late rounds move few entries. A part whose own entry stayed where it was keeps its
stored distance, which is still exact, and is compared only with the entries that moved; all other parts are compared with all
entries. The result is the same as comparing all with all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.nearest import whole_components
from quarry.llm.tables import remove_folder, staged_folder

_LARGEST = 1 << 27  # of a component as a whole number; sums of squares stay exact in 64 bits
_STATE = "id long, label {label}, v array<long>, codes array<int>, away array<long>"
_ROWS = 4096  # vectors compared at once


def nearest_entries(parts: np.ndarray, codebook: np.ndarray, codes: np.ndarray | None, away: np.ndarray | None,
                    moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each part's nearest entry; ties go to the lower number.

    `parts` is (vectors, positions, width), `codebook` (positions, entries, width). `codes` and `away` are the last round's result,
    `moved` (positions, entries) tells which entries have changed since.
    """
    n, positions, _ = parts.shape
    new_codes = np.zeros((n, positions), dtype=np.int64)
    new_away = np.zeros((n, positions), dtype=np.int64)
    for k in range(positions):
        kept = np.zeros(n, dtype=bool) if codes is None else ~moved[k][codes[:, k]]
        active = np.flatnonzero(moved[k])
        rest = np.flatnonzero(~kept)
        if len(rest):
            distances = ((parts[rest, k, None, :] - codebook[k]) ** 2).sum(-1)
            new_codes[rest, k] = distances.argmin(1)
            new_away[rest, k] = distances.min(1)
        kept = np.flatnonzero(kept)
        if len(kept):
            best, at = away[kept, k].copy(), codes[kept, k].copy()
            for entry in active:
                distance = ((parts[kept, k] - codebook[k, entry]) ** 2).sum(-1)
                better = (distance < best) | ((distance == best) & (entry < at))
                best[better], at[better] = distance[better], entry
            new_codes[kept, k], new_away[kept, k] = at, best
    return new_codes, new_away


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column, all of whose lists have `width` values, as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(values) != len(column) * width or (np.diff(column.offsets.to_numpy()) != width).any():
        raise ValueError("all vectors must have the same number of components")
    return values.reshape(len(column), width)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1],
                                    pa.array(matrix.reshape(-1), kind))


def _assign(codebook: np.ndarray, moved: np.ndarray):
    """Task function: give every vector its nearest entries in `codebook`."""
    positions, _, width = codebook.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), _ROWS):
                batch = whole.slice(start, _ROWS)
                parts = _matrix(batch.column("v"), positions * width).reshape(len(batch), positions, width)
                if len(parts) and max(int(parts.max(initial=0)), -int(parts.min(initial=0))) > _LARGEST:
                    raise ValueError(f"vector components must lie within {_LARGEST} units of the scale")
                known = "codes" in batch.schema.names
                codes, away = nearest_entries(parts, codebook, _matrix(batch.column("codes"), positions) if known else None,
                                              _matrix(batch.column("away"), positions) if known else None, moved)
                yield pa.record_batch([batch.column("id"), batch.column("label"), batch.column("v"), _lists(codes, pa.int32()),
                                       _lists(away, pa.int64())], names=["id", "label", "v", "codes", "away"])
    return assign


def _sums(positions: int, entries: int, width: int):
    """Task function: number and componentwise sum of the parts of each entry, one row per entry."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((positions, entries), dtype=np.int64), np.zeros((positions, entries, width), dtype=np.int64)
        for batch in batches:
            parts = _matrix(batch.column("v"), positions * width).reshape(len(batch), positions, width)
            codes = _matrix(batch.column("codes"), positions)
            for k in range(positions):
                for entry in range(entries):
                    mine = codes[:, k] == entry
                    counts[k, entry] += int(mine.sum())
                    sums[k, entry] += parts[mine, k].sum(0)
        place = np.argwhere(counts > 0)
        yield pa.record_batch([pa.array(place[:, 0], pa.int32()), pa.array(place[:, 1], pa.int32()), pa.array(counts[counts > 0], pa.int64()),
                               _lists(sums[counts > 0].reshape(len(place), width), pa.int64())], names=["position", "entry", "n", "sums"])
    return add_up


def compress_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                     scale: int = 4096, positions: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """Code every vector by its parts' nearest codebook entries, with codebooks learned from all vectors.

    Components become floor(scale * x). Vectors are cut into `positions` equal parts, each with a codebook of its own, which starts
    from the `entries` vectors of smallest key and is moved `rounds` times. An entry without parts stays where it is.

    Returns the key, code (two hex digits a part), error (squared distances added over the parts), label_error (error added over the rows
    with the same label; nulls are one label) and codebooks_sha256 (of all entries' components as text). Vectors that are null or
    hold null or non-finite components are left out. Repeated rows count each time. Fewer vectors than entries make smaller codebooks;
    no vector at all gives no rows. Vectors of different lengths, or of a length that `positions` doesn't divide, raise an error.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[label].dataType.simpleString()
    rows = (vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), whole_components(vector, scale).alias("v"))
            .where(F.col("v").isNotNull()))
    first = rows.orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).select("v").collect()
    result = f"{key} {vectors.schema[key].dataType.simpleString()}, code string, error long, label_error long, codebooks_sha256 string"
    if not first:
        return spark.createDataFrame([], result)
    length = len(first[0]["v"])
    if length % positions or any(len(r["v"]) != length for r in first):
        raise ValueError(f"vectors must have one length, a multiple of {positions}")
    width = length // positions
    codebook = np.array([r["v"] for r in first], dtype=np.int64).reshape(len(first), positions, width).transpose(1, 0, 2)
    moved = np.ones(codebook.shape[:2], dtype=bool)
    state, before = rows, None
    for step in range(rounds + 1):
        state, folder = staged_folder(state.mapInArrow(_assign(codebook, moved), _STATE.format(label=kind)))
        if before:
            remove_folder(spark, before)
        before = folder
        if step == rounds:
            break
        totals = (state.select("v", "codes").mapInArrow(_sums(*codebook.shape), "position int, entry int, n long, sums array<long>")
                  .select("position", "entry", "n", F.posexplode("sums").alias("at", "part"))
                  .groupBy("position", "entry", "at").agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total")))
        new = codebook.copy()
        for r in totals.collect():  # one row per component of the codebooks
            new[r["position"], r["entry"], r["at"]] = int(r["total"]) // r["n"]
        moved, codebook = (new != codebook).any(-1), new

    digest = hashlib.sha256(",".join(map(str, codebook.reshape(-1).tolist())).encode()).hexdigest()
    coded = state.select("id", "label", F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
                         F.aggregate("away", F.lit(0).cast("long"), lambda a, b: a + b).alias("error"))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("id").alias(key), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
