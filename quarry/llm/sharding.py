"""Byte-limited shards by extendible hashing.

Rows are hashed; a directory of hash prefixes says which shard a row belongs to.
It starts as one bucket for everything. A bucket over the byte limit splits on its
next hash bit, and only such buckets do, so later growth moves few rows. Sizes are
summed per hash cell before any split is decided, so the work per split does not
depend on how many rows a bucket holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import staged

#: Hash bits resolved by one pass over the row sizes.
BITS = 12
PASSES = 5


def _prefix(bits: int | Column) -> Column:
    """The hash's first `bits` bits as a string of 0 and 1."""
    return F.substring("bits", 1, bits) if isinstance(bits, int) else F.col("bits").substr(F.lit(1), bits)


def shard_directory(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Shards for rows of (`bits`, `n_bytes`): `cell` (a prefix that rows match), `shard`, `shard_bytes`."""
    levels, waiting, after = [], sizes, 0
    for k in range(PASSES):
        depth = after + BITS
        cells = staged(waiting.groupBy(_prefix(depth).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n")))
        buckets = (cells.select(F.explode(F.sequence(F.lit(after), F.lit(depth))).alias("depth"), "cell", "n_bytes", "n")
                   .groupBy(F.col("cell").substr(F.lit(1), F.col("depth")).alias("shard"), "depth")
                   .agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n").alias("n"))
                   .where((F.col("shard_bytes") <= max_bytes) | (F.col("n") == 1) | F.lit(k == PASSES - 1) & (F.col("depth") == depth)))
        spread = cells.select("cell", F.explode(F.sequence(F.lit(after), F.lit(depth))).alias("depth"))
        placed = staged(spread.withColumn("shard", F.col("cell").substr(F.lit(1), F.col("depth")))
                        .join(buckets.drop("n"), ["shard", "depth"])
                        .groupBy("cell").agg(F.min(F.struct("depth", "shard", "shard_bytes")).alias("s"))
                        .select("cell", "s.shard", "s.shard_bytes"))
        levels.append(placed)
        crowded = cells.join(placed, "cell", "left_anti")
        if crowded.isEmpty():
            break
        waiting = waiting.withColumn("cell", _prefix(depth)).join(crowded, "cell", "left_semi").drop("cell")
        after = depth
    return reduce(DataFrame.union, levels)


def assign_shards(documents: DataFrame, max_bytes: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every document a shard of at most `max_bytes` of UTF-8 text.

    Returns `key`, `n_bytes`, `shard` (the hash prefix as 0s and 1s; empty when
    everything fits in one) and `shard_bytes`. A null text has 0 bytes. A document
    larger than the limit gets a shard that is over the limit, as do rows that
    agree in both key and text, since no hash bit tells them apart.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    hashed = F.lpad(F.bin(F.xxhash64(F.col(key), F.col(text))), 64, "0")
    sizes = staged(documents.select(F.col(key), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                                    hashed.alias("bits")))
    directory = staged(shard_directory(sizes, max_bytes))
    depths = sorted(r[0] for r in directory.select(F.length("cell")).distinct().collect())
    cells = F.array(*[_prefix(d) for d in depths]) if depths else F.array(F.lit(""))
    rows = sizes.select(key, "n_bytes", F.explode(cells).alias("cell")) if len(depths) > 1 else sizes.select(
        key, "n_bytes", cells[0].alias("cell"))
    return rows.join(directory, "cell").select(key, "n_bytes", "shard", "shard_bytes")


def write_shards(documents: DataFrame, path: str, max_bytes: int, key: str = "doc_id") -> DataFrame:
    """Write the documents to one folder for each shard under `path`; returns the assignment. Keys must be unique."""
    shards = staged(assign_shards(documents, max_bytes, key))
    (documents.join(shards.select(key, F.concat(F.lit("s"), F.col("shard")).alias("shard")), key)
     .repartition("shard").write.partitionBy("shard").parquet(path))
    return shards
