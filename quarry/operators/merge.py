"""Upserting rows into a partitioned Parquet table by key.

Plain Parquet has no MERGE, so an upsert rewrites only the partitions the
new rows fall into or leave: their current rows minus the keys being replaced, plus
the new rows, written with dynamic partition overwrite. Partitions the
update does not touch are neither read nor written.

The new contents of the touched partitions are checkpointed to reliable
storage before the overwrite starts, so the write never reads files it is
replacing and a lost executor recomputes from the checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def read_if_exists(spark: SparkSession, location: str) -> DataFrame | None:
    try:
        return spark.read.parquet(location)
    except AnalysisException:
        return None


def write_partitions(df: DataFrame, location: str, partition_by: str) -> None:
    """Overwrite only the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(location))


def merge_into(spark: SparkSession, location: str, updates: DataFrame, key: str | list[str],
               partition_by: str) -> None:
    """Upsert ``updates`` into the table at ``location`` by ``key``.

    Matched rows are replaced, new keys inserted, nothing deleted. ``updates``
    must hold one row per key. A row may move to another partition: the partitions that hold
    the updated keys now are rewritten along with those of the new rows, and only these
    are read whole. Merging the same updates twice leaves the same table.
    """
    keys = [key] if isinstance(key, str) else list(key)
    current = read_if_exists(spark, location)
    if current is None:
        write_partitions(updates, location, partition_by)
        return
    left = [r[0] for r in current.join(updates.select(*keys), keys, "left_semi").select(partition_by).distinct().collect()]
    entered = [r[0] for r in updates.select(partition_by).distinct().collect()]
    touched = {*left, *entered}
    within = F.col(partition_by).isin(*[v for v in touched if v is not None])
    if None in touched:
        within |= F.col(partition_by).isNull()
    checkpoint_root(spark)
    kept = current.where(within).join(updates.select(*keys), keys, "left_anti")
    content = kept.unionByName(updates.select(*current.columns)).checkpoint(eager=True)
    write_partitions(content, location, partition_by)
    filled = {r[0] for r in content.select(partition_by).distinct().collect()}
    for value in touched - filled:  # every row moved out, so no new file replaced the old ones
        content.drop(partition_by).limit(0).write.mode("overwrite").parquet(
            f"{location}/{partition_folder(spark, partition_by, value)}")


def partition_folder(spark: SparkSession, column: str, value: object) -> str:
    """Folder name of one partition value, escaped as Spark writes it."""
    catalog = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return catalog.getPartitionPathString(column, None if value is None else str(value))


def read_merged(spark: SparkSession, location: str, columns: list[str]) -> DataFrame:
    """The merged table with its columns in the given order."""
    return spark.read.parquet(location).select(*[F.col(c) for c in columns])
