"""Reading raw tables under their declared schemas.

A raw table is addressed by a base location and a table name. Parquet is the
landed format: one folder or file per table. The declared schema is always
applied, so column pruning and predicate pushdown reach the Parquet scan and
a drifted file is caught at read time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.schemas import TABLE_SCHEMAS
from quarry.sources.store import modified_at, path_exists, snapshot_at


def table_path(spark: SparkSession, base: str, table: str) -> str:
    """Location of a landed table: ``<base>/<table>.parquet`` or ``<base>/<table>``, on any Hadoop file system."""
    candidate = os.path.join(base, f"{table}.parquet")
    return candidate if path_exists(spark, candidate) else os.path.join(base, table)


def read_table(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema.

    ``base`` is a folder of Parquet tables, or a namespace of published tables, of which the current version is read.
    """
    published = snapshot_at(spark, base.rstrip("/"))
    if table in published.tables:
        return published.read(table).select(*TABLE_SCHEMAS[table].names)
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(spark, base, table))


def read_tables(spark: SparkSession, base: str, *tables: str) -> list[DataFrame]:
    """Read several raw tables, in the order given."""
    return [read_table(spark, base, name) for name in tables]


def input_mark(spark: SparkSession, base: str, *tables: str) -> str:
    """Names the present state of some raw tables: their places and when they were last written."""
    paths = [table_path(spark, base, name) for name in tables]
    return " ".join(f"{path}@{modified_at(spark, path)}" for path in paths)
