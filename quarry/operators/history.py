"""Keeping every version of a table's rows over successive full loads.

The history is a Parquet table partitioned by `valid_to`. Current versions lie in the partition without a date, versions that
a load ended in the partition of that load's date. A load rewrites only these two, however long the history is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.merge import partition_folder
from quarry.session import checkpoint_root
from quarry.sources.store import path_exists


def read_history(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """All versions: the columns of `schema`, `valid_from` and `valid_to` (NULL while current)."""
    versions = T.StructType([*schema.fields, T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())])
    if not path_exists(spark, location):
        return spark.createDataFrame([], versions)
    return spark.read.schema(versions).parquet(location)


def extend_history(location: str, load: DataFrame, key: str, loaded_on: dt.date) -> DataFrame:
    """Take a full load into the history at `location` and return the history.

    A version ends when a load lacks its row or has other values for it; NULL equals NULL. A row that
    returns after a gap starts a new version. `key` must be unique and non-null in each load, and loads come in the order of
    their dates. Taking in the latest load again changes nothing, also after a run that stopped midway:
    ended versions are written before the current ones.
    """
    spark, columns = load.sparkSession, load.columns
    history = read_history(spark, location, load.schema)
    day = F.lit(loaded_on).cast("date")
    if history.where((F.col("valid_from") > day) | (F.col("valid_to") > day)).limit(1).count():
        raise ValueError(f"the history already holds a load later than {loaded_on}")
    old = history.where(F.col("valid_to").isNull()).select(F.col(key).alias("old_key"), F.struct(*columns).alias("old"), "valid_from")
    new = load.select(F.col(key).alias("new_key"), F.struct(*columns).alias("new"))
    checkpoint_root(spark)
    both = (old.join(new, F.col("old_key") == F.col("new_key"), "full")
            .withColumn("same", F.col("old").eqNullSafe(F.col("new"))).checkpoint())
    ended = (both.where(F.col("old").isNotNull() & ~F.col("same") & (F.col("valid_from") < day)).select("old.*", "valid_from")
             .union(history.where(F.col("valid_to") == day).drop("valid_to")).distinct().checkpoint())
    current = both.where(F.col("new").isNotNull()).select("new.*", F.when(F.col("same"), F.col("valid_from")).otherwise(day).alias("valid_from"))
    if not ended.isEmpty():
        ended.write.mode("overwrite").parquet(f"{location}/{partition_folder(spark, 'valid_to', loaded_on)}")
    current.write.mode("overwrite").parquet(f"{location}/{partition_folder(spark, 'valid_to', None)}")
    return read_history(spark, location, load.schema)
