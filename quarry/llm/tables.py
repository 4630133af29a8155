"""Reading the document tables, dealing rows to folds, and staging intermediate tables."""

from __future__ import annotations

import atexit
import gc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_run_folder

#: Spark's setting that deletes a query's shuffle files on all executors as soon as the query ends.
_FREE_AT_END = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, base: str, name: str = "documents") -> DataFrame:
    """The Parquet table `name` under `base`, on any file system that Spark reads."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its key written as text, modulo `folds`."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def staged(df: DataFrame) -> DataFrame:
    """Write `df` to a fresh Parquet folder on shared storage and read it back.

    Later jobs start from the files, so a lost executor costs no recomputation of
    what came before. The folder is removed when this Python process ends.
    """
    return staged_folder(df)[0]


def staged_folder(df: DataFrame) -> tuple[DataFrame, str]:
    """As :func:`staged`, with the folder's path, for callers that remove it as soon as its rows have been used."""
    spark = df.sparkSession
    path = new_run_folder(spark, "staged")
    before = spark.conf.get(_FREE_AT_END, None)
    spark.conf.set(_FREE_AT_END, "true")  # later steps read the folder, so nobody needs the shuffle files again
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(_FREE_AT_END) if before is None else spark.conf.set(_FREE_AT_END, before)
    atexit.register(remove_folder, spark, path)
    return spark.read.schema(df.schema).parquet(path), path


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    It does so once their DataFrames are garbage-collected on the driver, which may take half an hour on a quiet heap.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made, unless the session has already ended."""
    if spark.sparkContext._jsc is None:
        return
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
