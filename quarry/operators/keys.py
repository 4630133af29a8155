"""Dense surrogate keys without funnelling rows through one task.

A plain ``row_number()`` over an unpartitioned window moves every row into a
single partition. Instead, rows are numbered inside each partition and every
partition is shifted by the number of rows in the partitions before it:

1. (ordered keys only) range-partition on the ordering and sort inside each
   partition, so partition order is global order;
2. tag each row with its partition and its position in the partition, and
   cut the lineage with a reliable checkpoint so a recomputed partition
   cannot come back with other positions;
3. count rows per partition (one row per partition, so the offsets table is
   bounded by the partition count and safe to broadcast);
4. key = rows before the partition + position + 1.

The keys are exactly 1..N whatever the data's skew: range bounds are drawn
from a sample of the full ordering (unique keys split evenly) and the
unordered form never shuffles at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

_PART = "__key_part"
_ROW = "__key_row"


def dense_key(df: DataFrame, name: str, order_by: list[str | Column] | None = None,
              partitions: int | None = None, first: bool = True) -> DataFrame:
    """Add ``name`` numbering the rows 1..N.

    With ``order_by`` the numbering follows that ordering, which must be a
    total order for the result to be fully determined. Without it the
    numbering follows the input's partitions and is open, but still dense.
    ``first`` places the key column first, otherwise last.
    """
    spark = df.sparkSession
    columns = df.columns
    if order_by:
        n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    checkpoint_root(spark)
    tagged = (df.withColumn(_PART, F.spark_partition_id())
              .withColumn(_ROW, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy(_PART).agg(F.count("*").alias("n"), F.min(_ROW).alias("first_row"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, "first_row",
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"))
    key = (F.col("rows_before") + (F.col(_ROW) - F.col("first_row")) + 1).alias(name)
    keyed = tagged.join(F.broadcast(offsets), _PART)
    ordered = [key, *columns] if first else [*columns, key]
    return keyed.select(*ordered)


def extend_keyed(stored: DataFrame | None, load: DataFrame, name: str) -> DataFrame:
    """The rows of a full load that ``stored`` doesn't have yet, keyed by ``name`` from its highest key on without gaps.

    ``stored`` holds the rows taken in so far with their keys (and maybe more columns), or is None at the first load. Equal rows
    are told apart by their number only: a row that the load holds three times and ``stored`` once is new twice. Rows
    that a later load lacks stay stored. Copies are counted before any shuffle, so a row repeated very often is cheap.
    """
    columns, first = load.columns, 0
    counted = load.withColumn(_ROW, F.lit(1))
    if stored is not None:
        first = stored.agg(F.max(name)).first()[0] or 0
        counted = counted.union(stored.select(*columns).withColumn(_ROW, F.lit(-1)))
    new = (counted.groupBy(*columns).agg(F.sum(_ROW).alias(_ROW)).where(F.col(_ROW) > 0)
           .withColumn(_ROW, F.explode(F.sequence(F.lit(1), F.col(_ROW).cast("int")))).select(*columns))
    return dense_key(new, name).withColumn(name, F.col(name) + F.lit(first).cast("bigint"))
