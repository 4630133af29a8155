"""Sets of ids per day, stored as bitmaps, from which distinct counts of any range of days can be added up.

A distinct count of one day can't be added to another day's, but the sets themselves can be joined. Ids are cut into
buckets of 32,768 neighbours, and each day keeps one bitmap for every bucket that it has ids of. All counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_sets(events: DataFrame, date: str, key: str) -> DataFrame:
    """One row per date and bucket of ids: date, bucket, ids (a bitmap). ``key`` is a whole number; NULLs are left out."""
    return (events.where(F.col(key).isNotNull()).groupBy(F.col(date).alias("date"), F.bitmap_bucket_number(key).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("ids")))


def distinct_between(sets: DataFrame, start=None, end=None) -> DataFrame:
    """One row, ``ids``: how many different ids the days from ``start`` to ``end`` have, both inclusive; open ends allowed."""
    for bound, within in ((start, F.col("date") >= F.lit(start)), (end, F.col("date") <= F.lit(end))):
        if bound is not None:
            sets = sets.where(within)
    return (sets.groupBy("bucket").agg(F.bitmap_count(F.bitmap_or_agg("ids")).alias("ids"))
            .agg(F.coalesce(F.sum("ids"), F.lit(0)).cast("bigint").alias("ids")))


def active_counts(sets: DataFrame, ranges: dict[str, int], first_seen: str) -> DataFrame:
    """Per date with any id: different ids over the last days up to it, and ids never seen before.

    ``ranges`` maps a column name to its number of calendar days. Sets are joined within each bucket, so tasks share the
    work by bucket and none holds all ids. A bucket without ids on a date still counts there if it had some shortly before.
    """
    longest = max(ranges.values())
    in_bucket = Window.partitionBy("bucket").orderBy("day")
    day = F.datediff("date", F.lit("1970-01-01").cast("date"))
    gap_end = F.least(F.coalesce(F.lead("day").over(in_bucket) - 1, F.col("day") + longest - 1), F.col("day") + longest - 1)
    daily = (sets.withColumn("day", day).withColumn("gap_end", gap_end).withColumn("at", F.explode(F.sequence("day", "gap_end")))
             .select("bucket", F.col("at").alias("day"), F.when(F.col("at") == F.col("day"), F.col("ids")).alias("ids")))
    counts = {name: F.bitmap_count(F.bitmap_or_agg("ids").over(in_bucket.rangeBetween(1 - days, 0))) for name, days in ranges.items()}
    until_now = F.bitmap_count(F.bitmap_or_agg("ids").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    per_bucket = daily.select("bucket", "day", F.col("ids").isNotNull().alias("active"), *[c.alias(n) for n, c in counts.items()],
                              until_now.alias("until_now"))
    new = F.col("until_now") - F.coalesce(F.lag("until_now").over(in_bucket), F.lit(0))
    return (per_bucket.withColumn(first_seen, new).groupBy("day")
            .agg(F.bool_or("active").alias("active"), *[F.sum(c).cast("bigint").alias(c) for c in (*ranges, first_seen)]).where("active")
            .select(F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")).alias("date"), *ranges, first_seen))
