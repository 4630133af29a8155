"""Files clustered by two or more columns at once, so that a filter on any of them skips most files.

Sorting by one column first leaves the values of the second spread over all files. Here each column's values are cut
into ranges of about equally many rows, and the bits of the range numbers are interleaved (a Z-order): rows that are close in every
column share a file, whose smallest and largest values then rule it out for most filters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _rank(df: DataFrame, name: str) -> Column:
    """A whole number that orders a column's values; texts are told apart by their first seven bytes only."""
    kind = df.schema[name].dataType
    if isinstance(kind, T.StringType):
        start = F.rpad(F.hex(F.substring(F.encode(name, "UTF-8"), 1, 7)), 14, "0")
        return F.conv(start, 16, 10).cast("bigint")
    if isinstance(kind, T.DateType):
        return F.datediff(name, F.lit("1970-01-01").cast("date")).cast("bigint")
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_seconds(F.col(name).cast("timestamp"))
    return F.floor(name).cast("bigint")


def clustered(df: DataFrame, columns: list[str], files: int, bits: int = 6, limits_from: DataFrame | None = None) -> DataFrame:
    """``df`` in ``files`` partitions of about equal size, clustered by all of ``columns``; NULLs come first.

    ``bits`` sets how finely each column is cut (2 to that power ranges). The range limits come from approximate
    percentiles of all rows and only affect which file a row lands in. ``limits_from`` names a table with about the same values in these
    columns, if ``df`` is costly to compute twice.
    """
    ranks = {f"_rank_{k}": _rank(df, name) for k, name in enumerate(columns)}
    ranked = df.withColumns(ranks)
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    values = ranked if limits_from is None else limits_from.withColumns(ranks)
    limits = values.agg(*[F.percentile_approx(name, shares, 1000).alias(name) for name in ranks]).first()
    place = []
    for nth, name in enumerate(ranks):
        cuts = sorted(set(limits[name] or []))
        number = F.coalesce(F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda cut: cut <= F.col(name))), F.lit(0)) if cuts else F.lit(0)
        number = F.when(F.col(name).isNull(), 0).otherwise(number).cast("bigint")
        # Spread distinct ranges over the full width, so that columns of few values count as much as others.
        number = F.floor(number * ((1 << bits) - 1) / max(len(cuts), 1)).cast("bigint")
        place += [F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)), bit * len(columns) + nth) for bit in range(bits)]
    curve = reduce(Column.bitwiseOR, place)
    return (ranked.withColumn("_curve", curve).repartitionByRange(files, "_curve", *ranks).sortWithinPartitions("_curve", *columns)
            .drop("_curve", *ranks))
