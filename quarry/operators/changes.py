"""Changed rows as pairs of old and new, and totals kept current by adding their difference.

A change is a row with a key and two structs, ``old`` and ``new``; an inserted row has no old side, a deleted one no new
side. Sums and counts of a table follow its changes without another look at the rows that stayed: subtract what
the old sides counted, add what the new sides count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(current: DataFrame, key: str, upserts: DataFrame | None = None, deletes: DataFrame | None = None) -> DataFrame:
    """What a batch changes in ``current``: key, old and new.

    ``upserts`` holds whole rows, ``deletes`` keys; a key in both is deleted. Rows that already are as the batch wants them are
    no changes, so a batch that was applied before gives none. Keys must be unique and non-null on each side.
    """
    columns = current.columns
    upserts = current.limit(0) if upserts is None else upserts.select(*columns)
    deletes = current.select(key).limit(0) if deletes is None else deletes.select(key)
    new = upserts.join(deletes, key, "left_anti").select(F.col(key).alias("new_key"), F.struct(*columns).alias("new"))
    old = (current.join(upserts.select(key).union(deletes).distinct(), key, "left_semi")
           .select(F.col(key).alias("old_key"), F.struct(*columns).alias("old")))
    return (old.join(new, F.col("old_key") == F.col("new_key"), "full").where(~F.col("old").eqNullSafe(F.col("new")))
            .select(F.coalesce("old_key", "new_key").alias(key), "old", "new"))


def side(changes: DataFrame, name: str) -> DataFrame:
    """The old or the new rows of some changes."""
    return changes.where(F.col(name).isNotNull()).select(f"{name}.*")


def applied(rows: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``rows`` as the changes leave them. They must hold every row that the changes replace or remove."""
    return rows.join(changes.select(key), key, "left_anti").select(*rows.columns).unionByName(side(changes, "new").select(*rows.columns))


def touched(changes: DataFrame, column: str) -> DataFrame:
    """The values of a column on either side of the changes."""
    return side(changes, "old").select(column).union(side(changes, "new").select(column)).where(F.col(column).isNotNull()).distinct()


def moved_totals(totals: DataFrame, keys: list[str], before: DataFrame, after: DataFrame, rows: str) -> DataFrame:
    """``totals`` with the measures of ``before`` subtracted and those of ``after`` added.

    All three have the same keys and additive measures. Groups whose ``rows`` measure comes to 0 have gone.
    """
    measures = [c for c in totals.columns if c not in keys]
    zero = {c: F.lit(0).cast(totals.schema[c].dataType) for c in measures}
    signed = [df.select(*keys, *[(F.coalesce(c, zero[c]) * sign).alias(c) for c in measures])
              for df, sign in ((totals, 1), (before, -1), (after, 1))]
    return (reduce(DataFrame.unionByName, signed).groupBy(*keys)
            .agg(*[F.sum(c).cast(totals.schema[c].dataType).alias(c) for c in measures]).where(F.col(rows) > 0)
            .select(*totals.columns))


def difference_counts(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """One row: rows_before, rows_added, rows_changed, rows_removed and rows_after, comparing rows by key (NULL equals NULL)."""
    row = F.struct(*[c for c in before.columns if c not in keys])
    both = (before.select(*keys, row.alias("old"), F.lit(None).cast(before.select(row).schema[0].dataType).alias("new"))
            .union(after.select(*keys, F.lit(None).cast(before.select(row).schema[0].dataType), row)))
    had, has = F.col("old").isNotNull(), F.col("new").isNotNull()
    return (both.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
            .agg(F.count_if(had).alias("rows_before"), F.count_if(~had).alias("rows_added"),
                 F.count_if(had & has & ~F.col("old").eqNullSafe(F.col("new"))).alias("rows_changed"),
                 F.count_if(~has).alias("rows_removed"), F.count_if(has).alias("rows_after")))
