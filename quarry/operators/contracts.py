"""Holding landed rows to their table's load contract.

The operational database declares NOT NULL columns, a primary key and a
maximum text length; a Parquet or CSV landing enforces none of them. This
operator finds every breach, splits the rows into clean and quarantined
ones, and reports one row per violating row, rule and column.

Plan: one aggregate finds the key values held more than once (partial
aggregation absorbs a hot key before the shuffle); the rows are then
left-joined to those few repeated keys, and a single projection evaluates
every rule into an array of violations, so a table is read twice in total
whatever the number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.schemas import LoadContract


def _violation(condition: Column, column: str, rule: str) -> Column:
    return F.when(condition, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))


def flag_violations(df: DataFrame, contract: LoadContract) -> DataFrame:
    """``df`` plus ``violations``: an array of (column_name, rule) the row breaks, empty if clean."""
    key = contract.key
    repeated = (df.where(F.col(key).isNotNull()).groupBy(key).count()
                .where(F.col("count") > 1)
                .select(F.col(key).alias("__repeated_key"), F.lit(True).alias("__repeated")))
    joined = df.join(repeated, F.col(key) == F.col("__repeated_key"), "left")
    checks = []
    for field in df.schema.fields:
        name = field.name
        if name not in contract.nullable:
            checks.append(_violation(F.col(name).isNull(), name, "not_null"))
        if isinstance(field.dataType, T.StringType):
            checks.append(_violation(F.char_length(F.col(name)) > contract.max_text, name, "max_length"))
    checks.append(_violation(F.col("__repeated").isNotNull(), key, "primary_key"))
    found = F.filter(F.array(*checks), lambda v: v.isNotNull())
    return joined.select(*[F.col(c) for c in df.columns], found.alias("violations"))


def violation_report(flagged: DataFrame, contract: LoadContract) -> DataFrame:
    """One row per violating row and broken rule: table_name, row_key, column_name, rule."""
    return (flagged.where(F.size("violations") > 0)
            .select(F.col(contract.key).cast("bigint").alias("row_key"), F.explode("violations").alias("v"))
            .select(F.lit(contract.table).alias("table_name"), "row_key", "v.column_name", "v.rule"))


def split_clean(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows without the flag column, quarantined rows with their violations)."""
    clean = flagged.where(F.size("violations") == 0).drop("violations")
    quarantined = flagged.where(F.size("violations") > 0)
    return clean, quarantined
