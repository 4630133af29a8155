"""Data-quality checks: each returns its violations; empty means it passes.

Single checks (``unique_violations`` and friends) return the offending rows
or values so they can be inspected or quarantined. A suite of checks is run
by :func:`check_report`, which folds every row-level check of one model into
a single aggregate (one scan per model), runs uniqueness as a grouped count
and relationships as an anti join against the parent's distinct keys, and
returns one row per check with its failure count.

NULL passes every check except ``not_null``; bounds are inclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


# --- single checks -------------------------------------------------------------

def unique_violations(df: DataFrame, column: str, count_name: str = "n_records") -> DataFrame:
    """Each non-NULL value of ``column`` held by two or more rows, with its row count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count("*").alias(count_name))
            .where(F.col(count_name) > 1))


def not_null_condition(column: str) -> Column:
    return F.col(column).isNull()


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(not_null_condition(column))


def accepted_values_condition(column: str, values) -> Column:
    c = F.col(column)
    return c.isNotNull() & ~c.isin(*values)


def accepted_values_violations(df: DataFrame, column: str, values) -> DataFrame:
    """Rows whose non-NULL ``column`` is not exactly one of ``values``."""
    return df.where(accepted_values_condition(column, values))


def between_condition(column: str, low, high) -> Column:
    c = F.col(column)
    return c.isNotNull() & ((c < F.lit(low)) | (c > F.lit(high)))


def between_violations(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows whose non-NULL ``column`` lies outside ``[low, high]``."""
    return df.where(between_condition(column, low, high))


def relationship_violations(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ``field_name`` exactly.

    The parent side is reduced to its distinct keys first, so a parent with
    many rows per key cannot multiply the anti join's work, and settled on shared storage, so
    that adaptive execution can split the partition of a hot child key.
    """
    checkpoint_root(parent.sparkSession)
    keys = parent.select(F.col(field_name).alias("__parent_key")).where(F.col("__parent_key").isNotNull()).distinct().checkpoint()
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("__parent_key"), "left_anti"))


def row_count_violation(df: DataFrame, low: int, high: int) -> DataFrame:
    """One row holding the row count when it lies outside ``[low, high]``; else none."""
    return (df.agg(F.count("*").alias("row_count"))
            .where((F.col("row_count") < low) | (F.col("row_count") > high)))


def revenue_sign_condition() -> Column:
    return F.col("price_usd") < 0


def revenue_sign_violations(orders: DataFrame) -> DataFrame:
    """Orders priced below zero (zero passes)."""
    return orders.where(revenue_sign_condition()).select("order_id", "price_usd")


#: Accepted day parts of a forecast slot: day and night.
DAY_PARTS = ("d", "n")


def day_part_condition() -> Column:
    return accepted_values_condition("parte_dia", DAY_PARTS)


def day_part_violations(wide_forecast: DataFrame) -> DataFrame:
    """Whole forecast rows whose day part is neither ``d`` nor ``n``."""
    return wide_forecast.where(day_part_condition())


def temperature_order_condition() -> Column:
    return F.col("temp_min_c") > F.col("temp_max_c")


def temperature_order_violations(wide_forecast: DataFrame) -> DataFrame:
    """Whole forecast rows whose minimum temperature exceeds the maximum."""
    return wide_forecast.where(temperature_order_condition())


def repository_format_condition() -> Column:
    return (F.col("repositorio_propietario") == "") | (F.col("repositorio_nombre") == "")


def repository_format_violations(wide_activity: DataFrame) -> DataFrame:
    """Whole star rows whose repository owner or name is empty."""
    return wide_activity.where(repository_format_condition())


# --- suites ----------------------------------------------------------------------

@dataclass(frozen=True)
class Check:
    """One declared check of a model.

    ``kind`` is one of ``unique``, ``not_null``, ``accepted_values``,
    ``between``, ``row_count``, ``relationship`` or a row condition given in
    ``condition``, a function building the violation predicate (for the
    model-specific checks). ``params`` holds the
    accepted values, the bounds, or ``(parent_model, parent_column)``.
    """

    model: str
    kind: str
    column: str | None = None
    params: tuple = field(default_factory=tuple)
    condition: Callable[[], Column] | None = field(default=None, compare=False, hash=False)

    @property
    def column_name(self) -> str:
        return self.column if self.column is not None else "*"


def _row_condition(check: Check) -> Column | None:
    if check.kind == "not_null":
        return not_null_condition(check.column)
    if check.kind == "accepted_values":
        return accepted_values_condition(check.column, check.params)
    if check.kind == "between":
        return between_condition(check.column, *check.params)
    if check.condition is not None:
        return check.condition()
    return None


def _labelled(df: DataFrame, check: Check, failures: Column) -> DataFrame:
    return df.select(F.lit(check.model).alias("model"), F.lit(check.kind).alias("check_name"),
                     F.lit(check.column_name).alias("column_name"),
                     failures.cast("bigint").alias("failures"))


def _entry(check: Check, failures: Column) -> Column:
    return F.struct(F.lit(check.model).alias("model"), F.lit(check.kind).alias("check_name"),
                    F.lit(check.column_name).alias("column_name"), failures.cast("bigint").alias("failures"))


def model_failures(model: DataFrame, checks: list[Check], parents: dict[str, DataFrame]) -> list[DataFrame]:
    """DataFrames of (model, check_name, column_name, failures) covering every check of one model.

    The row-level checks, the row count and the model's first uniqueness
    check share one pass: rows are counted per value of the unique column
    (with the row-level violations counted alongside, map-side before the
    shuffle), and one more aggregate sums those counts and counts the values
    held more than once. Further uniqueness checks are grouped counts of
    their own, and relationships anti joins.
    """
    parts: list[DataFrame] = []
    folded = [c for c in checks if c.kind == "row_count" or _row_condition(c) is not None]
    uniques = [c for c in checks if c.kind == "unique"]
    fused = uniques[0] if uniques else None
    row_level = [(i, c) for i, c in enumerate(folded) if c.kind != "row_count"]
    if fused is not None:
        key = F.col(fused.column)
        per_key = model.groupBy(key.alias("__key")).agg(
            F.count("*").alias("__n"), *[F.count_if(_row_condition(c)).alias(f"c{i}") for i, c in row_level])
        totals = [F.coalesce(F.sum(f"c{i}"), F.lit(0)).alias(f"c{i}") for i, _ in row_level]
        row = per_key.agg(*totals, F.coalesce(F.sum("__n"), F.lit(0)).alias("__rows"),
                          F.count_if(F.col("__key").isNotNull() & (F.col("__n") > 1)).alias("__repeated"))
    elif folded:
        row = model.agg(*[F.count_if(_row_condition(c)).alias(f"c{i}") for i, c in row_level],
                        F.count("*").alias("__rows"))
    if fused is not None or folded:
        entries = []
        for i, check in enumerate(folded):
            value = F.col(f"c{i}")
            if check.kind == "row_count":
                low, high = check.params
                value = F.when((F.col("__rows") < low) | (F.col("__rows") > high), 1).otherwise(0)
            entries.append(_entry(check, value))
        if fused is not None:
            entries.append(_entry(fused, F.col("__repeated")))
        parts.append(row.select(F.inline(F.array(*entries))))
    for check in uniques[1:]:
        repeated = unique_violations(model, check.column).agg(F.count("*").alias("n"))
        parts.append(_labelled(repeated, check, F.col("n")))
    for check in checks:
        if check.kind == "relationship":
            parent_model, parent_column = check.params
            orphans = relationship_violations(model, check.column, parents[parent_model], parent_column)
            parts.append(_labelled(orphans.agg(F.count("*").alias("n")), check, F.col("n")))
    return parts


def check_report(models: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Run a suite of checks; one row per check: model, check_name, column_name, failures."""
    parts: list[DataFrame] = []
    for name, df in models.items():
        mine = [c for c in checks if c.model == name]
        if mine:
            parts.extend(model_failures(df, mine, models))
    return reduce(DataFrame.unionByName, parts)
