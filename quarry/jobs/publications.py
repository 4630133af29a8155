"""What successive publications of stored tables changed, and whether a new load may be published at all."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.store import Snapshot, commit_tables, open_snapshot, stage_table


def publications(spark: SparkSession, namespace: str, name: str) -> list[Snapshot]:
    """The states of a namespace in which a table's contents were new, oldest first; each can be read whole."""
    found: list[Snapshot] = []
    for number in range(1, open_snapshot(spark, namespace).number + 1):
        state = open_snapshot(spark, namespace, number=number)
        if name in state.tables and (not found or found[-1].tables[name] != state.tables[name]):
            found.append(state)
    return found


def daily_sales_restatements(spark: SparkSession, namespace: str) -> DataFrame:
    """Each day of the daily sales table that a publication shows with other figures than the one before it.

    Publications count from 1. Returns date, publication, and orders, revenue and net_revenue as this publication and the one before
    it have them (NULL where one lacks the day).
    """
    states = publications(spark, namespace, "daily_sales")
    rows = [state.read("daily_sales").withColumn("publication", F.lit(n)) for n, state in enumerate(states, 1)]
    table = reduce(DataFrame.union, rows)
    figures = F.struct(*[c for c in table.columns if c not in ("date", "publication")])
    as_new = table.select("date", "publication", figures.alias("new"), F.lit(None).cast(table.select(figures).schema[0].dataType).alias("old"))
    as_old = as_new.select("date", (F.col("publication") + 1).alias("publication"), F.col("old").alias("new"), F.col("new").alias("old"))
    pair = lambda c: (F.col(f"old.{c[1]}").alias(f"{c[0]}_before"), F.col(f"new.{c[1]}").alias(c[0]))
    return (as_new.union(as_old).where(F.col("publication").between(2, len(states))).groupBy("date", "publication")
            .agg(F.max("old").alias("old"), F.max("new").alias("new")).where(~F.col("old").eqNullSafe(F.col("new")))
            .select("date", "publication", *pair(("orders", "total_orders")), *pair(("revenue", "revenue")), *pair(("net_revenue", "net_revenue"))))


#: Columns whose distribution a new load is held to.
AMOUNTS = {"shop_orders": ("items_purchased", "price_usd", "cogs_usd"), "order_items": ("price_usd", "cogs_usd"),
           "order_item_refunds": ("refund_amount_usd",)}
PROFILE = "amount_profile"


def amount_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """How many rows hold each value of each amount column: table_name, column_name, value, n. Its size is bounded by the columns' types."""
    parts = []
    for name, columns in AMOUNTS.items():
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("decimal(12,2)").alias("value")) for c in columns]))
        parts.append(tables[name].select(F.lit(name).alias("table_name"), values.alias("of")).select("table_name", "of.*"))
    return reduce(DataFrame.union, parts).groupBy("table_name", "column_name", "value").agg(F.count("*").alias("n"))


def distribution_shifts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per amount column, the rows of both profiles and the greatest difference between their cumulative shares.

    0 means equal distributions, 1 separate ones. A profile without rows gives 0.
    """
    of = Window.partitionBy("table_name", "column_name")
    sides = [df.select("table_name", "column_name", "value", *[(F.col("n") if here else F.lit(0)).cast("bigint").alias(c)
                                                              for c, here in (("old", df is before), ("new", df is after))]) for df in (before, after)]
    merged = sides[0].union(sides[1]).groupBy("table_name", "column_name", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    up_to = of.orderBy("value")  # one row per different value
    share = lambda c: F.sum(c).over(up_to).cast("double") / F.sum(c).over(of)
    apart = F.when((F.sum("old").over(of) > 0) & (F.sum("new").over(of) > 0), F.abs(share("old") - share("new"))).otherwise(0.0)
    return (merged.withColumn("apart", apart).groupBy("table_name", "column_name")
            .agg(F.sum("old").alias("rows_before"), F.sum("new").alias("rows_new"), F.max("apart").alias("shift")))


def publish_order_load(spark: SparkSession, load: dict[str, DataFrame], namespace: str, limit: float = 0.1) -> DataFrame:
    """Publish a new load of orders, items and refunds only if no amount column has moved by more than ``limit``.

    The load is written out of readers' sight and compared with the profile stored beside the published load. The three tables and their
    profile then become current together, or not at all. Returns one row per amount column: table_name, column_name, rows_before, rows_new,
    shift, passed and rows_published (rows that readers see afterwards).
    """
    published = open_snapshot(spark, namespace)
    staged = [stage_table(load[name], namespace, name) for name in AMOUNTS]
    profile = stage_table(amount_profile({table.name: table.rows for table in staged}), namespace, PROFILE)
    before = published.read(PROFILE) if PROFILE in published.tables else profile.rows.limit(0)
    seen = {(r["table_name"], r["column_name"]): r for r in distribution_shifts(before, profile.rows).collect()}  # one row per column
    rows = [(name, c, *((r["rows_before"], r["rows_new"], r["shift"]) if (r := seen.get((name, c))) else (0, 0, 0.0)))
            for name, columns in AMOUNTS.items() for c in columns]
    passed = all(shift <= limit for *_, shift in rows)
    if passed:
        commit_tables(spark, [*staged, profile], namespace, based_on=published)
    return spark.createDataFrame([(*r, r[-1] <= limit, r[3] if passed else r[2]) for r in rows],
                                 "table_name string, column_name string, rows_before bigint, rows_new bigint, shift double, "
                                 "passed boolean, rows_published bigint")
