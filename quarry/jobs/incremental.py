"""Incremental maintenance of stored shop tables.

* The wide order table is stored partitioned by order month. When new
  orders, items or refunds arrive, only the months of the orders they touch
  are rebuilt (late items and refunds reopen earlier months) and written
  with dynamic partition overwrite; other months are not read or written.
* The staged session table is kept current by merging batches of changed
  sessions by key.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.jobs import shop as shop_jobs
from quarry.operators.merge import merge_into, read_merged, write_partitions
from quarry.plans import shop
from quarry.sources.store import StagedTable, commit_tables, open_snapshot, stage_table
from quarry.sources.tables import read_tables


def build_order_months(location: str, enriched: DataFrame) -> None:
    """First build: the whole wide order table, partitioned by order month."""
    enriched.write.mode("overwrite").partitionBy("order_month").parquet(location)


def touched_months(orders: DataFrame, new_orders: DataFrame, new_items: DataFrame,
                   new_refunds: DataFrame) -> DataFrame:
    """Order months holding an order that is new or received new items or refunds."""
    touched = (new_orders.select("order_id")
               .unionByName(new_items.select("order_id"))
               .unionByName(new_refunds.select("order_id"))
               .distinct())
    return (orders.join(touched, "order_id", "left_semi")
            .select(F.trunc(F.to_date("created_at"), "month").alias("order_month"))
            .distinct())


def refresh_order_months(spark: SparkSession, location: str, orders: DataFrame, sessions: DataFrame,
                         products: DataFrame, items: DataFrame, refunds: DataFrame,
                         new_orders: DataFrame, new_items: DataFrame, new_refunds: DataFrame) -> DataFrame:
    """Rebuild the months touched by a batch and overwrite only those partitions.

    ``orders`` … ``refunds`` are the raw tables after the batch arrived; the
    ``new_*`` frames hold the batch itself. Returns the months rewritten.
    """
    months = touched_months(orders, new_orders, new_items, new_refunds)
    touched = sorted(r[0] for r in months.collect())  # one value per month at most
    months = spark.createDataFrame([(m,) for m in touched], "order_month date")
    if not touched:
        return months
    since, until = (F.lit(m).cast("timestamp_ntz") for m in (touched[0], touched[-1] + timedelta(days=31)))
    in_months = orders.where((F.col("created_at") >= since) & (F.col("created_at") < until)
                             & F.trunc(F.to_date("created_at"), "month").isin(touched))
    ids = in_months.select("order_id")
    rebuilt = shop.orders_enriched(in_months, sessions, products,
                                   items.join(ids, "order_id", "left_semi"),
                                   refunds.join(ids, "order_id", "left_semi"))
    write_partitions(rebuilt, location, "order_month")
    return months


#: Stored values of an order that tell whether its raw rows have changed since.
ORDER_SIGNATURE = ["order_id", "order_month", "created_at", "user_id", "items_purchased", "price_usd", "cogs_usd",
                   "primary_product_id", "item_count", "cross_sell_count", "refund_count", "refund_amount"]


def refresh_published_orders(spark: SparkSession, base: str, namespace: str = shop_jobs.MARTS) -> DataFrame:
    """Bring the published wide order table up to date with the raw orders, items and refunds at ``base``.

    Each stored order is compared with what the raw tables now say about it, so rows count whenever they were created or
    arrived: late refunds, corrected prices and deleted orders too. Only the order months with a difference are built and
    written again; the other months keep their files. Changes of a session alone go unnoticed. Without a
    stored table, it is built whole. Returns the table.
    """
    stored = open_snapshot(spark, namespace)
    if "orders_enriched" not in stored.tables:
        return shop_jobs.build_orders_enriched(spark, base, namespace)
    orders, sessions, products, items, refunds = read_tables(
        spark, base, "shop_orders", "website_sessions", "products", "order_items", "order_item_refunds")
    before = stored.read("orders_enriched").select(*ORDER_SIGNATURE)
    now = (shop.clean_orders(orders)
           .join(shop.item_totals_per_order(items), "order_id", "left").join(shop.refund_totals_per_order(refunds), "order_id", "left")
           .na.fill(0, ["item_count", "cross_sell_count", "refund_count"])
           .withColumn("refund_amount", F.coalesce("refund_amount", F.lit(0).cast("decimal(16,2)"))).select(*ORDER_SIGNATURE))
    differing = (now.withColumn("side", F.lit(1)).union(before.withColumn("side", F.lit(-1)))
                 .groupBy(*ORDER_SIGNATURE).agg(F.sum("side").alias("side")).where("side <> 0"))
    months = [r[0] for r in differing.select("order_month").distinct().collect()]  # one value per month at most
    if not months:
        return stored.read("orders_enriched")
    staged = stage_order_months(spark, namespace, months, orders, sessions, products, items, refunds, note=stored.note("orders_enriched"))
    return commit_tables(spark, [staged], namespace, based_on=stored).read("orders_enriched")


def stage_order_months(spark: SparkSession, namespace: str, months: list, orders: DataFrame, sessions: DataFrame,
                       products: DataFrame, items: DataFrame, refunds: DataFrame, note: str | None = None) -> StagedTable:
    """Build the wide rows of some order months, to replace only these months of the published table."""
    month = F.trunc(F.to_date("created_at"), "month")
    within = month.isin([m for m in months if m is not None])
    if None in months:
        within |= month.isNull()
    in_months = orders.where(within)
    ids = in_months.select("order_id")
    rebuilt = shop.orders_enriched(in_months, sessions, products, items.join(ids, "order_id", "left_semi"),
                                   refunds.join(ids, "order_id", "left_semi"))
    return stage_table(rebuilt, namespace, "orders_enriched", partition_by=["order_month"], replaces=months, note=note)


def read_order_months(spark: SparkSession, location: str) -> DataFrame:
    return read_merged(spark, location, shop.ORDERS_ENRICHED_COLUMNS)


SESSION_COLUMNS = [
    "website_session_id", "created_at", "user_id", "is_repeat_session", "utm_source", "utm_campaign",
    "utm_content", "device_type", "http_referer", "session_date", "session_week", "session_month",
    "session_year",
]


def store_sessions(location: str, staged_sessions: DataFrame) -> None:
    """First load of the staged session table, partitioned by session month."""
    staged_sessions.write.mode("overwrite").partitionBy("session_month").parquet(location)


def merge_sessions(spark: SparkSession, location: str, changed_raw_sessions: DataFrame) -> DataFrame:
    """Merge a snapshot of changed raw sessions into the staged table by session id.

    Matched sessions are replaced, new ones inserted, none deleted; merging the
    same snapshot again changes nothing. Returns the merged table.
    """
    merge_into(spark, location, shop.clean_sessions(changed_raw_sessions), "website_session_id", "session_month")
    return read_merged(spark, location, SESSION_COLUMNS)
