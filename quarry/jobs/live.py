"""A shop warehouse that follows changes of its raw tables instead of being rebuilt.

The raw tables, the four marts and one table of daily totals live in one namespace of versioned tables. A batch of inserted,
corrected and deleted source rows is turned into pairs of old and new rows, whose difference is added to the marts' totals;
the wide order table is built again only in the months of orders that the batch touches. All of it becomes current in one commit,
so readers see raw tables and marts that belong together, a stopped run has changed nothing, and a batch that arrives
twice finds nothing left to change.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.jobs.incremental import stage_order_months
from quarry.operators.changes import applied, difference_counts, moved_totals, row_changes, side, touched
from quarry.plans import shop
from quarry.schemas import SHOP_TABLES
from quarry.session import checkpoint_root
from quarry.sources.store import Snapshot, StagedTable, commit_tables, open_snapshot, stage_table

LIVE = "shop_live"

#: Raw tables that the marts read, with their keys.
KEYS = {"products": "product_id", "website_sessions": "website_session_id", "shop_orders": "order_id",
        "order_items": "order_item_id", "order_item_refunds": "order_item_refund_id"}

#: The marts, with their keys.
MART_KEYS = {"daily_sales": ["date"], "channel_performance": shop.CHANNEL_KEYS, "product_performance": ["product_id"],
             "orders_enriched": ["order_id"]}

_CHANNEL_TOTALS = [*shop.CHANNEL_KEYS, "sessions", "orders", "revenue", "margin"]
_PRODUCT_TOTALS = ["product_id", "units_sold", "orders_with_product", "times_as_primary", "times_as_cross_sell", "revenue",
                   "cogs", "margin", "refund_count", "refund_amount"]


def _month() -> Column:
    return F.trunc(F.to_date("created_at"), "month").alias("created_month")


def _day_totals(sessions: DataFrame, orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Totals of every day with a session, an order or a refund; the daily mart shows only those with a session."""
    return (shop.daily_session_counts(sessions).join(shop.daily_order_totals(orders), "date", "full")
            .join(shop.daily_refund_totals(refunds), "date", "full").na.fill(0)
            .withColumn("facts", F.col("total_sessions") + F.col("total_orders") + F.col("total_refunds")))


def _raw(state: Snapshot, name: str) -> DataFrame:
    return state.read(name).select(*SHOP_TABLES[name].names)


def start_live_warehouse(spark: SparkSession, raw: dict[str, DataFrame], namespace: str = LIVE) -> Snapshot:
    """Publish the raw tables, by name, and the marts built from them, all in one commit."""
    staged = [stage_table(df.select("*", _month()), namespace, name, partition_by=["created_month"]) for name, df in raw.items()]
    products, sessions, orders, items, refunds = (table.rows.drop("created_month") for name in KEYS for table in staged if table.name == name)
    totals = stage_table(_day_totals(sessions, orders, refunds), namespace, "day_totals")
    marts = {
        "daily_sales": shop.daily_ratios(totals.rows.where("total_sessions > 0")),
        "channel_performance": shop.channel_performance(shop.clean_sessions(sessions), orders),
        "product_performance": shop.product_performance(items, products, refunds),
    }
    staged += [totals, *(stage_table(df, namespace, name) for name, df in marts.items()),
               stage_table(shop.orders_enriched(orders, sessions, products, items, refunds), namespace, "orders_enriched",
                           partition_by=["order_month"])]
    return commit_tables(spark, staged, namespace)


def apply_batch(spark: SparkSession, upserts: dict[str, DataFrame], deletes: dict[str, DataFrame] | None = None,
                namespace: str = LIVE) -> DataFrame:
    """Take a batch of source changes into the raw tables and the marts of a live warehouse.

    ``upserts`` holds inserted and corrected rows by raw table, ``deletes`` the keys of deleted ones. Rows that depend on a deleted row
    stay, as they would in a full load. Returns one row per mart: mart, rows_before, rows_added, rows_changed, rows_removed
    and rows_after. If another run changes the same tables meanwhile, a ``PublishConflict`` is raised; apply the batch again.
    """
    before, deletes = open_snapshot(spark, namespace), deletes or {}
    checkpoint_root(spark)
    changes = {name: row_changes(_raw(before, name), key, upserts.get(name), deletes.get(name)).checkpoint()
               for name, key in KEYS.items() if name in upserts or name in deletes}
    changes = {name: rows for name, rows in changes.items() if not rows.isEmpty()}
    after = before
    if changes:
        staged = [_changed_months(before, name, rows, namespace) for name, rows in changes.items()]
        after = before.with_tables(staged)
        for name, key in KEYS.items():
            changes.setdefault(name, row_changes(_raw(before, name).limit(0), key))
        staged += [*_daily(before, changes, namespace), _channels(before, changes, namespace),
                   _products(before, after, changes, namespace), *_orders(spark, before, after, changes, namespace)]
        after = commit_tables(spark, staged, namespace, based_on=before)
    counts = [difference_counts(before.read(mart), after.read(mart), keys).select(F.lit(mart).alias("mart"), "*")
              for mart, keys in MART_KEYS.items()]
    return reduce(DataFrame.union, counts)


def _months(rows: DataFrame, column: str) -> list:
    return [r[0] for r in rows.select(column).distinct().collect()]  # one value per month at most


def _changed_months(before: Snapshot, name: str, changes: DataFrame, namespace: str) -> StagedTable:
    """The raw table's months that hold an old or a new side of a change, as the changes leave them."""
    months = _months(side(changes, "old").union(side(changes, "new")).select(_month()), "created_month")
    known = F.col("created_month").isin([m for m in months if m is not None])
    within = before.read(name).where(known | F.col("created_month").isNull() if None in months else known)
    rows = applied(within.drop("created_month"), changes, KEYS[name])
    return stage_table(rows.select("*", _month()), namespace, name, partition_by=["created_month"], replaces=months)


def _daily(before: Snapshot, changes: dict[str, DataFrame], namespace: str) -> list[StagedTable]:
    old, new = (_day_totals(*(side(changes[t], which) for t in ("website_sessions", "shop_orders", "order_item_refunds")))
                for which in ("old", "new"))
    totals = stage_table(moved_totals(before.read("day_totals"), ["date"], old, new, "facts"), namespace, "day_totals")
    return [totals, stage_table(shop.daily_ratios(totals.rows.where("total_sessions > 0")), namespace, "daily_sales")]


def _channels(before: Snapshot, changes: dict[str, DataFrame], namespace: str) -> StagedTable:
    """Count again only the sessions that changed or whose orders did."""
    ids = touched(changes["website_sessions"], "website_session_id").union(touched(changes["shop_orders"], "website_session_id")).distinct()
    sessions, orders = (_raw(before, t).join(ids, "website_session_id", "left_semi") for t in ("website_sessions", "shop_orders"))
    old = shop.channel_totals(shop.clean_sessions(sessions), orders)
    new = shop.channel_totals(shop.clean_sessions(applied(sessions, changes["website_sessions"], "website_session_id")),
                              applied(orders, changes["shop_orders"], "order_id"))
    totals = moved_totals(before.read("channel_performance").select(*_CHANNEL_TOTALS), shop.CHANNEL_KEYS, old, new, "sessions")
    return stage_table(shop.channel_ratios(totals), namespace, "channel_performance")


def _products(before: Snapshot, after: Snapshot, changes: dict[str, DataFrame], namespace: str) -> StagedTable:
    """Count again only the items of orders whose items changed, and the refunds of items that changed or were refunded."""
    of_orders = touched(changes["order_items"], "order_id")
    of_items = touched(changes["order_items"], "order_item_id").union(touched(changes["order_item_refunds"], "order_item_id")).distinct()

    def totals(state: Snapshot) -> DataFrame:
        items, refunds = _raw(state, "order_items"), _raw(state, "order_item_refunds")
        sold = shop.product_item_totals(items.join(of_orders, "order_id", "left_semi"))
        refunded = shop.product_refund_totals(refunds.join(of_items, "order_item_id", "left_semi"), items.join(of_items, "order_item_id", "left_semi"))
        return sold.join(refunded, "product_id", "full").select(*_PRODUCT_TOTALS)

    moved = moved_totals(before.read("product_performance").select(*_PRODUCT_TOTALS), ["product_id"], totals(before), totals(after), "units_sold")
    return stage_table(shop.product_ratios(moved, _raw(after, "products")), namespace, "product_performance")


def _orders(spark: SparkSession, before: Snapshot, after: Snapshot, changes: dict[str, DataFrame], namespace: str) -> list[StagedTable]:
    """Build again the months of all orders that the batch touches, before or after it."""
    ids = reduce(DataFrame.union, [touched(changes[t], "order_id") for t in ("shop_orders", "order_items", "order_item_refunds")]).distinct()
    sessions = touched(changes["website_sessions"], "website_session_id")
    products = touched(changes["products"], "product_id").withColumnRenamed("product_id", "primary_product_id")
    orders = _raw(after, "shop_orders")
    hit = [side(changes["shop_orders"], "old"), orders.join(ids, "order_id", "left_semi"), orders.join(sessions, "website_session_id", "left_semi"),
           orders.join(products, "primary_product_id", "left_semi")]
    months = _months(reduce(DataFrame.union, [df.select(_month()) for df in hit]), "created_month")
    if not months:
        return []
    return [stage_order_months(spark, namespace, months, orders, *(_raw(after, t) for t in (
        "website_sessions", "products", "order_items", "order_item_refunds")))]
