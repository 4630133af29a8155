"""A warehouse that follows changes equals one that is built anew, and repeated batches change nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.jobs import live
from quarry.plans import shop
from quarry.sources.store import open_snapshot
from quarry.sources.tables import read_table

from rowcompare import normalized


def _marts(raw):
    products, sessions, orders, items, refunds = (raw[name] for name in live.KEYS)
    return {"daily_sales": shop.daily_sales(sessions, orders, refunds),
            "channel_performance": shop.channel_performance(shop.clean_sessions(sessions), orders),
            "product_performance": shop.product_performance(items, products, refunds),
            "orders_enriched": shop.orders_enriched(orders, sessions, products, items, refunds)}


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_marts_follow_inserts_corrections_and_deletions(spark, data_dir, table):
    base, namespace = os.path.join(data_dir, table), f"live_{table.replace('.', '_')}"
    true = {name: read_table(spark, base, name) for name in live.KEYS}
    digit = {name: F.pmod(F.col(key), F.lit(10)) for name, key in live.KEYS.items()}
    first = {name: df.where(digit[name] != 7) for name, df in true.items() if name != "products"} | {
        "products": true["products"].withColumn("product_name", F.when(F.col("product_id") == 2, "old name").otherwise(F.col("product_name")))}
    first["website_sessions"] = first["website_sessions"].withColumn("utm_source", F.when(digit["website_sessions"] != 3, F.col("utm_source")))
    first["order_items"] = first["order_items"].withColumn("product_id", F.when(digit["order_items"] == 1, 1).otherwise(F.col("product_id")))
    first["shop_orders"] = first["shop_orders"].withColumn("created_at", F.when(digit["shop_orders"] == 4, F.lit("2024-03-05").cast("timestamp_ntz")).otherwise(F.col("created_at")))
    live.start_live_warehouse(spark, first, namespace)
    batch = {name: df.where(digit[name].isin(1, 2, 3, 4, 7)) for name, df in true.items()}
    gone = {name: true[name].where(digit[name] == 5) for name in ("shop_orders", "order_items", "order_item_refunds", "website_sessions")}
    last = {name: df.where(digit[name] != 5) if name in gone else df for name, df in true.items()}
    report = {r["mart"]: r for r in live.apply_batch(spark, batch, gone, namespace).collect()}
    now = open_snapshot(spark, namespace)
    for name, df in last.items():
        assert normalized(now.read(name).drop("created_month").collect()) == normalized(df.collect()), name
    for name, mart in _marts(last).items():
        assert now.read(name).columns == mart.columns
        assert normalized(now.read(name).collect()) == normalized(mart.collect()), name
        r = report[name]
        assert r["rows_before"] + r["rows_added"] - r["rows_removed"] == r["rows_after"] == mart.count()
    for r in live.apply_batch(spark, batch, gone, namespace).collect():
        assert (r["rows_added"], r["rows_changed"], r["rows_removed"]) == (0, 0, 0)
    assert open_snapshot(spark, namespace).number == now.number


def test_untouched_order_months_keep_their_files(spark, data_dir):
    true = {name: read_table(spark, os.path.join(data_dir, "sf0.001"), name) for name in live.KEYS}
    live.start_live_warehouse(spark, true, "live_months")

    def files():
        rows = open_snapshot(spark, "live_months").read("orders_enriched").select("order_month", F.input_file_name()).distinct().collect()
        return {(r[0].isoformat(), r[1]) for r in rows}
    before = files()
    june = true["shop_orders"].where("created_at >= timestamp_ntz'2025-06-01' and created_at < timestamp_ntz'2025-07-01'").limit(1)
    live.apply_batch(spark, {"shop_orders": june.withColumn("price_usd", F.lit(1).cast("decimal(6,2)"))}, namespace="live_months").collect()
    assert {month for month, _ in before ^ files()} == {"2025-06-01"}
