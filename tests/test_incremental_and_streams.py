"""Merges, month-partition refreshes and streams, on small rows the tests build."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal as D

import pytest

from quarry import schemas
from quarry.jobs import incremental
from quarry.operators.merge import merge_into
from quarry.plans import shop
from quarry.sources.tables import read_table
from quarry.streaming import jobs as streams

from rowcompare import normalized


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def _sessions(spark, rows):
    return spark.createDataFrame(rows, schemas.WEBSITE_SESSIONS)


SESSION_ROWS = [
    (1, ts("2024-01-07 23:50"), 10, "MA==", "gsearch", "brand", None, "desktop", None),
    (2, ts("2024-02-07 10:00"), 11, "MQ==", None, None, None, "mobile", None),
    (3, ts("2024-03-07 11:00"), 12, "AQ==", "", None, None, "tablet", None),
]


def test_merge_replaces_inserts_and_is_idempotent(spark, tmp_path):
    location = str(tmp_path / "stg_sessions")
    first = _sessions(spark, [SESSION_ROWS[0], (2, ts("2024-02-07 10:00"), 11, "MQ==", "stale", None, None,
                                                 "mobile", None)])
    incremental.store_sessions(location, shop.clean_sessions(first))
    batch = _sessions(spark, SESSION_ROWS[1:])
    once = normalized(incremental.merge_sessions(spark, location, batch).collect())
    twice = normalized(incremental.merge_sessions(spark, location, batch).collect())
    expected = normalized(shop.clean_sessions(_sessions(spark, SESSION_ROWS)).collect())
    assert once == expected and twice == expected


def test_merge_into_creates_missing_table(spark, tmp_path):
    location = str(tmp_path / "fresh")
    updates = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], "k int, v string, p int")
    merge_into(spark, location, updates, "k", "p")
    merge_into(spark, location, spark.createDataFrame([(2, "c", 2)], "k int, v string, p int"), "k", "p")
    rows = sorted(tuple(r) for r in spark.read.parquet(location).select("k", "v", "p").collect())
    assert rows == [(1, "a", 1), (2, "c", 2)]


def _shop(spark):
    products = spark.createDataFrame([(1, ts("2023-01-01 00:00"), "Bear")], schemas.PRODUCTS)
    sessions = _sessions(spark, SESSION_ROWS)
    orders = spark.createDataFrame([
        (100, ts("2024-01-08 00:05"), 1, 10, 1, 1, D("10.00"), D("4.00")),
        (101, ts("2024-02-08 09:30"), 2, 11, 1, 1, D("20.00"), D("8.00")),
        (102, ts("2024-03-09 08:00"), 3, 12, 1, 1, D("30.00"), D("9.00")),
    ], schemas.SHOP_ORDERS)
    items = spark.createDataFrame([
        (1000, ts("2024-01-08 00:05"), 100, 1, "MQ==", D("10.00"), D("4.00")),
        (1001, ts("2024-02-08 09:30"), 101, 1, "MQ==", D("20.00"), D("8.00")),
        (1002, ts("2024-03-09 08:00"), 102, 1, "MQ==", D("30.00"), D("9.00")),
    ], schemas.ORDER_ITEMS)
    refunds = spark.createDataFrame([(1, ts("2024-03-20 10:00"), 1000, 100, D("5.00"))],
                                    schemas.ORDER_ITEM_REFUNDS)
    return products, sessions, orders, items, refunds


def test_month_refresh_rewrites_only_touched_months(spark, tmp_path):
    products, sessions, orders, items, refunds = _shop(spark)
    location = str(tmp_path / "orders_enriched")
    cutoff = ts("2024-03-01 00:00")

    def old(df):
        return df.where(df.created_at < cutoff)

    def new(df):
        return df.where(df.created_at >= cutoff)

    incremental.build_order_months(location, shop.orders_enriched(old(orders), sessions, products, old(items),
                                                                  old(refunds)))
    february = os.path.join(location, "order_month=2024-02-01")
    before = sorted(os.listdir(february))
    months = incremental.refresh_order_months(spark, location, orders, sessions, products, items, refunds,
                                              new(orders), new(items), new(refunds))
    assert sorted(r[0] for r in months.collect()) == [dt.date(2024, 1, 1), dt.date(2024, 3, 1)]
    assert sorted(os.listdir(february)) == before
    got = normalized(incremental.read_order_months(spark, location).collect())
    assert got == normalized(shop.orders_enriched(orders, sessions, products, items, refunds).collect())


def test_pageview_stream_survives_restart_exactly_once(spark, tmp_path):
    rows = [(i, ts("2024-01-01 00:00") + dt.timedelta(hours=i % 5 * -1 + i), 1 + i % 3, f"/p{i % 4}")
            for i in range(1, 41)]
    df = spark.createDataFrame(rows, schemas.WEBSITE_PAGEVIEWS)
    parts = str(tmp_path / "parts")
    df.repartitionByRange(4, "website_pageview_id").write.parquet(parts)
    files = sorted(f for f in os.listdir(parts) if f.startswith("part-"))
    source, target, checkpoint = (str(tmp_path / p) for p in ("source", "landed", "checkpoint"))
    os.makedirs(source)
    for name in files[:2]:
        shutil.copyfile(os.path.join(parts, name), os.path.join(source, name))
    streams.land_pageviews(spark, source, target, checkpoint, max_files_per_trigger=1)
    streams.land_pageviews(spark, source, target, checkpoint, max_files_per_trigger=1)
    for name in files[2:]:
        shutil.copyfile(os.path.join(parts, name), os.path.join(source, name))
    streams.land_pageviews(spark, source, target, checkpoint, max_files_per_trigger=1)
    landed = spark.read.parquet(target).select(*shop.clean_pageviews(df).columns)
    assert normalized(landed.collect()) == normalized(shop.clean_pageviews(df).collect())


def test_daily_sales_stream_updates_earlier_days(spark, tmp_path):
    products, sessions, orders, items, refunds = _shop(spark)
    sources = {}
    for name, df in (("sessions", sessions), ("orders", orders), ("refunds", refunds)):
        sources[name] = str(tmp_path / "source" / name)
        df.write.parquet(str(tmp_path / "batch1" / name))
    os.makedirs(tmp_path / "source")
    target, checkpoint = str(tmp_path / "daily"), str(tmp_path / "checkpoint")
    for name in sources:
        shutil.copytree(str(tmp_path / "batch1" / name), sources[name])
    streams.daily_sales_stream(spark, sources["sessions"], sources["orders"], sources["refunds"], target, checkpoint)
    late = spark.createDataFrame([(2, ts("2024-01-07 12:00"), 1001, 101, D("3.00"))], schemas.ORDER_ITEM_REFUNDS)
    late.write.mode("append").parquet(sources["refunds"])
    streams.daily_sales_stream(spark, sources["sessions"], sources["orders"], sources["refunds"], target, checkpoint)
    got = normalized(streams.read_daily_sales(spark, target).collect())
    expected = normalized(shop.daily_sales(sessions, orders, refunds.unionByName(late)).collect())
    assert got == expected


def test_published_orders_take_in_new_rows_and_leave_other_months(spark, data_dir, tmp_path):
    from quarry.jobs import incremental, shop as shop_jobs
    from quarry.schemas import SHOP_TABLES
    source, base = os.path.join(data_dir, "odd"), str(tmp_path / "raw")
    early = "created_at < timestamp_ntz'2025-07-01'"
    for name in SHOP_TABLES:
        table = read_table(spark, source, name)
        (table.where(early) if name in ("shop_orders", "order_items", "order_item_refunds") else table).write.parquet(f"{base}/{name}")
    shop_jobs.build_orders_enriched(spark, base)
    before = set(spark.table("shop_marts.orders_enriched").inputFiles())
    for name in ("shop_orders", "order_items", "order_item_refunds"):
        read_table(spark, source, name).where(f"not {early}").write.mode("append").parquet(f"{base}/{name}")
    got = incremental.refresh_published_orders(spark, base)
    assert normalized(got.collect()) == normalized(shop_jobs.orders_enriched_from(spark, source).collect())
    stored = spark.table("shop_marts.orders_enriched")
    assert stored.count() == got.count() and before & set(stored.inputFiles())
    # A made-up refund that is dated long ago and arrives only now.
    refund = read_table(spark, source, "order_item_refunds").limit(1).selectExpr(
        "cast(-1 as bigint) order_item_refund_id", "timestamp_ntz'2024-01-02' created_at", "order_item_id", "order_id", "refund_amount_usd")
    refund.write.mode("append").parquet(f"{base}/order_item_refunds")
    got = incremental.refresh_published_orders(spark, base)
    assert normalized(got.collect()) == normalized(shop_jobs.orders_enriched_from(spark, base).collect())


def test_marts_are_exported_in_presentation_order(spark, data_dir, tmp_path):
    from quarry.jobs.exports import sales_report_export
    rows = sales_report_export(spark, os.path.join(data_dir, "odd"), str(tmp_path / "out")).collect()
    key = {"daily_sales": lambda r: r["period"].toordinal(), "product_performance": lambda r: -r["revenue"],
           "channel_performance": lambda r: (-r["period"].toordinal(), -r["revenue"])}
    for mart, order in key.items():
        mine = [r for r in rows if r["mart"] == mart]
        ranks = sorted(map(order, mine))
        first = {}
        for place, value in enumerate(ranks, 1):
            first.setdefault(value, place)
        assert mine and all(r["position"] == first[order(r)] for r in mine)
        files = sorted((tmp_path / "out" / mart).glob("part-*.csv"))
        written = [line for f in files for line in f.read_text().splitlines()[1:]]
        assert len(written) == len(mine)
        if mart == "daily_sales":
            assert written == sorted(written)


def test_one_layer_runs_without_the_other(spark, data_dir):
    from quarry.jobs import refresh, shop as shop_jobs
    refresh.shop_warehouse_refresh(spark, os.path.join(data_dir, "sf0.001"))
    stored = spark.table("shop_marts.orders_enriched").inputFiles()
    rows = {r["model"]: r for r in refresh.refresh_layer(spark, os.path.join(data_dir, "odd"), "staging").collect()}
    assert len(rows) == 9 and sum(r["checks_run"] for r in rows.values()) == 14
    assert rows["clean_orders"]["row_count"] == read_table(spark, os.path.join(data_dir, "odd"), "shop_orders").count()
    assert rows["orders_enriched"]["row_count"] == read_table(spark, os.path.join(data_dir, "sf0.001"), "shop_orders").count()
    assert spark.table("shop_marts.orders_enriched").inputFiles() == stored
    assert shop_jobs.holds_input(spark, "orders_enriched", os.path.join(data_dir, "sf0.001"))


def test_pageview_stream_has_a_standing_target(spark, data_dir, tmp_path):
    from quarry.jobs import arrivals
    views = read_table(spark, os.path.join(data_dir, "odd"), "website_pageviews")
    views.write.parquet(str(tmp_path / "website_pageviews"))
    assert arrivals.follow_pageviews(spark, str(tmp_path)).count() == views.count()
    views.limit(3).write.mode("append").parquet(str(tmp_path / "website_pageviews"))
    assert arrivals.follow_pageviews(spark, str(tmp_path)).count() == views.count() + 3


def test_history_keeps_versions_gaps_and_repeated_loads(spark, tmp_path):
    from quarry.operators.history import extend_history
    location, day = str(tmp_path / "history"), lambda n: dt.date(2026, 1, n)
    loads = {1: {1: "a", 2: None, 3: "c"}, 2: {1: "b", 2: None}, 3: {1: "b", 2: None, 3: "c"}, 4: {}}
    for n, rows in loads.items():
        for _ in range(2):  # the second time changes nothing
            got = extend_history(location, spark.createDataFrame(list(rows.items()), "id long, name string"), "id", day(n)).collect()
            for k in range(1, n + 1):
                valid = {r["id"]: r["name"] for r in got if r["valid_from"] <= day(k) and (r["valid_to"] is None or r["valid_to"] > day(k))}
                assert valid == loads[k]
    assert sorted((r["id"], r["name"], r["valid_from"].day, r["valid_to"].day) for r in got if r["id"] != 2) == [
        (1, "a", 1, 2), (1, "b", 2, 4), (3, "c", 1, 2), (3, "c", 3, 4)]
    with pytest.raises(ValueError):
        extend_history(location, spark.createDataFrame([], "id long, name string"), "id", day(2))
