"""Stored day sets, the dashboard summary, price lists, publications and lasting keys, against SQL and plain counts."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from quarry.jobs import feeds, publications, quality, reports
from quarry.operators.daysets import active_counts, day_sets, distinct_between
from quarry.plans import dashboard
from quarry.plans import reports as cards
from quarry.plans import shop
from quarry.plans.sql import reference_sql
from quarry.sources.store import open_snapshot, publish_table
from quarry.sources.tables import read_table

from rowcompare import assert_same_rows, normalized
from test_plans import plan_text


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["active_visitors", "dashboard_summary", "product_margin_restated"])
def test_summary_matches_reference_sql(spark, data_dir, name, scale):
    base = os.path.join(data_dir, scale)
    assert assert_same_rows(getattr(reports, name)(spark, base), reference_sql(name), base) > 0


def test_any_range_is_counted_from_the_day_sets(spark):
    draw = random.Random(4)
    days = [dt.date(2024, 1, 1) + dt.timedelta(d) for d in (0, 1, 2, 5, 40, 41, 75)]
    visits = [(draw.choice(days), draw.choice([-40_000, -1, 0, 1, 32_768, 32_769, 10 ** 12]) + draw.randrange(3)) for _ in range(60)] + [(days[0], None)]
    sets = day_sets(spark.createDataFrame(visits, "day date, visitor long"), "day", "visitor")
    for start, end in ((None, None), (days[1], days[3]), (days[4], None), (dt.date(2024, 2, 1), dt.date(2024, 2, 2))):
        expected = {v for d, v in visits if v is not None and (start is None or d >= start) and (end is None or d <= end)}
        assert distinct_between(sets, start, end).first()["ids"] == len(expected)
    for r in active_counts(sets, {"two": 2, "month": 30}, "new").collect():
        seen = lambda n: {v for d, v in visits if v is not None and r["date"] - dt.timedelta(n) < d <= r["date"]}
        earlier = {v for d, v in visits if v is not None and d < r["date"]}
        assert (r["two"], r["month"], r["new"]) == (len(seen(2)), len(seen(30)), len(seen(1) - earlier))


@pytest.mark.parametrize("start, end, sources", [(None, None, None), ("2025-01-01", "2025-06-30", ("gsearch", "bsearch")),
                                                 (None, "2024-05-15", None), (None, None, ("direct",))])
def test_cards_from_the_summary_equal_cards_from_the_facts(spark, data_dir, start, end, sources):
    base = os.path.join(data_dir, "odd")
    orders, sessions, refunds = (read_table(spark, base, t) for t in ("shop_orders", "website_sessions", "order_item_refunds"))
    summary = reports.dashboard_summary(spark, base)
    channel = shop.channel_performance(shop.clean_sessions(sessions), orders)
    pairs = [(dashboard.headline_card(summary, start, end, sources), cards.sales_kpis(orders, sessions, start, end, sources)),
             (dashboard.month_card(summary, start, end, sources), cards.monthly_revenue(orders, sessions, start, end, sources)),
             (dashboard.channel_card(summary, start, end, sources), cards.channel_conversion(channel, start, end, sources))]
    if sources is None:
        pairs.append((dashboard.day_card(summary, start, end), cards.daily_trend(shop.daily_sales(sessions, orders, refunds), start, end)))
    for got, expected in pairs:
        assert normalized(got.collect()) == normalized(expected.collect())
        assert "website_sessions" not in plan_text(got) and "shop_orders" not in plan_text(got)


def test_each_changed_day_of_each_publication_is_reported(spark):
    schema = "date date, total_orders long, revenue decimal(16,2), net_revenue decimal(17,2), margin long"
    day = lambda n: dt.date(2024, 1, n)
    for rows in ([(day(1), 1, 1, 1, 1), (day(2), 2, 2, 2, 2)], [(day(1), 1, 1, 1, 9), (day(3), 3, 3, 3, 3)], [(day(1), 1, 1, 1, 9), (day(3), 3, 3, 3, 3)]):
        from decimal import Decimal as D
        publish_table(spark.createDataFrame([(d, o, D(r), D(n), m) for d, o, r, n, m in rows], schema), "restated", "daily_sales")
        publish_table(spark.range(1), "restated", "another")
    assert len(publications.publications(spark, "restated", "daily_sales")) == 3
    got = {(r["date"].day, r["publication"], r["orders_before"], r["orders"]) for r in publications.daily_sales_restatements(spark, "restated").collect()}
    assert got == {(1, 2, 1, 1), (2, 2, 2, None), (3, 2, None, 3)}


def test_a_load_with_moved_amounts_is_not_published(spark, data_dir):
    load = {name: read_table(spark, os.path.join(data_dir, "odd"), name) for name in publications.AMOUNTS}
    first = publications.publish_order_load(spark, load, "gated").collect()
    assert all(r["passed"] and r["shift"] == 0 and r["rows_published"] == r["rows_new"] > 0 for r in first)
    cheap = load | {"order_items": load["order_items"].withColumn("price_usd", F.when(F.col("order_item_id") % 2 == 0, F.lit(0)).otherwise(F.col("price_usd")).cast("decimal(6,2)"))}
    report = {(r["table_name"], r["column_name"]): r for r in publications.publish_order_load(spark, cheap, "gated").collect()}
    assert [k for k, r in report.items() if not r["passed"]] == [("order_items", "price_usd")]
    old, new = ([float(r[0]) for r in t["order_items"].select("price_usd").collect()] for t in (load, cheap))
    apart = max(abs(sum(x <= v for x in old) / len(old) - sum(x <= v for x in new) / len(new)) for v in {*old, *new})
    assert abs(report["order_items", "price_usd"]["shift"] - apart) < 1e-12
    assert normalized(open_snapshot(spark, "gated").read("order_items").collect()) == normalized(load["order_items"].collect())


def test_stored_forecasts_keep_their_keys(spark, data_dir):
    forecasts = read_table(spark, os.path.join(data_dir, "odd"), "forecasts")
    early = forecasts.where("extracted_at < timestamp_ntz'2025-03-01'")
    first = {r["pronostico_id"]: r for r in feeds.take_in_forecasts(spark, early, "kept_keys").collect()}
    assert sorted(first) == list(range(1, early.count() + 1))
    rows = feeds.take_in_forecasts(spark, forecasts, "kept_keys").collect()
    assert sorted(r["pronostico_id"] for r in rows) == list(range(1, forecasts.count() + 1))
    for r in rows:
        old = first.get(r["pronostico_id"])
        assert (r["carga"], r["pronostico_id_anterior"]) == ((1, r["pronostico_id"]) if old else (2, None))
        assert old is None or [r[c] for c in old.asDict() if c != "pronostico_id_anterior"] == [old[c] for c in old.asDict() if c != "pronostico_id_anterior"]
    number = open_snapshot(spark, "kept_keys").number
    assert feeds.take_in_forecasts(spark, forecasts, "kept_keys").where("pronostico_id_anterior is null").count() == 0
    assert open_snapshot(spark, "kept_keys").number == number


def test_wide_table_checks_read_the_stored_table(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    feeds.build_forecast_wide(spark, base)
    feeds.build_star_activity_wide(spark, base)
    number = open_snapshot(spark, "feed_marts").number
    for check in (quality.wide_forecast_bad_day_part, quality.wide_forecast_temperature_inverted, quality.wide_stars_bad_repository_name):
        text = plan_text(check(spark, base))
        assert "Filter" in text and "Exchange" not in text and "ExistingRDD" not in text and "feed_marts" in text
    assert open_snapshot(spark, "feed_marts").number == number
