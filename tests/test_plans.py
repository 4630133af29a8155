"""Physical-plan properties: built-in expressions only, no cartesian joins, pruned scans."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from quarry.plans import feeds, reports, shop
from quarry.sources.tables import read_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def models(spark, base):
    def t(name):
        return read_table(spark, base, name)
    return {
        "daily_sales": shop.daily_sales(t("website_sessions"), t("shop_orders"), t("order_item_refunds")),
        "channel_performance": shop.channel_performance(shop.clean_sessions(t("website_sessions")), t("shop_orders")),
        "product_performance": shop.product_performance(t("order_items"), t("products"), t("order_item_refunds")),
        "orders_enriched": shop.orders_enriched(t("shop_orders"), t("website_sessions"), t("products"),
                                                t("order_items"), t("order_item_refunds")),
        "flatten_forecast": feeds.flatten_forecast(t("forecasts")),
        "star_activity": feeds.star_activity(feeds.flatten_stars(t("stargazers")),
                                             feeds.flatten_branches(t("branches"))),
        "star_activity_main_branch": feeds.star_activity_main_branch(
            feeds.flatten_stars(t("stargazers")), feeds.flatten_branches(t("branches"))),
        "page_traffic_daily": reports.page_traffic_daily(t("website_pageviews")),
        "repository_star_trend": reports.repository_star_trend(t("stargazers")),
        "orphan_keys_report": reports.orphan_keys_report(
            {n: t(n) for n in ("website_sessions", "website_pageviews", "shop_orders", "order_items",
                               "order_item_refunds", "products")}),
        "sales_kpis_filtered": reports.sales_kpis(t("shop_orders"), t("website_sessions"), "2025-01-01",
                                                  "2025-06-30", ("gsearch", "bsearch")),
    }


@pytest.mark.parametrize("name", [
    "daily_sales", "channel_performance", "product_performance", "orders_enriched", "flatten_forecast",
    "star_activity", "star_activity_main_branch", "page_traffic_daily", "repository_star_trend",
    "orphan_keys_report", "sales_kpis_filtered"])
def test_plan_has_no_python_or_cartesian_operators(spark, data_dir, name):
    text = plan_text(models(spark, os.path.join(data_dir, "sf0.001"))[name])
    for operator in FORBIDDEN:
        assert operator not in text, operator


def test_scans_read_only_needed_columns(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    df = shop.daily_sales(read_table(spark, base, "website_sessions"), read_table(spark, base, "shop_orders"),
                          read_table(spark, base, "order_item_refunds"))
    text = plan_text(df)
    assert "ReadSchema: struct<created_at:timestamp_ntz>" in text
    assert "utm_source" not in text and "pageview_url" not in text


def test_star_trend_window_is_partitioned_by_repository(spark, data_dir):
    text = plan_text(reports.repository_star_trend(read_table(spark, os.path.join(data_dir, "sf0.001"),
                                                               "stargazers")))
    assert "Window [" in text and "repository" in text.split("Window [", 1)[1].split("\n", 1)[0]


def test_dense_key_sends_only_partition_counts_through_one_partition(spark, data_dir):
    pageviews = read_table(spark, os.path.join(data_dir, "sf0.001"), "website_pageviews")
    lines = plan_text(reports.pageview_sequence(pageviews)).splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles, "the offsets window is expected to be the only single-partition step"
    for i in singles:
        assert "HashAggregate(keys=[__key_part" in lines[i + 1]
    assert any("BroadcastHashJoin" in line for line in lines)


def test_attribution_adds_up_later_orders_once(spark, data_dir):
    from quarry.plans import visitors
    base = os.path.join(data_dir, "sf0.001")
    text = plan_text(visitors.channel_attribution(read_table(spark, base, "shop_orders"), read_table(spark, base, "website_sessions")))
    assert text.count("Join ") == 1
