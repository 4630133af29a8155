"""Dashboard cards, reports and single checks against their reference SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarry.jobs import feeds, quality, shop
from quarry.jobs import reports as jobs
from quarry.plans.sql import reference_sql

from rowcompare import assert_same_rows

QUERIES = {
    "sales_kpis": jobs.sales_kpis,
    "sales_kpis_filtered": jobs.sales_kpis_filtered,
    "monthly_revenue": jobs.monthly_revenue,
    "monthly_revenue_filtered": jobs.monthly_revenue_filtered,
    "revenue_by_product": jobs.revenue_by_product,
    "channel_conversion": jobs.channel_conversion,
    "channel_conversion_filtered": jobs.channel_conversion_filtered,
    "daily_trend": jobs.daily_trend,
    "daily_trend_by_source": jobs.daily_trend_by_source,
    "orders_by_tier_and_channel": jobs.orders_by_tier_and_channel,
    "page_traffic_daily": jobs.page_traffic_daily,
    "repository_star_trend": jobs.repository_star_trend,
    "orphan_keys_report": jobs.orphan_keys_report,
    "table_row_counts": jobs.table_row_counts,
    "pageview_surrogate_key": jobs.pageview_surrogate_key,
    "repeat_session_revenue": jobs.repeat_session_revenue,
    "refund_lag": jobs.refund_lag,
    "order_funnel_daily": jobs.order_funnel_daily,
    "channel_attribution": jobs.channel_attribution,
    "visitor_cohorts": jobs.visitor_cohorts,
    "revenue_reconciliation": jobs.revenue_reconciliation,
    "session_journeys": shop.build_session_journeys,
    "forecast_drift": feeds.forecast_drift,
    "forecast_time_key_repeats": quality.forecast_time_key_repeats,
    "stars_without_login": quality.stars_without_login,
    "sessions_with_unknown_device": quality.sessions_with_unknown_device,
    "stars_without_branch_record": quality.stars_without_branch_record,
    "forecast_row_count_breach": quality.forecast_row_count_breach,
    "rain_probability_out_of_range": quality.rain_probability_out_of_range,
    "negative_revenue_orders": quality.negative_revenue_orders,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_page_traffic_is_close(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in jobs.page_traffic_daily(spark, base).collect()}
    approx = {(r[0], r[1]): (r[2], r[3]) for r in jobs.page_traffic_daily_approx(spark, base).collect()}
    assert exact.keys() == approx.keys()
    close = 0
    for key, (views, sessions) in exact.items():
        a_views, a_sessions = approx[key]
        assert a_views == views
        if sessions <= 1:
            assert a_sessions == sessions
        close += abs(a_sessions - sessions) <= 0.05 * sessions
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_channel_table_is_close(spark, data_dir, scale):
    from quarry.jobs import shop
    base = os.path.join(data_dir, scale)
    keys = ["session_month", "utm_source", "utm_campaign", "device_type"]
    exact = {tuple(r[k] for k in keys): r for r in shop.build_channel_performance(spark, base).collect()}
    approx = {tuple(r[k] for k in keys): r for r in jobs.channel_performance_approx(spark, base).collect()}
    assert exact.keys() == approx.keys()
    close = 0
    for key, row in exact.items():
        est = approx[key]
        assert est["revenue"] == row["revenue"] and est["margin"] == row["margin"]
        for col in ("sessions", "orders"):
            if row[col] <= 1:
                assert est[col] == row[col]
        assert (est["avg_order_value"] is None) == (est["orders"] == 0)
        close += all(abs(est[c] - row[c]) <= 0.05 * row[c] for c in ("sessions", "orders"))
    assert close >= 0.95 * len(exact)


def test_pageview_sequence_does_not_depend_on_partitioning(spark, data_dir):
    from quarry.plans import reports
    from quarry.sources.tables import read_table
    pageviews = read_table(spark, os.path.join(data_dir, "odd"), "website_pageviews")
    runs = [reports.pageview_sequence(pageviews.repartition(n), partitions=p) for n, p in ((3, 2), (11, 7))]
    first, second = ({r["website_pageview_id"]: r["pageview_seq"] for r in run.collect()} for run in runs)
    assert first == second
    assert sorted(first.values()) == list(range(1, len(first) + 1))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["shop_check_report", "forecast_feed_build", "star_feed_build"])
def test_check_reports_match_reference_sql(spark, data_dir, name, scale):
    from quarry.jobs import feeds, refresh
    build = {"shop_check_report": refresh.shop_warehouse_refresh, "forecast_feed_build": feeds.forecast_feed_build,
             "star_feed_build": feeds.star_feed_build}[name]
    base = os.path.join(data_dir, scale)
    assert assert_same_rows(build(spark, base), reference_sql(name), base) in (15, 19, 20)


def test_attribution_follows_buyers_only_and_keeps_odd_rows(spark, monkeypatch):
    from quarry.plans import visitors
    day = lambda n: dt.datetime(2024, 1, n, 12)
    # Made-up visits: user 1 buys twice, 2 and 5 once, 3 never. Some rows have no time or no user, and visit 12 comes twice.
    sessions = spark.createDataFrame([
        (10, None, 1, "0", "old"), (11, day(2), 1, "0", "a"), (12, day(3), 1, "0", "b"), (12, day(3), 1, "0", "b"), (13, day(4), 1, "0", None),
        (14, day(9), 1, "0", "late"), (20, day(5), 2, "0", "a"), (30, day(1), 3, "0", "a"), (31, day(2), 3, "0", "b"), (40, day(1), None, "0", "a"),
        (50, None, 5, "0", "old")], "website_session_id long, created_at timestamp_ntz, user_id long, is_repeat_session string, utm_source string")
    orders = spark.createDataFrame([
        (1, day(3), 1, 12), (2, day(4), 1, 20), (3, day(5), 2, 8), (4, day(6), None, 5), (5, day(6), 4, 7), (6, None, 2, 9), (7, day(7), 5, 3)],
        "order_id long, created_at timestamp_ntz, user_id long, price_usd int").withColumn("price_usd", F.col("price_usd").cast("decimal(6,2)"))
    followed, running = [], visitors.running
    monkeypatch.setattr(visitors, "running", lambda rows, *a, **k: followed.append(rows) or running(rows, *a, **k))
    found = {r[0]: tuple(map(float, r[1:])) for r in visitors.channel_attribution(orders, sessions).collect()}
    assert found == {"direct": (1, 0, 20, 4), "b": (2, 0, 12, 14), "a": (3, 40, 8, 15), "old": (0, 0, 3, 0), None: (2, 12, 12, 12)}
    visits = followed[0].where("kind = 0").select("id").collect()
    assert sorted(r["id"] for r in visits) == [10, 11, 12, 12, 13, 20, 50]
