"""Dashboard and report jobs over the raw tables under a base location.

The filtered cards use the dashboard's saved filter: the first half of 2025
and the two search-engine sources. Channel and daily cards are computed from
the mart models over the raw tables, so a card never reads a stored table
older than the raw data it is asked about and never rewrites one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.jobs import shop as shop_jobs
from quarry.operators import daysets
from quarry.plans import dashboard, reports, shop, visitors
from quarry.schemas import RAW_TABLES, SHOP_TABLES
from quarry.sources.store import publish_table
from quarry.sources.tables import read_table

#: The dashboard's saved filter: inclusive date range and exact traffic sources.
DASHBOARD_START = "2025-01-01"
DASHBOARD_END = "2025-06-30"
DASHBOARD_SOURCES = ("gsearch", "bsearch")


def _orders_sessions(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "shop_orders"), read_table(spark, base, "website_sessions")


def sales_kpis(spark: SparkSession, base: str) -> DataFrame:
    orders, _ = _orders_sessions(spark, base)
    return reports.sales_kpis(orders)


def sales_kpis_filtered(spark: SparkSession, base: str) -> DataFrame:
    orders, sessions = _orders_sessions(spark, base)
    return reports.sales_kpis(orders, sessions, DASHBOARD_START, DASHBOARD_END, DASHBOARD_SOURCES)


def monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    orders, _ = _orders_sessions(spark, base)
    return reports.monthly_revenue(orders)


def monthly_revenue_filtered(spark: SparkSession, base: str) -> DataFrame:
    orders, sessions = _orders_sessions(spark, base)
    return reports.monthly_revenue(orders, sessions, DASHBOARD_START, DASHBOARD_END, DASHBOARD_SOURCES)


def revenue_by_product(spark: SparkSession, base: str) -> DataFrame:
    return reports.revenue_by_product(read_table(spark, base, "shop_orders"), read_table(spark, base, "products"))


def _channel_table(spark: SparkSession, base: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Channel totals; with dates, the session scan skips rows outside the months they fall in."""
    sessions = read_table(spark, base, "website_sessions")
    if start and end:
        after = F.add_months(F.trunc(F.lit(end).cast("date"), "month"), 1).cast("timestamp_ntz")
        sessions = sessions.where((F.col("created_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("created_at") < after))
    return shop.channel_totals(shop.clean_sessions(sessions), read_table(spark, base, "shop_orders"))


def channel_conversion(spark: SparkSession, base: str) -> DataFrame:
    return reports.channel_conversion(_channel_table(spark, base))


def channel_conversion_filtered(spark: SparkSession, base: str) -> DataFrame:
    return reports.channel_conversion(_channel_table(spark, base, DASHBOARD_START, DASHBOARD_END),
                                      DASHBOARD_START, DASHBOARD_END, DASHBOARD_SOURCES)


def daily_trend(spark: SparkSession, base: str) -> DataFrame:
    daily = shop.daily_sales_from_totals(
        shop.daily_session_counts(read_table(spark, base, "website_sessions")),
        shop.daily_order_totals(read_table(spark, base, "shop_orders")),
        shop.daily_refund_totals(read_table(spark, base, "order_item_refunds")))
    return reports.daily_trend(daily, DASHBOARD_START, DASHBOARD_END)


def daily_trend_by_source(spark: SparkSession, base: str) -> DataFrame:
    return reports.daily_trend_by_source(read_table(spark, base, "website_sessions"),
                                         read_table(spark, base, "shop_orders"),
                                         read_table(spark, base, "order_item_refunds"),
                                         DASHBOARD_SOURCES)


def orders_by_tier_and_channel(spark: SparkSession, base: str) -> DataFrame:
    return reports.orders_by_tier_and_channel(shop_jobs.orders_enriched_from(spark, base))


def page_traffic_daily(spark: SparkSession, base: str) -> DataFrame:
    return reports.page_traffic_daily(read_table(spark, base, "website_pageviews"))


def page_traffic_daily_approx(spark: SparkSession, base: str) -> DataFrame:
    return reports.page_traffic_daily(read_table(spark, base, "website_pageviews"), approximate=True)


def repository_star_trend(spark: SparkSession, base: str) -> DataFrame:
    return reports.repository_star_trend(read_table(spark, base, "stargazers"))


def orphan_keys_report(spark: SparkSession, base: str) -> DataFrame:
    tables = {name: read_table(spark, base, name) for name in SHOP_TABLES}
    return reports.orphan_keys_report(tables)


def table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.table_row_counts({name: read_table(spark, base, name) for name in RAW_TABLES})


def channel_performance_approx(spark: SparkSession, base: str) -> DataFrame:
    return reports.channel_performance_approx(shop.clean_sessions(read_table(spark, base, "website_sessions")),
                                              read_table(spark, base, "shop_orders"))


def pageview_surrogate_key(spark: SparkSession, base: str) -> DataFrame:
    return reports.pageview_sequence(read_table(spark, base, "website_pageviews"))


def repeat_session_revenue(spark: SparkSession, base: str) -> DataFrame:
    orders, sessions = _orders_sessions(spark, base)
    return reports.repeat_session_revenue(orders, sessions)


def refund_lag(spark: SparkSession, base: str) -> DataFrame:
    return reports.refund_lag(read_table(spark, base, "order_items"), read_table(spark, base, "order_item_refunds"))


def order_funnel_daily(spark: SparkSession, base: str) -> DataFrame:
    return visitors.order_funnel_daily(read_table(spark, base, "website_pageviews"))


def channel_attribution(spark: SparkSession, base: str) -> DataFrame:
    return visitors.channel_attribution(*_orders_sessions(spark, base))


def visitor_cohorts(spark: SparkSession, base: str) -> DataFrame:
    orders, sessions = _orders_sessions(spark, base)
    return visitors.visitor_cohorts(sessions, orders)


def revenue_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    orders, sessions = _orders_sessions(spark, base)
    return visitors.revenue_reconciliation(orders, read_table(spark, base, "order_items"), sessions)


def active_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Different visitors per day and over the last 7 and 30 days, from daily visitor sets stored in ``visitor_days``.

    ``daysets.distinct_between`` counts any other range of days from the same stored sets.
    """
    sessions = read_table(spark, base, "website_sessions").select(F.to_date("created_at").alias("date"), "user_id")
    stored = publish_table(daysets.day_sets(sessions, "date", "user_id"), shop_jobs.MARTS, "visitor_days", note=base)
    return daysets.active_counts(stored, {"visitors_1d": 1, "visitors_7d": 7, "visitors_30d": 30}, "new_visitors")


def dashboard_summary(spark: SparkSession, base: str) -> DataFrame:
    """Publish the summary that the dashboard's cards are read from."""
    orders, sessions = _orders_sessions(spark, base)
    return publish_table(dashboard.dashboard_summary(shop.clean_sessions(sessions), orders), shop_jobs.MARTS, "dashboard_summary", note=base)


def product_margin_restated(spark: SparkSession, base: str, base_time: str = "2025-01-01 00:00:00") -> DataFrame:
    """Margin per month, product and category: as sold, at the list prices of the time, and at those of ``base_time``."""
    return reports.product_margin_restated(read_table(spark, base, "order_items"), read_table(spark, base, "product_prices"), base_time)
