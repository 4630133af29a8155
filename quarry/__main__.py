"""Run one job from the command line.

    python -m quarry <job> <source> [--master local[8]] [--show 20] [--save <folder>]

The source is the folder of the raw tables, for the loaders the folder of the exports (one folder per table) or the
database's JDBC address. Jobs that publish tables write them under the session's warehouse folder.
A job's first rows are printed, marts in their presentation order; ``--save`` writes all rows as Parquet.
"""

from __future__ import annotations

import argparse

from quarry.jobs import arrivals, exports, feeds, incremental, loading, quality, refresh, reports, shop
from quarry.plans.shop import DISPLAY_ORDER, display_order
from quarry.schemas import FEED_TABLES, SHOP_TABLES
from quarry.session import build_session


def _folders(source: str, tables) -> dict[str, str]:
    return {name: f"{source.rstrip('/')}/{name}" for name in tables}


JOBS = {
    "load_shop_csv": lambda spark, source: loading.load_shop_csv(spark, _folders(source, SHOP_TABLES)),
    "land_feed_json": lambda spark, source: loading.land_feed_json(spark, _folders(source, FEED_TABLES)),
    "snapshot_shop": loading.snapshot_shop,
    "refresh_staging": lambda spark, base: refresh.refresh_layer(spark, base, "staging"),
    "refresh_marts": lambda spark, base: refresh.refresh_layer(spark, base, "marts"),
    "refresh_published_orders": incremental.refresh_published_orders,
    "follow_pageviews": arrivals.follow_pageviews,
    "follow_forecasts": arrivals.follow_forecasts,
    "follow_stars": arrivals.follow_stars,
    "follow_daily_sales": arrivals.follow_daily_sales,
    "sales_report_export": exports.sales_report_export,
    "session_journeys": shop.build_session_journeys,
    "order_funnel_daily": reports.order_funnel_daily,
    "channel_attribution": reports.channel_attribution,
    "visitor_cohorts": reports.visitor_cohorts,
    "revenue_reconciliation": reports.revenue_reconciliation,
    "forecast_drift": feeds.forecast_drift,
    "daily_sales": shop.build_daily_sales,
    "channel_performance": shop.build_channel_performance,
    "product_performance": shop.build_product_performance,
    "orders_enriched": shop.build_orders_enriched,
    "forecast_wide": feeds.build_forecast_wide,
    "star_activity_wide": feeds.build_star_activity_wide,
    "forecast_feed_build": feeds.forecast_feed_build,
    "star_feed_build": feeds.star_feed_build,
    "latest_forecast_per_slot": feeds.latest_forecast_per_slot,
    "shop_warehouse_refresh": refresh.shop_warehouse_refresh,
    "resume_shop_warehouse_refresh": lambda spark, base: refresh.refresh_shop_warehouse(spark, base, resume=True),
    "shop_contract_violations": refresh.enforce_shop_contracts,
    "sales_kpis": reports.sales_kpis,
    "monthly_revenue": reports.monthly_revenue,
    "revenue_by_product": reports.revenue_by_product,
    "channel_conversion": reports.channel_conversion,
    "daily_trend": reports.daily_trend,
    "orders_by_tier_and_channel": reports.orders_by_tier_and_channel,
    "page_traffic_daily": reports.page_traffic_daily,
    "repository_star_trend": reports.repository_star_trend,
    "orphan_keys_report": reports.orphan_keys_report,
    "table_row_counts": reports.table_row_counts,
    "repeat_session_revenue": reports.repeat_session_revenue,
    "refund_lag": reports.refund_lag,
    "negative_revenue_orders": quality.negative_revenue_orders,
    "sessions_with_unknown_device": quality.sessions_with_unknown_device,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description="Run one quarry job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("base", help="folder of the raw tables or exports, or a JDBC address")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--save", default=None, help="new folder for all resulting rows, as Parquet")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.base)
    if result is not None:
        if args.save:
            result.write.parquet(args.save)
            result = spark.read.parquet(args.save)
        if args.job in DISPLAY_ORDER:
            result = display_order(result, args.job)
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
