"""Streams over folders of arriving files, each with a standing target and checkpoint.

`base` holds one folder of Parquet files per raw table, to which new files are added. A run takes in
all files that arrived since the last one and stops; run it again, or on a timer, to go on.
Targets and progress live under `streams` in the session's warehouse folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.store import table_location
from quarry.sources.tables import read_table, table_path
from quarry.streaming import jobs as streams


def _places(spark: SparkSession, name: str) -> tuple[str, str]:
    return table_location(spark, "streams", name), table_location(spark, "streams", f"_progress/{name}")


def follow_pageviews(spark: SparkSession, base: str) -> DataFrame:
    """Add newly arrived pageviews to the staged table; returns the whole table."""
    target, progress = _places(spark, "pageviews")
    streams.land_pageviews(spark, table_path(spark, base, "website_pageviews"), target, progress)
    return spark.read.parquet(target)


def follow_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Add newly arrived forecasts to the flat table, each distinct record once; returns the whole table."""
    target, progress = _places(spark, "forecasts")
    streams.flatten_forecast_stream(spark, table_path(spark, base, "forecasts"), target, progress)
    return spark.read.parquet(target)


def follow_stars(spark: SparkSession, base: str) -> DataFrame:
    """Add newly arrived stars with their repository's branches; returns the whole table."""
    target, progress = _places(spark, "star_activity")
    streams.star_activity_stream(spark, table_path(spark, base, "stargazers"), read_table(spark, base, "branches"), target, progress)
    return spark.read.parquet(target)


def follow_daily_sales(spark: SparkSession, base: str) -> DataFrame:
    """Bring the daily sales table up to date with newly arrived sessions, orders and refunds."""
    target, progress = _places(spark, "daily_sales")
    sources = [table_path(spark, base, t) for t in ("website_sessions", "shop_orders", "order_item_refunds")]
    streams.daily_sales_stream(spark, *sources, target, progress)
    return streams.read_daily_sales(spark, target)
