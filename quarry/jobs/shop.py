"""Shop jobs: read the raw tables under a base location, build, publish.

Each function takes a session and the base location of the raw tables and
returns the resulting DataFrame. Staging models are published as session
views; the marts are published as stored tables in ``shop_marts`` or another
namespace. Warehouses built from different inputs need namespaces of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.clustering import clustered
from quarry.plans import shop, visitors
from quarry.sources.store import open_snapshot, publish_table, publish_view
from quarry.sources.tables import read_table

MARTS = "shop_marts"


def staged_sessions(spark: SparkSession, base: str) -> DataFrame:
    return publish_view(shop.clean_sessions(read_table(spark, base, "website_sessions")), "stg_sessions")


def staged_orders(spark: SparkSession, base: str) -> DataFrame:
    return publish_view(shop.clean_orders(read_table(spark, base, "shop_orders")), "stg_orders")


def staged_order_items(spark: SparkSession, base: str) -> DataFrame:
    return publish_view(
        shop.clean_order_items(read_table(spark, base, "order_items"), read_table(spark, base, "products")),
        "stg_order_items")


def staged_pageviews(spark: SparkSession, base: str) -> DataFrame:
    return publish_view(shop.clean_pageviews(read_table(spark, base, "website_pageviews")), "stg_pageviews")


def staged_refunds(spark: SparkSession, base: str) -> DataFrame:
    return publish_view(shop.clean_refunds(read_table(spark, base, "order_item_refunds")), "stg_refunds")


def holds_input(spark: SparkSession, name: str, base: str, namespace: str = MARTS) -> bool:
    """Whether the stored mart was last built from the raw tables at ``base``."""
    return open_snapshot(spark, namespace).note(name) == base


def build_daily_sales(spark: SparkSession, base: str, namespace: str = MARTS) -> DataFrame:
    mart = shop.daily_sales(read_table(spark, base, "website_sessions"),
                            read_table(spark, base, "shop_orders"),
                            read_table(spark, base, "order_item_refunds"))
    return publish_table(mart, namespace, "daily_sales", note=base)


def build_channel_performance(spark: SparkSession, base: str, namespace: str = MARTS) -> DataFrame:
    mart = shop.channel_performance(shop.clean_sessions(read_table(spark, base, "website_sessions")),
                                    read_table(spark, base, "shop_orders"))
    return publish_table(mart, namespace, "channel_performance", note=base)


def build_product_performance(spark: SparkSession, base: str, namespace: str = MARTS) -> DataFrame:
    mart = shop.product_performance(read_table(spark, base, "order_items"),
                                    read_table(spark, base, "products"),
                                    read_table(spark, base, "order_item_refunds"))
    return publish_table(mart, namespace, "product_performance", note=base)


def orders_enriched_from(spark: SparkSession, base: str) -> DataFrame:
    """The wide order rows over the raw tables at ``base`` (not stored)."""
    return shop.orders_enriched(read_table(spark, base, "shop_orders"),
                                read_table(spark, base, "website_sessions"),
                                read_table(spark, base, "products"),
                                read_table(spark, base, "order_items"),
                                read_table(spark, base, "order_item_refunds"))


def build_orders_enriched(spark: SparkSession, base: str, namespace: str = MARTS) -> DataFrame:
    """Publish the wide order table, stored partitioned by order month.

    The month layout is the one the incremental refresh maintains, and a
    reader filtering on ``order_month`` touches only the matching folders.
    """
    return publish_table(orders_enriched_from(spark, base), namespace, "orders_enriched", partition_by=["order_month"], note=base)


def build_session_journeys(spark: SparkSession, base: str, namespace: str = MARTS) -> DataFrame:
    """Publish the journey table: one row per session with its pages and orders.

    Its files are clustered by session date and traffic source, so that the dashboard's filters on either skip most of them.
    """
    sessions = read_table(spark, base, "website_sessions")
    journeys = visitors.session_journeys(sessions,
                                         read_table(spark, base, "website_pageviews"),
                                         read_table(spark, base, "shop_orders"))
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    journeys = clustered(journeys, ["session_date", "utm_source"], files, limits_from=shop.clean_sessions(sessions))
    return publish_table(journeys, namespace, "session_journeys", note=base)
