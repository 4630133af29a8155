"""Exporting marts as files for readers outside the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.jobs import shop as shop_jobs
from quarry.operators.keys import dense_key
from quarry.plans.shop import DISPLAY_ORDER, display_keys, display_order
from quarry.session import new_run_folder

MARTS = {
    "daily_sales": shop_jobs.build_daily_sales,
    "channel_performance": shop_jobs.build_channel_performance,
    "product_performance": shop_jobs.build_product_performance,
}


def positions(mart: DataFrame, name: str) -> DataFrame:
    """Add each row's place in the mart's presentation order; tied rows share the first one's place."""
    ties = Window.partitionBy(*[c for c, _ in DISPLAY_ORDER[name]])
    return dense_key(mart, "nth", order_by=display_keys(name)).withColumn("position", F.min("nth").over(ties)).drop("nth")


def sales_report_export(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Export the daily, channel and product marts as CSV, each in its presentation order.

    Each mart goes to `<folder>/<mart>`, a new folder of header CSV files with all columns; read in the order of their
    names, the files give the rows in order. Without `folder`, a new one on shared storage is
    used. Returns what was exported: mart, position, the row's keys and its revenue.
    """
    folder = folder or new_run_folder(spark, "sales-report")
    exported = None
    for name, build in MARTS.items():
        mart = build(spark, base)
        display_order(mart, name).write.option("header", True).csv(f"{folder.rstrip('/')}/{name}")
        placed = positions(mart, name)
        pick = lambda column, kind: (F.col(column) if column in placed.columns else F.lit(None)).cast(kind)
        period = {"daily_sales": "date", "channel_performance": "session_month"}.get(name, "")
        rows = placed.select(
            F.lit(name).alias("mart"), F.col("position").cast("bigint").alias("position"), pick(period, "date").alias("period"),
            *[pick(c, "string").alias(c) for c in ("utm_source", "utm_campaign", "device_type")],
            pick("product_id", "int").alias("product_id"), F.col("revenue").cast("decimal(16,2)").alias("revenue"))
        exported = rows if exported is None else exported.unionByName(rows)
    return exported
