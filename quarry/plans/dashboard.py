"""One stored summary of sessions and orders, and the dashboard cards that are read from it.

The summary holds sums at every combination of three levels: one day, one month or all time; one traffic source or all; one
device or all. A card picks the coarsest level that its filters allow, so it reads a few rows and never the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import as_decimal, percent, rounded_ratio
from quarry.plans.reports import filter_dates, filter_sources

MEASURES = {"sessions": "bigint", "orders": "bigint", "session_orders": "bigint", "revenue": "decimal(16,2)", "margin": "decimal(17,2)"}


def dashboard_summary(staged_sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, orders and money at all twelve combinations of period, source and device level.

    Orders count on their own date, with their session's source and device (NULL without one); ``session_orders`` counts them
    on their session's date instead. Facts are reduced to one row per day, source and device before the levels are formed.
    """
    visits = staged_sessions.select("website_session_id", "session_date", "utm_source", "device_type")
    sold = (orders.select("website_session_id", F.to_date("created_at").alias("order_date"), "price_usd", "cogs_usd")
            .join(visits, "website_session_id", "left"))
    margin = F.col("price_usd") - F.col("cogs_usd")
    counted = F.explode(F.array(
        F.struct(F.col("order_date").alias("day"), F.lit(1).alias("orders"), F.lit(0).alias("session_orders"), F.col("price_usd").alias("revenue"), margin.alias("margin")),
        F.struct(F.col("session_date").alias("day"), F.lit(0).alias("orders"), F.lit(1).alias("session_orders"),
                 F.lit(0).cast("decimal(6,2)").alias("revenue"), F.lit(0).cast("decimal(7,2)").alias("margin"))))
    order_facts = (sold.select("utm_source", "device_type", counted.alias("fact")).select("utm_source", "device_type", "fact.*")
                   .where(F.col("day").isNotNull()).groupBy("day", "utm_source", "device_type")
                   .agg(*[F.sum(c).alias(c) for c in ("orders", "session_orders", "revenue", "margin")]))
    visit_facts = visits.groupBy(F.col("session_date").alias("day"), "utm_source", "device_type").agg(F.count("*").alias("sessions"))
    daily = visit_facts.unionByName(order_facts, allowMissingColumns=True).withColumn("month", F.trunc("day", "month"))
    source, device = F.col("utm_source"), F.col("device_type")
    levels = [[*period, *s, *d] for period in ([F.col("day")], [F.col("month")], []) for s in ([source], []) for d in ([device], [])]
    period = F.when(F.grouping("day") == 0, "day").when(F.grouping("month") == 0, "month").otherwise("all")
    return (daily.groupingSets(levels, "day", "month", "utm_source", "device_type")
            .agg(period.alias("period"), (F.grouping("utm_source") == 1).alias("every_source"),
                 (F.grouping("device_type") == 1).alias("every_device"),
                 *[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in MEASURES.items()])
            .select("period", F.coalesce("day", "month").alias("period_start"), "every_source", "utm_source", "every_device", "device_type", *MEASURES))


def _level(summary: DataFrame, period: str, sources=None, by_source: bool = False, by_device: bool = False) -> DataFrame:
    """The summary's rows of one level; a source filter needs the rows by source."""
    chosen = summary.where((F.col("period") == period) & (F.col("every_source") == F.lit(sources is None and not by_source))
                           & (F.col("every_device") == F.lit(not by_device)))
    return filter_sources(chosen, "utm_source", sources)


def headline_card(summary: DataFrame, start=None, end=None, sources=None) -> DataFrame:
    """One row: order count, revenue, margin and average order value."""
    rows = filter_dates(_level(summary, "all" if start is None and end is None else "day", sources), "period_start", start, end)
    totals = rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(MEASURES[c]).alias(c) for c in ("orders", "revenue", "margin")])
    return totals.select("orders", "revenue", "margin", rounded_ratio("revenue", as_decimal("orders")).alias("avg_order_value"))


def month_card(summary: DataFrame, start=None, end=None, sources=None) -> DataFrame:
    """Orders, revenue and margin per order month with at least one order."""
    rows = filter_dates(_level(summary, "month" if start is None and end is None else "day", sources), "period_start", start, end)
    return (rows.groupBy(F.trunc("period_start", "month").alias("order_month"))
            .agg(*[F.sum(c).cast(MEASURES[c]).alias(c) for c in ("orders", "revenue", "margin")]).where("orders > 0").orderBy("order_month"))


def channel_card(summary: DataFrame, start=None, end=None, sources=None) -> DataFrame:
    """Conversion per traffic source and device; dates select whole months of the sessions."""
    rows = filter_dates(_level(summary, "all" if start is None and end is None else "month", sources, True, True), "period_start", start, end)
    return (rows.groupBy("utm_source", "device_type").agg(F.sum("sessions").alias("sessions"), F.sum("session_orders").alias("orders"))
            .where("sessions > 0")
            .select("utm_source", "device_type", "sessions", "orders", percent(as_decimal("orders"), as_decimal("sessions")).alias("conversion_rate")))


def day_card(summary: DataFrame, start=None, end=None, sources=None) -> DataFrame:
    """Orders, revenue and conversion per day with a session."""
    rows = (filter_dates(_level(summary, "day", sources), "period_start", start, end).groupBy(F.col("period_start").alias("date"))
            .agg(*[F.sum(c).cast(MEASURES[c]).alias(c) for c in ("sessions", "orders", "revenue")]).where("sessions > 0"))
    return rows.select("date", F.col("orders").alias("total_orders"), "revenue",
                       percent(as_decimal("orders"), as_decimal("sessions")).alias("conversion_rate")).orderBy("date")
