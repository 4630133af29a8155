"""Staging models and marts of the web shop.

Staging models rename, type and decorate one raw table each. Marts combine
them: daily sales, channel performance, product performance and one wide row
per order. Every function is ``DataFrame -> DataFrame``; nothing is executed
until a caller writes or collects the result.

Plan notes for large inputs:

* Facts are aggregated to the join grain *before* joining (orders per
  session, items and refunds per order, refunds per product), so each join
  sees at most one row per key on the aggregated side and a hot key cannot
  fan out inside a join task.
* Distinct counts over unique keys are written as counts of pre-aggregated
  rows, which avoids the ``Expand`` that two ``count_distinct`` calls need.
* Small dimensions (products) are left to the planner: Spark broadcasts a
  side only when its measured size is under the broadcast threshold and
  falls back to a shuffled join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import (
    DEFAULT_CAMPAIGN,
    DEFAULT_SOURCE,
    as_decimal,
    channel_group,
    date_buckets,
    decode_flag,
    percent,
    rounded_ratio,
    value_tier,
)


def _zero(c: str | Column, dtype: str) -> Column:
    """Coalesce a measure to zero after an outer join, keeping its type."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0).cast(dtype))


# --- staging -----------------------------------------------------------------

def clean_sessions(sessions: DataFrame) -> DataFrame:
    """Decode the repeat flag, default missing source and campaign, add calendar buckets.

    Only NULL is defaulted: empty strings and case or space variants of a
    source are kept as they are, so they stay visible as their own groups.
    """
    return sessions.select(
        "website_session_id",
        "created_at",
        "user_id",
        decode_flag("is_repeat_session").alias("is_repeat_session"),
        F.coalesce("utm_source", F.lit(DEFAULT_SOURCE)).alias("utm_source"),
        F.coalesce("utm_campaign", F.lit(DEFAULT_CAMPAIGN)).alias("utm_campaign"),
        "utm_content",
        "device_type",
        "http_referer",
        *date_buckets("created_at", "session"),
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Add the exact margin and the order's calendar buckets."""
    return orders.select(
        "order_id",
        "created_at",
        "website_session_id",
        "user_id",
        "primary_product_id",
        "items_purchased",
        "price_usd",
        "cogs_usd",
        (F.col("price_usd") - F.col("cogs_usd")).alias("margin_usd"),
        *date_buckets("created_at", "order"),
    )


def clean_order_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Attach the product name, decode the primary-item flag, add the exact margin.

    Items of unknown products are kept with a NULL name.
    """
    names = products.select("product_id", "product_name")
    return items.join(names, "product_id", "left").select(
        "order_item_id",
        "created_at",
        "order_id",
        "product_id",
        "product_name",
        decode_flag("is_primary_item").alias("is_primary_item"),
        "price_usd",
        "cogs_usd",
        (F.col("price_usd") - F.col("cogs_usd")).alias("margin_usd"),
    )


def clean_pageviews(pageviews: DataFrame) -> DataFrame:
    """Add the pageview's calendar day; pageviews of unknown sessions are kept."""
    return pageviews.select(
        "website_pageview_id",
        "created_at",
        "website_session_id",
        "pageview_url",
        F.to_date("created_at").alias("pageview_date"),
    )


def clean_refunds(refunds: DataFrame) -> DataFrame:
    """Add the refund's calendar day; refunds of unknown items are kept."""
    return refunds.select(
        "order_item_refund_id",
        "created_at",
        "order_item_id",
        "order_id",
        "refund_amount_usd",
        F.to_date("created_at").alias("refund_date"),
    )


# --- daily sales ------------------------------------------------------------------

DAILY_SALES_COLUMNS = [
    "date", "total_sessions", "total_orders", "items_sold", "conversion_rate", "revenue",
    "cogs", "margin", "total_refunds", "refund_amount", "net_revenue",
]


def daily_session_counts(sessions: DataFrame) -> DataFrame:
    """Sessions per calendar day of their start."""
    return (sessions.groupBy(F.to_date("created_at").alias("date"))
            .agg(F.count("*").alias("total_sessions")))


def daily_order_totals(orders: DataFrame) -> DataFrame:
    """Orders, items, revenue, cost and margin per calendar day of the order."""
    return (orders.groupBy(F.to_date("created_at").alias("date"))
            .agg(F.count("*").alias("total_orders"),
                 F.sum(F.col("items_purchased").cast("bigint")).alias("items_sold"),
                 F.sum("price_usd").alias("revenue"),
                 F.sum("cogs_usd").alias("cogs"),
                 F.sum(F.col("price_usd") - F.col("cogs_usd")).alias("margin")))


def daily_refund_totals(refunds: DataFrame) -> DataFrame:
    """Refund rows and amounts per calendar day of the refund."""
    return (refunds.groupBy(F.to_date("created_at").alias("date"))
            .agg(F.count("*").alias("total_refunds"),
                 F.sum("refund_amount_usd").alias("refund_amount")))


def daily_sales_from_totals(days: DataFrame, orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Align per-day totals on the session days and derive the ratios.

    Days without a session are dropped even when they hold orders or refunds;
    each fact stays on its own date, so conversion can exceed 100 and net
    revenue can be negative.
    """
    return daily_ratios(days.join(orders, "date", "left").join(refunds, "date", "left"))


def daily_ratios(totals: DataFrame) -> DataFrame:
    """The daily sales table from one row of totals per day; missing totals count as 0."""
    revenue = _zero("revenue", "decimal(16,2)")
    refund_amount = _zero("refund_amount", "decimal(16,2)")
    return totals.select(
        "date",
        "total_sessions",
        _zero("total_orders", "bigint").alias("total_orders"),
        _zero("items_sold", "bigint").alias("items_sold"),
        percent(as_decimal(_zero("total_orders", "bigint")), as_decimal("total_sessions"))
        .alias("conversion_rate"),
        revenue.alias("revenue"),
        _zero("cogs", "decimal(16,2)").alias("cogs"),
        _zero("margin", "decimal(17,2)").alias("margin"),
        _zero("total_refunds", "bigint").alias("total_refunds"),
        refund_amount.alias("refund_amount"),
        (revenue - refund_amount).alias("net_revenue"),
    )


def daily_sales(sessions: DataFrame, orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per day with traffic: sessions, orders, items, conversion, money and refunds.

    Takes raw or staged tables (only ``created_at`` and the measures are read).
    Each input is reduced to one row per day before the two outer joins, so
    the joins are over a few thousand rows whatever the input size.
    """
    return daily_sales_from_totals(
        daily_session_counts(sessions), daily_order_totals(orders), daily_refund_totals(refunds))


# --- channel performance ---------------------------------------------------------

CHANNEL_KEYS = ["session_month", "utm_source", "utm_campaign", "device_type"]


def orders_per_session(orders: DataFrame) -> DataFrame:
    """Order count, revenue and margin per website session id."""
    return (orders.groupBy("website_session_id")
            .agg(F.count("order_id").alias("n_orders"),
                 F.sum("price_usd").alias("revenue"),
                 F.sum(F.col("price_usd") - F.col("cogs_usd")).alias("margin")))


def channel_totals(staged_sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, orders, revenue and margin per channel group, before ratios.

    Orders are credited to their session's month and group; orders of
    unknown sessions drop out. Session and order ids are unique keys, so
    counting session rows and summing per-session order counts gives the
    distinct counts without a distinct aggregate.
    """
    per_session = orders_per_session(orders)
    return (staged_sessions.select("website_session_id", *CHANNEL_KEYS)
            .join(per_session, "website_session_id", "left")
            .groupBy(*CHANNEL_KEYS)
            .agg(F.count("website_session_id").alias("sessions"),
                 F.coalesce(F.sum("n_orders"), F.lit(0).cast("bigint")).alias("orders"),
                 _zero(F.sum("revenue"), "decimal(16,2)").alias("revenue"),
                 _zero(F.sum("margin"), "decimal(17,2)").alias("margin")))


def channel_ratios(totals: DataFrame) -> DataFrame:
    """Conversion, revenue per session and average order value from channel totals."""
    return totals.select(
        *CHANNEL_KEYS,
        "sessions",
        "orders",
        percent(as_decimal("orders"), as_decimal("sessions")).alias("conversion_rate"),
        F.col("revenue").cast("decimal(16,2)").alias("revenue"),
        F.col("margin").cast("decimal(17,2)").alias("margin"),
        rounded_ratio("revenue", as_decimal("sessions")).alias("revenue_per_session"),
        rounded_ratio("revenue", as_decimal("orders")).alias("avg_order_value"),
    )


def channel_performance(staged_sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per session month, source, campaign and device: traffic, orders, money, ratios.

    ``staged_sessions`` is the output of :func:`clean_sessions`. A group with
    no orders has zero revenue and a NULL average order value.
    """
    return channel_ratios(channel_totals(staged_sessions, orders))


# --- product performance ---------------------------------------------------------

def product_performance(items: DataFrame, products: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per product sold: units, orders, primary and cross-sell counts, money, refunds.

    ``items`` are raw order items. A NULL primary flag counts as neither kind.
    Refunds are matched to items by item id (refunds of unknown items are
    dropped) and totalled per product before the final join, so the join is
    one row per product on each side.
    """
    return product_ratios(product_item_totals(items).join(product_refund_totals(refunds, items), "product_id", "left"), products)


def product_item_totals(items: DataFrame) -> DataFrame:
    """Units, orders, primary and cross-sell counts and money per product sold."""
    flag = F.col("is_primary_item")
    return (items.groupBy("product_id")
            .agg(F.count("*").alias("units_sold"),
                 F.count_distinct("order_id").alias("orders_with_product"),
                 F.count_if(decode_flag(flag)).alias("times_as_primary"),
                 F.count_if(~decode_flag(flag)).alias("times_as_cross_sell"),
                 F.sum("price_usd").alias("revenue"),
                 F.sum("cogs_usd").alias("cogs"),
                 F.sum(F.col("price_usd") - F.col("cogs_usd")).alias("margin")))


def product_refund_totals(refunds: DataFrame, items: DataFrame) -> DataFrame:
    """Refund rows and amount per product, for refunds of known items."""
    return (refunds.select("order_item_id", "refund_amount_usd")
            .join(items.select("order_item_id", "product_id"), "order_item_id", "inner")
            .groupBy("product_id")
            .agg(F.count("*").alias("refund_count"),
                 F.sum("refund_amount_usd").alias("refund_amount")))


def product_ratios(totals: DataFrame, products: DataFrame) -> DataFrame:
    """The product table from totals per product: names and ratios added."""
    names = products.select("product_id", "product_name")
    return (totals.join(names, "product_id", "left")
            .select(
                "product_id",
                "product_name",
                "units_sold",
                "orders_with_product",
                "times_as_primary",
                "times_as_cross_sell",
                "revenue",
                "cogs",
                "margin",
                percent("margin", "revenue").alias("margin_pct"),
                _zero("refund_count", "bigint").alias("refund_count"),
                _zero("refund_amount", "decimal(16,2)").alias("refund_amount"),
                percent(as_decimal(_zero("refund_count", "bigint")), as_decimal("units_sold"))
                .alias("refund_rate")))


# --- presentation order ---------------------------------------------------------

#: How each mart is shown: stored Parquet keeps no row order, so the order is
#: applied when rows are presented, not when they are written.
DISPLAY_ORDER = {
    "daily_sales": (("date", "asc"),),
    "channel_performance": (("session_month", "desc"), ("revenue", "desc")),
    "product_performance": (("revenue", "desc"),),
}


def display_keys(mart: str) -> list[Column]:
    """Sort keys of a mart's presentation order."""
    return [F.col(c).asc_nulls_last() if how == "asc" else F.col(c).desc_nulls_last()
            for c, how in DISPLAY_ORDER[mart]]


def display_order(df: DataFrame, mart: str) -> DataFrame:
    """``df`` sorted the way the mart is presented (ties keep no particular order)."""
    return df.orderBy(*display_keys(mart))


# --- wide order table ------------------------------------------------------------

ORDERS_ENRICHED_COLUMNS = [
    "order_id", "created_at", "order_date", "order_week", "order_month", "order_year", "user_id",
    "items_purchased", "price_usd", "cogs_usd", "margin_usd", "website_session_id", "utm_source",
    "utm_campaign", "utm_content", "device_type", "http_referer", "is_repeat_session",
    "primary_product_id", "primary_product_name", "item_count", "cross_sell_count", "has_cross_sell",
    "refund_count", "refund_amount", "has_refund", "net_revenue", "order_tier", "channel_group",
]


def item_totals_per_order(items: DataFrame) -> DataFrame:
    """Item rows and cross-sell rows per order; a NULL flag counts as cross-sell."""
    return (items.groupBy("order_id")
            .agg(F.count("*").alias("item_count"),
                 F.count_if(~F.coalesce(decode_flag("is_primary_item"), F.lit(False)))
                 .alias("cross_sell_count")))


def refund_totals_per_order(refunds: DataFrame) -> DataFrame:
    """Refund rows and amount per order."""
    return (refunds.groupBy("order_id")
            .agg(F.count("*").alias("refund_count"),
                 F.sum("refund_amount_usd").alias("refund_amount")))


def enrich_orders(staged_orders: DataFrame, staged_sessions: DataFrame, products: DataFrame,
                  item_totals: DataFrame, refund_totals: DataFrame) -> DataFrame:
    """Assemble the wide order rows from per-order totals (see :func:`orders_enriched`)."""
    session_cols = staged_sessions.select(
        F.col("website_session_id").alias("session_key"),
        F.col("website_session_id").alias("session_id"),
        "utm_source", "utm_campaign", "utm_content", "device_type", "http_referer",
        "is_repeat_session")
    names = products.select(F.col("product_id").alias("primary_product_id"),
                            F.col("product_name").alias("primary_product_name"))
    refund_amount = _zero("refund_amount", "decimal(16,2)")
    joined = (staged_orders
              .join(item_totals, "order_id", "left")
              .join(refund_totals, "order_id", "left")
              .join(session_cols, F.col("website_session_id") == F.col("session_key"), "left")
              .join(names, "primary_product_id", "left"))
    return joined.select(
        "order_id", "created_at", "order_date", "order_week", "order_month", "order_year",
        "user_id", "items_purchased", "price_usd", "cogs_usd", "margin_usd",
        F.col("session_id").alias("website_session_id"),
        "utm_source", "utm_campaign", "utm_content", "device_type", "http_referer",
        "is_repeat_session", "primary_product_id", "primary_product_name",
        _zero("item_count", "bigint").alias("item_count"),
        _zero("cross_sell_count", "bigint").alias("cross_sell_count"),
        (F.col("cross_sell_count") > 0).alias("has_cross_sell"),
        _zero("refund_count", "bigint").alias("refund_count"),
        refund_amount.alias("refund_amount"),
        F.when(F.col("refund_count") > 0, F.lit(True)).alias("has_refund"),
        (F.col("price_usd") - refund_amount).alias("net_revenue"),
        value_tier("price_usd").alias("order_tier"),
        channel_group("utm_source").alias("channel_group"),
    )


def orders_enriched(orders: DataFrame, sessions: DataFrame, products: DataFrame,
                    items: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per order with session, primary product, item and refund totals.

    Inputs are raw tables. Flags are three-valued on purpose: ``has_refund``
    is TRUE or NULL, and ``has_cross_sell`` is NULL for an order without
    items. An order whose session is unknown keeps a NULL session id and
    falls into the "Other" channel group. Refunds are charged to their
    order, whatever day they happen.
    """
    return enrich_orders(clean_orders(orders), clean_sessions(sessions), products,
                         item_totals_per_order(items), refund_totals_per_order(refunds))
