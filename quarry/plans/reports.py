"""Dashboard cards and operational reports over the shop and feed tables.

Cards answer the dashboard's questions with optional filters: an inclusive
date range and a list of exact traffic sources. The source of an order is
its session's source (NULL read as ``direct``); an order whose session is
unknown has no source and never passes a source filter.

Reports cover what no mart answers yet: page traffic per day, orders per
tier and channel, orphan keys between the shop tables, star trends per
repository, and row counts per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import DEFAULT_SOURCE, as_decimal, decode_flag, percent, rounded_ratio
from quarry.operators.keys import dense_key
from quarry.plans import shop


# --- filters ------------------------------------------------------------------

def filter_dates(df: DataFrame, column: str | Column, start=None, end=None) -> DataFrame:
    """Rows whose ``column`` lies from ``start`` to ``end``, both inclusive; open ends allowed."""
    c = F.col(column) if isinstance(column, str) else column
    if start is not None:
        df = df.where(c >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(c <= F.lit(end).cast("date"))
    return df


def filter_sources(df: DataFrame, column: str | Column, values=None) -> DataFrame:
    """Rows whose ``column`` is exactly one of ``values`` (no filter when ``None``)."""
    if values is None:
        return df
    c = F.col(column) if isinstance(column, str) else column
    return df.where(c.isin(*values))


def sessions_from_sources(sessions: DataFrame, sources) -> DataFrame:
    """Ids of the sessions whose source (NULL read as ``direct``) is one of ``sources``."""
    return sessions.where(from_sources(sources)).select("website_session_id")


def from_sources(sources) -> Column:
    """Whether a raw session came from one of ``sources``, in a form that reaches the file scan."""
    named = F.col("utm_source").isin(*sources)
    return named | F.col("utm_source").isNull() if DEFAULT_SOURCE in sources else named


def orders_in_scope(orders: DataFrame, sessions: DataFrame | None = None, start=None, end=None,
                    sources=None) -> DataFrame:
    """Orders passing the dashboard filters: order date range and session source.

    The source filter is a semi join against the matching session ids, so
    each order is kept at most once and no session column is carried along.
    """
    orders = filter_dates(orders, F.to_date("created_at"), start, end)
    if sources is not None:
        orders = orders.join(sessions_from_sources(sessions, sources), "website_session_id", "left_semi")
    return orders


# --- cards -------------------------------------------------------------------------

def sales_kpis(orders: DataFrame, sessions: DataFrame | None = None, start=None, end=None,
               sources=None) -> DataFrame:
    """One row: order count, revenue, margin and average order value.

    Always one row, even when no order passes the filters (zero counts and
    sums, NULL average).
    """
    scoped = orders_in_scope(orders, sessions, start, end, sources)
    totals = scoped.agg(F.count("*").alias("orders"),
                        F.coalesce(F.sum("price_usd"), F.lit(0).cast("decimal(16,2)")).alias("revenue"),
                        F.coalesce(F.sum(F.col("price_usd") - F.col("cogs_usd")),
                                   F.lit(0).cast("decimal(17,2)")).alias("margin"))
    return totals.select("orders", "revenue", "margin",
                         rounded_ratio("revenue", as_decimal("orders")).alias("avg_order_value"))


def monthly_revenue(orders: DataFrame, sessions: DataFrame | None = None, start=None, end=None,
                    sources=None) -> DataFrame:
    """Orders, revenue and margin per order month with at least one passing order."""
    scoped = orders_in_scope(orders, sessions, start, end, sources)
    return (scoped.groupBy(F.trunc(F.to_date("created_at"), "month").alias("order_month"))
            .agg(F.count("*").alias("orders"),
                 F.sum("price_usd").alias("revenue"),
                 F.sum(F.col("price_usd") - F.col("cogs_usd")).alias("margin"))
            .orderBy("order_month"))


def revenue_by_product(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders and revenue per primary product name; a whole order counts for its primary product.

    Orders are totalled per product id first, so the name lookup joins one
    row per product id; unknown products form one group with a NULL name.
    """
    per_id = (orders.groupBy("primary_product_id")
              .agg(F.count("*").alias("orders"), F.sum("price_usd").alias("revenue")))
    names = products.select(F.col("product_id").alias("primary_product_id"),
                            F.col("product_name").alias("primary_product_name"))
    return (per_id.join(names, "primary_product_id", "left")
            .groupBy("primary_product_name")
            .agg(F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(16,2)").alias("revenue"))
            .orderBy(F.col("revenue").desc()))


def channel_conversion(channel: DataFrame, start=None, end=None, sources=None) -> DataFrame:
    """Conversion per source and device, from summed session and order counts of the channel table.

    The date filter applies to ``session_month``, the only date the channel
    table has.
    """
    scoped = filter_sources(filter_dates(channel, "session_month", start, end), "utm_source", sources)
    return (scoped.groupBy("utm_source", "device_type")
            .agg(F.sum("sessions").alias("sessions"), F.sum("orders").alias("orders"))
            .select("utm_source", "device_type", "sessions", "orders",
                    percent(as_decimal("orders"), as_decimal("sessions")).alias("conversion_rate")))


def daily_trend(daily: DataFrame, start=None, end=None) -> DataFrame:
    """Orders, revenue and conversion per day of the daily sales table, in a date range."""
    return (filter_dates(daily, "date", start, end)
            .select("date", "total_orders", "revenue", "conversion_rate")
            .orderBy("date"))


def daily_trend_by_source(sessions: DataFrame, orders: DataFrame, refunds: DataFrame, sources) -> DataFrame:
    """Daily sales rebuilt over the sessions of chosen sources, their orders and those orders' refunds.

    The daily table has no source column, so the subset is taken on the raw
    facts (two semi joins) and the daily rules are applied again.
    """
    chosen = sessions.where(from_sources(sources))
    chosen_orders = orders.join(chosen.select("website_session_id"), "website_session_id", "left_semi")
    chosen_refunds = refunds.join(chosen_orders.select("order_id"), "order_id", "left_semi")
    daily = shop.daily_sales_from_totals(
        shop.daily_session_counts(chosen), shop.daily_order_totals(chosen_orders),
        shop.daily_refund_totals(chosen_refunds))
    return daily.select("date", "total_sessions", "total_orders", "conversion_rate", "revenue",
                        "refund_amount", "net_revenue").orderBy("date")


# --- reports ---------------------------------------------------------------------

def orders_by_tier_and_channel(enriched: DataFrame) -> DataFrame:
    """Orders, revenue, refunded orders and net revenue per value tier and channel group."""
    return (enriched.groupBy("order_tier", "channel_group")
            .agg(F.count("*").alias("orders"),
                 F.sum("price_usd").alias("revenue"),
                 F.count_if(F.col("has_refund")).alias("refunded_orders"),
                 F.sum("net_revenue").alias("net_revenue")))


def page_traffic_daily(pageviews: DataFrame, approximate: bool = False, rsd: float = 0.02) -> DataFrame:
    """Pageviews and distinct sessions per day and exact page URL.

    The exact form de-duplicates (day, page, session) before counting, and
    counts per task before the final shuffle, so a crawler session with a
    large share of all pageviews does not concentrate in one task. The
    approximate form keeps a HyperLogLog sketch per group instead
    (``rsd`` is its relative standard deviation).
    """
    sessions = (F.approx_count_distinct("website_session_id", rsd) if approximate
                else F.count_distinct("website_session_id"))
    return (pageviews.groupBy(F.to_date("created_at").alias("pageview_date"), "pageview_url")
            .agg(F.count("*").alias("pageviews"), sessions.alias("sessions")))


def repository_star_trend(stars: DataFrame) -> DataFrame:
    """Distinct stargazers gained per repository and month, with the running total.

    The running total is a window over the per-month rows of one repository,
    so even the most starred repository contributes only one row per month
    to its window.
    """
    monthly = (stars.groupBy(F.col("repository"), F.trunc(F.to_date("starred_at"), "month").alias("star_month"))
               .agg(F.count_distinct("user_id").alias("new_stars")))
    to_date = Window.partitionBy("repository").orderBy("star_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("repository", "star_month", "new_stars",
                          F.sum("new_stars").over(to_date).alias("total_stars"))


#: Undeclared foreign keys of the shop: (child, column, parent, parent column).
SHOP_RELATIONSHIPS = (
    ("shop_orders", "website_session_id", "website_sessions", "website_session_id"),
    ("website_pageviews", "website_session_id", "website_sessions", "website_session_id"),
    ("shop_orders", "primary_product_id", "products", "product_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_item_refunds", "order_id", "shop_orders", "order_id"),
    ("order_item_refunds", "order_item_id", "order_items", "order_item_id"),
)


def parent_keys(parent: DataFrame, parent_column: str) -> DataFrame:
    """The distinct keys of a parent table, flagged ``found`` for an outer join."""
    return parent.select(F.col(parent_column).alias("key")).distinct().withColumn("found", F.lit(True))


def orphan_keys(child: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """One row: child rows, orphan rows and distinct orphan keys of one relationship.

    ``keys`` is the parent's :func:`parent_keys`. The child is first reduced
    to one row per key with its row count, so a key held by a large share of
    the rows (a hot orphan) is a single row by the time it meets the parent
    keys in the join.
    """
    per_key = child.groupBy(F.col(column).alias("key")).agg(F.count("*").alias("n"))
    orphan = F.col("key").isNotNull() & F.col("found").isNull()
    return (per_key.join(keys, "key", "left")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("child_rows"),
                 F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
                 F.count_if(orphan).alias("orphan_keys")))


def orphan_keys_report(tables: dict[str, DataFrame], relationships=SHOP_RELATIONSHIPS) -> DataFrame:
    """Orphan child rows and keys per relationship, one row each.

    Each parent's key set is built once and shared by every relationship
    pointing at it, so the plan repeats the same exchange and Spark reuses it.
    """
    shared: dict[tuple[str, str], DataFrame] = {}
    parts = []
    for child, column, parent, parent_column in relationships:
        if (parent, parent_column) not in shared:
            shared[(parent, parent_column)] = parent_keys(tables[parent], parent_column)
        counts = orphan_keys(tables[child], column, shared[(parent, parent_column)])
        parts.append(counts.select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                                   F.lit(parent).alias("parent_table"),
                                   "child_rows", "orphan_rows", "orphan_keys"))
    return reduce(DataFrame.unionByName, parts)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row count per table, combined into one result."""
    parts = [df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def channel_performance_approx(staged_sessions: DataFrame, orders: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """The channel table with HyperLogLog estimates of distinct sessions and orders.

    For traffic whose ids are too many to count exactly. Orders are first
    reduced to one row per session holding a mergeable HLL sketch of their
    ids and their money, so a session with very many orders is one row by
    the time it meets the sessions; each channel group then merges the
    sketches. Sketches stay exact for small counts (0 and 1 in particular);
    ``lg_config_k`` = 12 gives about 1.6 % relative standard error. Revenue
    and margin stay exact; the ratios follow from the estimated counts.
    """
    per_session = (orders.groupBy("website_session_id")
                   .agg(F.hll_sketch_agg("order_id", lg_config_k).alias("order_sketch"),
                        F.sum("price_usd").alias("revenue"),
                        F.sum(F.col("price_usd") - F.col("cogs_usd")).alias("margin")))
    joined = (staged_sessions.select("website_session_id", *shop.CHANNEL_KEYS)
              .join(per_session, "website_session_id", "left"))
    totals = (joined.groupBy(*shop.CHANNEL_KEYS)
              .agg(F.hll_sketch_estimate(F.hll_sketch_agg("website_session_id", lg_config_k)).alias("sessions"),
                   F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("order_sketch")), F.lit(0)).alias("orders"),
                   F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(16,2)")).alias("revenue"),
                   F.coalesce(F.sum("margin"), F.lit(0).cast("decimal(17,2)")).alias("margin")))
    return shop.channel_ratios(totals)


def pageview_sequence(pageviews: DataFrame, partitions: int | None = None) -> DataFrame:
    """Number every pageview 1..N by time, ties broken by pageview id.

    The ordering is total (the id is unique), so the numbering is fully
    determined and independent of partitioning. Rows are range-partitioned on
    (time, id) and numbered per partition plus per-partition offsets; since
    the range key is unique, a burst of pageviews at one instant (a crawler)
    still splits evenly across partitions.
    """
    columns = ["website_pageview_id", "created_at", "website_session_id", "pageview_url"]
    return dense_key(pageviews.select(*columns), "pageview_seq",
                     order_by=["created_at", "website_pageview_id"], partitions=partitions)


def repeat_session_revenue(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per order month: orders, revenue, margin and average order value by the session's repeat flag.

    Orders are totalled per (month, session) before the session lookup, so
    the join carries one row per session and month; orders whose session is
    unknown form the group with a NULL flag.
    """
    per_session = (orders.groupBy(F.trunc(F.to_date("created_at"), "month").alias("order_month"),
                                  "website_session_id")
                   .agg(F.count("*").alias("orders"), F.sum("price_usd").alias("revenue"),
                        F.sum(F.col("price_usd") - F.col("cogs_usd")).alias("margin")))
    flags = sessions.select("website_session_id", decode_flag("is_repeat_session").alias("is_repeat_session"))
    totals = (per_session.join(flags, "website_session_id", "left")
              .groupBy("order_month", "is_repeat_session")
              .agg(F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(16,2)").alias("revenue"),
                   F.sum("margin").cast("decimal(17,2)").alias("margin")))
    return totals.select("order_month", "is_repeat_session", "orders", "revenue", "margin",
                         rounded_ratio("revenue", as_decimal("orders")).alias("avg_order_value"))


#: Refund lag buckets: (label, lowest day count inclusive), in order.
REFUND_LAG_BUCKETS = (("0-7", 0), ("8-14", 8), ("15-30", 15), ("31-60", 31), ("61+", 61))


def refund_lag(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Refunds per product and lag bucket: days from the item's sale to its refund.

    Refunds are matched to their item by item id (refunds of unknown items
    are dropped); a lag below zero (clock skew) falls in the first bucket.
    """
    lag = F.datediff(F.to_date(F.col("refunded_at")), F.to_date(F.col("sold_at")))
    bucket = F.lit(REFUND_LAG_BUCKETS[0][0])
    for label, low in REFUND_LAG_BUCKETS[1:]:
        bucket = F.when(lag >= low, F.lit(label)).otherwise(bucket)
    matched = (refunds.select("order_item_id", F.col("created_at").alias("refunded_at"), "refund_amount_usd")
               .join(items.select("order_item_id", "product_id", F.col("created_at").alias("sold_at")),
                     "order_item_id", "inner"))
    return (matched.groupBy("product_id", bucket.alias("lag_bucket"))
            .agg(F.count("*").alias("refunds"), F.sum("refund_amount_usd").alias("refund_amount")))


def price_periods(prices: DataFrame) -> DataFrame:
    """The price list with the time each entry ends (NULL for a product's last); of corrections, the one with the highest id counts."""
    entry = F.struct("category", "list_price_usd", "unit_cost_usd")
    valid = (prices.groupBy("product_id", "valid_from").agg(F.max_by(entry, "product_price_id").alias("entry"))
             .select("product_id", "valid_from", "entry.category", (F.col("entry.list_price_usd") - F.col("entry.unit_cost_usd")).alias("unit_margin")))
    return valid.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from")))


def product_margin_restated(items: DataFrame, prices: DataFrame, base_time: str) -> DataFrame:
    """Margin per month, product and category: as sold, at the list prices of the time, and at the price list of ``base_time``.

    The category is that of the price entry holding at each sale, NULL without one. Items are totalled per product and moment first, so a
    popular product meets the price list with few rows.
    """
    periods = price_periods(prices)
    sold = (items.groupBy("product_id", "created_at")
            .agg(F.count("*").alias("n"), F.sum(F.col("price_usd") - F.col("cogs_usd")).alias("margin")).alias("i"))
    held = sold.join(periods.alias("p"), (F.col("i.product_id") == F.col("p.product_id")) & (F.col("created_at") >= F.col("valid_from"))
                     & (F.col("valid_to").isNull() | (F.col("created_at") < F.col("valid_to"))), "left")
    totals = (held.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month"), F.col("i.product_id").alias("product_id"), "category")
              .agg(F.sum("n").alias("units_sold"),
                   F.sum(F.when(F.col("valid_from").isNotNull(), F.col("n")).otherwise(0)).alias("units_listed"),
                   F.sum("margin").cast("decimal(17,2)").alias("margin_sold"),
                   F.coalesce(F.sum(F.col("n") * F.col("unit_margin")), F.lit(0)).cast("decimal(17,2)").alias("margin_listed")))
    moment = F.lit(base_time).cast("timestamp_ntz")
    then = periods.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (moment < F.col("valid_to")))).select("product_id", F.col("unit_margin").alias("then"))
    return totals.join(then, "product_id", "left").select(
        "month", "product_id", "category", "units_sold", "units_listed", "margin_sold", "margin_listed",
        (F.col("units_sold") * F.col("then")).cast("decimal(17,2)").alias("margin_restated"))
