"""What visitors of the shop do: session journeys, the order funnel, attribution and cohorts.

Pageviews are reduced to one row per session, and visits and orders to one row per user and
month, before they meet other tables. Attribution follows each user through time with running
totals instead of pairing every order with every earlier visit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import DEFAULT_SOURCE, epoch_seconds
from quarry.plans.shop import clean_sessions, orders_per_session
from quarry.session import checkpoint_root

#: Pages that count as a step towards an order.
FUNNEL_STEPS = {
    "products": ("/products",),
    "cart": ("/cart",),
    "shipping": ("/shipping",),
    "billing": ("/billing", "/billing-2"),
    "thank_you": ("/thank-you-for-your-order",),
}


def page() -> Column:
    """The page of a pageview: its URL without the query string."""
    return F.substring_index("pageview_url", "?", 1)


def _money(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("decimal(16,2)")


def session_journeys(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per session: source, device, pages seen, landing and exit page, time on site, orders.

    The first and last page follow the pageview ids, which rise with arrival, because clocks
    can be wrong. A session without pageviews has none of the three; one with a single
    pageview lasted 0 seconds.
    """
    views = pageviews.groupBy("website_session_id").agg(
        F.count("*").alias("pageviews"),
        F.min(F.struct("website_pageview_id", page().alias("page")))["page"].alias("landing_page"),
        F.max(F.struct("website_pageview_id", page().alias("page")))["page"].alias("exit_page"),
        F.floor(epoch_seconds(F.max("created_at")) - epoch_seconds(F.min("created_at"))).alias("duration_seconds"))
    return (clean_sessions(sessions).select("website_session_id", "session_date", "utm_source", "device_type")
            .join(views, "website_session_id", "left")
            .join(orders_per_session(orders), "website_session_id", "left")
            .select("website_session_id", "session_date", "utm_source", "device_type",
                    F.coalesce("pageviews", F.lit(0)).cast("bigint").alias("pageviews"),
                    "landing_page", "exit_page", F.col("duration_seconds").cast("bigint").alias("duration_seconds"),
                    F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("orders"),
                    _money(F.col("revenue")).alias("revenue")))


def order_funnel_daily(pageviews: DataFrame) -> DataFrame:
    """Per landing day and page: sessions, and how many of them reached each step of the funnel.

    Steps are counted independently of their order, and repeated views count once.
    """
    landing = F.min(F.struct("website_pageview_id", "created_at", page().alias("page"))).alias("landing")
    steps = [F.max(page().isin(*pages).cast("int")).alias(step) for step, pages in FUNNEL_STEPS.items()]
    return (pageviews.groupBy("website_session_id").agg(landing, *steps)
            .groupBy(F.to_date("landing.created_at").alias("date"), F.col("landing.page").alias("landing_page"))
            .agg(F.count("*").alias("sessions"), *[F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias(s) for s in FUNNEL_STEPS]))


def running(rows: DataFrame, key: str, day: str, order_by: list[str], measures: dict[str, Callable[[Column], Column]],
            backwards: bool = False) -> DataFrame:
    """Replace each measure by its running sum or maximum (`F.sum`, `F.max`) over the key's rows so far.

    Rows are added up within each day, and days within each key, so a key that holds a large
    share of all rows is spread over as many tasks as it has days.
    """
    way = (lambda c: F.col(c).desc()) if backwards else (lambda c: F.col(c).asc())
    here = Window.partitionBy(key, day).orderBy(*map(way, order_by)).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy(way(day)).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(key, day).agg(*[agg(F.col(c)).alias(c) for c, agg in measures.items()])
    before = days.select(key, day, *[agg(F.col(c)).over(earlier).alias(f"{c}_before") for c, agg in measures.items()])
    both = rows.withColumns({c: agg(F.col(c)).over(here) for c, agg in measures.items()}).join(before, [key, day])
    merged = {c: F.greatest(c, f"{c}_before") if agg is F.max else
              F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_before", F.lit(0)) for c, agg in measures.items()}
    return both.withColumns(merged).select(*rows.columns)


def channel_attribution(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Revenue per traffic source of the buyers' visits up to each order.

    An order's full price goes to the source of the buyer's first visit
    (`first_touch_revenue`) and of the last one before the order (`last_touch_revenue`), and in
    equal parts to all visits before it (`shared_revenue`). Orders without an earlier visit form the row with
    a NULL source. Each of the three columns adds up to the revenue of all orders.
    """
    nothing = lambda kind: F.lit(None).cast(kind)
    # Most visitors never buy. Only visits up to their user's last order can earn anything.
    buyers = orders.groupBy("user_id").agg(F.max("created_at").alias("last_order"))
    in_time = F.col("created_at").isNull() | (F.col("created_at") <= F.col("last_order"))
    checkpoint_root(sessions.sparkSession)
    earning = (sessions.join(buyers, (sessions["user_id"] == buyers["user_id"]) & in_time, "left_semi")
               .select("user_id", "created_at", "website_session_id", "utm_source").checkpoint())
    visits = earning.select(
        "user_id", "created_at", F.lit(0).alias("kind"), F.col("website_session_id").alias("id"),
        F.coalesce("utm_source", F.lit(DEFAULT_SOURCE)).alias("source"), nothing("decimal(6,2)").alias("price"))
    bought = orders.select("user_id", "created_at", F.lit(1).alias("kind"), F.col("order_id").alias("id"),
                           nothing("string").alias("source"), F.col("price_usd").alias("price"))
    events = visits.unionByName(bought).withColumns({
        "day": F.to_date("created_at"),
        "visits": (1 - F.col("kind")).cast("bigint"),
        "last": F.when(F.col("kind") == 0, F.struct("created_at", "id", "source"))})
    order = ["created_at", "kind", "id"]  # a visit at the very time of an order counts for it
    known = events.where(F.col("user_id").isNotNull())
    seen = running(known, "user_id", "day", order, {"visits": F.sum, "last": F.max}).checkpoint()

    touched = (F.col("kind") == 1) & (F.col("visits") > 0)
    share = F.when(touched, F.col("price") / F.col("visits").cast("decimal(20,0)")).cast("decimal(28,18)")
    later = running(seen.select("user_id", "day", *order, "source", F.when(touched, 1).alias("orders"),
                                F.when(touched, F.col("price")).cast("decimal(16,2)").alias("revenue"), share.alias("shared")),
                    "user_id", "day", order, {"orders": F.sum, "revenue": F.sum, "shared": F.sum}, backwards=True)
    # A user's earliest visit from a source comes before all orders that the source touched.
    per_source = (later.where("kind = 0").groupBy("user_id", "source")
                  .agg(F.max("orders").alias("touched"), F.sum("shared").alias("shared"),
                       F.min(F.struct("created_at", "id", "revenue")).alias("first"))
                  .where("touched > 0"))
    first = F.min(F.struct("first", "source")).over(Window.partitionBy("user_id"))
    per_source = per_source.withColumn("first_revenue", F.when(F.col("source") == first["source"], F.col("first.revenue")).otherwise(0))

    zero = F.lit(0)
    row = lambda source, touched, first, last, shared: [
        source.alias("utm_source"), touched.cast("bigint").alias("touched"), first.cast("decimal(16,2)").alias("first"),
        last.cast("decimal(16,2)").alias("last"), shared.cast("decimal(38,17)").alias("shared")]
    price = F.col("price")
    parts = (per_source.select(*row(F.col("source"), F.col("touched"), F.col("first_revenue"), zero, F.col("shared")))
             .union(seen.where(touched).select(*row(F.col("last.source"), zero, zero, price, zero)))
             .union(seen.where("kind = 1 and visits = 0").union(events.where("user_id is null"))
                    .select(*row(nothing("string"), F.lit(1), price, price, price))))
    return parts.groupBy("utm_source").agg(
        F.sum("touched").alias("touched_orders"), F.sum("first").cast("decimal(16,2)").alias("first_touch_revenue"),
        F.sum("last").cast("decimal(16,2)").alias("last_touch_revenue"), F.sum("shared").cast("double").alias("shared_revenue"))


def visitor_cohorts(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month of first visit and months since: returning visitors, and the cohort's orders and revenue.

    Orders of users who never visited are left out; an order older than its user's first
    visit has a negative `months_later`.
    """
    month = F.trunc(F.to_date("created_at"), "month").alias("month")
    visits = sessions.select("user_id", month).distinct()
    bought = orders.groupBy("user_id", month).agg(F.count("*").alias("orders"), F.sum("price_usd").alias("revenue"))
    activity = visits.withColumn("active", F.lit(1)).unionByName(bought, allowMissingColumns=True)
    cohorts = visits.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    per_month = (activity.join(cohorts, "user_id")
                 .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_later"))
                 .agg(total("active").cast("bigint").alias("active_users"), total("orders").cast("bigint").alias("orders"),
                      total("revenue").cast("decimal(16,2)").alias("revenue")))
    starters = F.max(F.when(F.col("months_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return per_month.select("cohort_month", "months_later", starters.alias("cohort_users"), "active_users", "orders", "revenue")


def revenue_reconciliation(orders: DataFrame, items: DataFrame, sessions: DataFrame) -> DataFrame:
    """Orders that the four marts count differently, with the revenue that each mart has for them.

    The daily mart leaves out days without a session, the channel mart orders of unknown
    sessions, and the product mart adds up items instead of orders.
    """
    days = sessions.select(F.to_date("created_at").alias("day")).distinct().withColumn("has_day", F.lit(True))
    known = sessions.select(F.col("website_session_id").alias("session")).withColumn("has_session", F.lit(True))
    sold = items.groupBy("order_id").agg(F.sum("price_usd").alias("items_revenue"))
    price = F.col("price_usd")
    counted = (orders.select("order_id", "website_session_id", "price_usd", F.to_date("created_at").alias("day"))
               .join(days, "day", "left").join(known, F.col("website_session_id") == F.col("session"), "left")
               .join(sold, "order_id", "full")
               .select("order_id", _money(price).alias("orders_revenue"),
                       _money(F.when(F.col("has_day"), price)).alias("daily_revenue"),
                       _money(F.when(F.col("has_session"), price)).alias("channel_revenue"),
                       _money(F.col("items_revenue")).alias("product_revenue")))
    return counted.where("orders_revenue <> daily_revenue or orders_revenue <> channel_revenue or orders_revenue <> product_revenue")
