"""Declared schemas and load contracts of the nine raw tables.

Shop tables come from an operational database whose DDL fixes their types;
the two feeds are API payloads whose nesting is kept as structs. Every read
of a raw table goes through one of these schemas, so a file whose columns
drift fails loudly instead of changing the meaning of a model.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(6, 2)

PRODUCTS = T.StructType([
    T.StructField("product_id", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("product_name", T.StringType()),
])

WEBSITE_SESSIONS = T.StructType([
    T.StructField("website_session_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("is_repeat_session", T.StringType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("utm_content", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("http_referer", T.StringType()),
])

WEBSITE_PAGEVIEWS = T.StructType([
    T.StructField("website_pageview_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("website_session_id", T.LongType()),
    T.StructField("pageview_url", T.StringType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("website_session_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("primary_product_id", T.IntegerType()),
    T.StructField("items_purchased", T.IntegerType()),
    T.StructField("price_usd", MONEY),
    T.StructField("cogs_usd", MONEY),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("is_primary_item", T.StringType()),
    T.StructField("price_usd", MONEY),
    T.StructField("cogs_usd", MONEY),
])

ORDER_ITEM_REFUNDS = T.StructType([
    T.StructField("order_item_refund_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("refund_amount_usd", MONEY),
])

WEATHER_CONDITION = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("main", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("icon", T.StringType()),
])

DAY_PART = T.StructType([T.StructField("pod", T.StringType())])

FORECASTS = T.StructType([
    T.StructField("dt", T.LongType()),
    T.StructField("dt_txt", T.StringType()),
    T.StructField("sys", DAY_PART),
    T.StructField("weather", T.ArrayType(WEATHER_CONDITION)),
    T.StructField("main", T.StructType([
        T.StructField("temp", T.DoubleType()),
        T.StructField("feels_like", T.DoubleType()),
        T.StructField("temp_min", T.DoubleType()),
        T.StructField("temp_max", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("pressure", T.IntegerType()),
        T.StructField("sea_level", T.IntegerType()),
        T.StructField("grnd_level", T.IntegerType()),
    ])),
    T.StructField("wind", T.StructType([
        T.StructField("speed", T.DoubleType()),
        T.StructField("deg", T.IntegerType()),
        T.StructField("gust", T.DoubleType()),
    ])),
    T.StructField("clouds", T.StructType([T.StructField("all", T.IntegerType())])),
    T.StructField("pop", T.DoubleType()),
    T.StructField("rain", T.StructType([T.StructField("3h", T.DoubleType())])),
    T.StructField("visibility", T.IntegerType()),
    T.StructField("city", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("coord", T.StructType([
            T.StructField("lat", T.DoubleType()),
            T.StructField("lon", T.DoubleType()),
        ])),
    ])),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

STARGAZERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user", T.StructType([
        T.StructField("login", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("site_admin", T.BooleanType()),
        T.StructField("html_url", T.StringType()),
        T.StructField("avatar_url", T.StringType()),
    ])),
    T.StructField("repository", T.StringType()),
    T.StructField("starred_at", T.TimestampNTZType()),
])

BRANCHES = T.StructType([
    T.StructField("repository", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("commit", T.StructType([
        T.StructField("sha", T.StringType()),
        T.StructField("url", T.StringType()),
    ])),
    T.StructField("protected", T.BooleanType()),
])

#: The six shop tables, in load order.
SHOP_TABLES = {
    "products": PRODUCTS,
    "website_sessions": WEBSITE_SESSIONS,
    "website_pageviews": WEBSITE_PAGEVIEWS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_item_refunds": ORDER_ITEM_REFUNDS,
}

#: The three feed tables.
FEED_TABLES = {
    "forecasts": FORECASTS,
    "stargazers": STARGAZERS,
    "branches": BRANCHES,
}

RAW_TABLES = {**SHOP_TABLES, **FEED_TABLES}

#: The shop's price list over time: an entry holds until the product's next one.
PRODUCT_PRICES = T.StructType([
    T.StructField("product_price_id", T.LongType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("category", T.StringType()),
    T.StructField("list_price_usd", T.DecimalType(6, 2)),
    T.StructField("unit_cost_usd", T.DecimalType(6, 2)),
])

#: Every table that is read under a declared schema.
TABLE_SCHEMAS = {**RAW_TABLES, "product_prices": PRODUCT_PRICES}


@dataclass(frozen=True)
class LoadContract:
    """What the operational database declares for a shop table.

    ``key`` is the primary key, ``nullable`` the columns allowed to be NULL
    (every other column is NOT NULL) and ``max_text`` the declared length of
    every text column, counted in characters.
    """

    table: str
    key: str
    nullable: tuple[str, ...] = field(default_factory=tuple)
    max_text: int = 45


#: Load contracts of the six shop tables: only the traffic attributes may be NULL.
SHOP_CONTRACTS = {
    "products": LoadContract("products", "product_id"),
    "website_sessions": LoadContract(
        "website_sessions", "website_session_id",
        nullable=("utm_source", "utm_campaign", "utm_content", "http_referer")),
    "website_pageviews": LoadContract("website_pageviews", "website_pageview_id"),
    "shop_orders": LoadContract("shop_orders", "order_id"),
    "order_items": LoadContract("order_items", "order_item_id"),
    "order_item_refunds": LoadContract("order_item_refunds", "order_item_refund_id"),
}
