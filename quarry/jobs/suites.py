"""The declared check suites of the shop and of the two feeds.

Each suite is a list of :class:`~quarry.operators.checks.Check`, run by
:func:`~quarry.operators.checks.check_report` (the shop refresh) or by a
gated build (the feeds).
"""

from __future__ import annotations

from quarry.operators import checks as C
from quarry.operators.checks import Check

#: Device types a session may report.
DEVICE_TYPES = ("mobile", "desktop")

#: The twenty shop checks, run after the marts are published.
SHOP_CHECKS = [
    Check("clean_sessions", "unique", "website_session_id"),
    Check("clean_sessions", "not_null", "website_session_id"),
    Check("clean_sessions", "not_null", "utm_source"),
    Check("clean_sessions", "accepted_values", "device_type", DEVICE_TYPES),
    Check("clean_orders", "unique", "order_id"),
    Check("clean_orders", "not_null", "order_id"),
    Check("clean_orders", "not_null", "price_usd"),
    Check("clean_orders", "revenue_sign", "price_usd", condition=C.revenue_sign_condition),
    Check("clean_order_items", "unique", "order_item_id"),
    Check("clean_order_items", "not_null", "order_item_id"),
    Check("clean_pageviews", "unique", "website_pageview_id"),
    Check("clean_pageviews", "not_null", "website_pageview_id"),
    Check("clean_refunds", "unique", "order_item_refund_id"),
    Check("clean_refunds", "not_null", "order_item_refund_id"),
    Check("daily_sales", "unique", "date"),
    Check("daily_sales", "not_null", "date"),
    Check("channel_performance", "not_null", "session_month"),
    Check("product_performance", "not_null", "product_id"),
    Check("orders_enriched", "unique", "order_id"),
    Check("orders_enriched", "not_null", "order_id"),
]


def forecast_checks(low: int = 1, high: int = 40, country: str = "PY") -> list[Check]:
    """The fifteen forecast checks; ``low``/``high`` bound the flat row count."""
    return [
        Check("flatten_forecast", "unique", "dt_unix"),
        Check("flatten_forecast", "not_null", "dt_unix"),
        Check("flatten_forecast", "not_null", "fecha"),
        Check("flatten_forecast", "row_count", None, (low, high)),
        Check("flatten_forecast", "accepted_values", "parte_dia", C.DAY_PARTS),
        Check("forecast_wide", "unique", "pronostico_id"),
        Check("forecast_wide", "not_null", "pronostico_id"),
        Check("forecast_wide", "not_null", "fecha"),
        Check("forecast_wide", "not_null", "ciudad"),
        Check("forecast_wide", "not_null", "temperatura_c"),
        Check("forecast_wide", "not_null", "humedad_pct"),
        Check("forecast_wide", "accepted_values", "pais", (country,)),
        Check("forecast_wide", "between", "prob_precipitacion", (0, 1)),
        Check("forecast_wide", "check_day_part", "parte_dia", condition=C.day_part_condition),
        Check("forecast_wide", "check_temperature_order", "temp_min_c",
              condition=C.temperature_order_condition),
    ]


def star_checks(low: int = 1, high: int = 100) -> list[Check]:
    """The nineteen repository-feed checks; ``low``/``high`` bound the star count."""
    return [
        Check("flatten_stars", "unique", "usuario_github_id"),
        Check("flatten_stars", "not_null", "usuario_github_id"),
        Check("flatten_stars", "not_null", "usuario_login"),
        Check("flatten_stars", "not_null", "repositorio_nombre_completo"),
        Check("flatten_stars", "row_count", None, (low, high)),
        Check("flatten_branches", "not_null", "rama_nombre"),
        Check("flatten_branches", "not_null", "repositorio_nombre_completo"),
        Check("flatten_branches", "not_null", "rama_commit_sha"),
        Check("star_activity", "not_null", "usuario_github_id"),
        Check("star_activity", "not_null", "repositorio_nombre_completo"),
        Check("star_activity", "not_null", "repositorio_propietario"),
        Check("star_activity", "not_null", "repositorio_nombre"),
        Check("star_activity", "relationship", "repositorio_nombre_completo",
              ("flatten_branches", "repositorio_nombre_completo")),
        Check("star_activity_wide", "unique", "estrella_id"),
        Check("star_activity_wide", "not_null", "estrella_id"),
        Check("star_activity_wide", "not_null", "usuario_login"),
        Check("star_activity_wide", "not_null", "repositorio_nombre_completo"),
        Check("star_activity_wide", "not_null", "starred_at"),
        Check("star_activity_wide", "check_repository_format", "repositorio_nombre_completo",
              condition=C.repository_format_condition),
    ]
