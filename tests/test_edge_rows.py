"""Hand-built rows with the awkward cases, and the results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from quarry.jobs.suites import SHOP_CHECKS
from quarry.operators import checks as C
from quarry.operators.checks import check_report
from quarry.plans import feeds, reports, shop
from quarry import schemas
from quarry.plans.sql import reference_sql

from rowcompare import assert_same_rows


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def shop_rows(spark):
    products = spark.createDataFrame(
        [(1, ts("2023-01-01 00:00"), "Bear"), (2, ts("2023-01-01 00:00"), "Panda"),
         (3, ts("2023-01-01 00:00"), "Unsold")], schemas.PRODUCTS)
    sessions = spark.createDataFrame([
        (1, ts("2024-01-07 23:50"), 10, "MA==", "gsearch", "brand", None, "desktop", None),
        (2, ts("2024-01-07 10:00"), 11, "MA==", "gsearch", "brand", None, "desktop", None),
        (3, ts("2024-01-07 11:00"), 12, "MA==", "gsearch", "brand", None, "desktop", None),
        (4, ts("2024-01-08 09:00"), 13, "MQ==", None, None, None, "mobile", None),
        (5, ts("2024-02-01 12:00"), 14, "AQ==", "", None, None, "tablet", None),
    ], schemas.WEBSITE_SESSIONS)
    orders = spark.createDataFrame([
        (100, ts("2024-01-08 00:05"), 1, 10, 1, 2, D("100.00"), D("40.00")),
        (101, ts("2024-01-08 09:30"), 4, 13, 2, 1, D("50.00"), D("20.00")),
        (102, ts("2024-01-09 08:00"), 99, 15, 9, 1, D("49.99"), D("19.49")),
    ], schemas.SHOP_ORDERS)
    items = spark.createDataFrame([
        (1000, ts("2024-01-08 00:05"), 100, 1, "MQ==", D("60.00"), D("25.00")),
        (1001, ts("2024-01-08 00:05"), 100, 2, "MA==", D("40.00"), D("15.00")),
        (1002, ts("2024-01-08 09:30"), 101, 2, "MQ==", D("50.00"), D("20.00")),
    ], schemas.ORDER_ITEMS)
    refunds = spark.createDataFrame([
        (1, ts("2024-02-01 15:00"), 1001, 100, D("40.00")),
        (2, ts("2024-01-20 10:00"), 1000, 100, D("10.00")),
    ], schemas.ORDER_ITEM_REFUNDS)
    return {"products": products, "sessions": sessions, "orders": orders, "items": items, "refunds": refunds}


def test_daily_sales_keeps_session_days_only(shop_rows):
    r = shop_rows
    rows = [tuple(x) for x in shop.display_order(
        shop.daily_sales(r["sessions"], r["orders"], r["refunds"]), "daily_sales").collect()]
    assert rows == [
        (dt.date(2024, 1, 7), 3, 0, 0, 0.0, D("0.00"), D("0.00"), D("0.00"), 0, D("0.00"), D("0.00")),
        (dt.date(2024, 1, 8), 1, 2, 3, 200.0, D("150.00"), D("60.00"), D("90.00"), 0, D("0.00"), D("150.00")),
        (dt.date(2024, 2, 1), 1, 0, 0, 0.0, D("0.00"), D("0.00"), D("0.00"), 1, D("40.00"), D("-40.00")),
    ]


def test_channel_performance_credits_session_month(shop_rows):
    r = shop_rows
    rows = [tuple(x) for x in shop.display_order(
        shop.channel_performance(shop.clean_sessions(r["sessions"]), r["orders"]), "channel_performance").collect()]
    assert rows == [
        (dt.date(2024, 2, 1), "", "none", "tablet", 1, 0, 0.0, D("0.00"), D("0.00"), 0.0, None),
        (dt.date(2024, 1, 1), "gsearch", "brand", "desktop", 3, 1, 33.33, D("100.00"), D("60.00"), 33.33, 100.0),
        (dt.date(2024, 1, 1), "direct", "none", "mobile", 1, 1, 100.0, D("50.00"), D("30.00"), 50.0, 50.0),
    ]


def test_product_performance_matches_refunds_by_item(shop_rows):
    r = shop_rows
    rows = [tuple(x) for x in shop.display_order(
        shop.product_performance(r["items"], r["products"], r["refunds"]), "product_performance").collect()]
    assert rows == [
        (2, "Panda", 2, 2, 1, 1, D("90.00"), D("35.00"), D("55.00"), 61.11, 1, D("40.00"), 50.0),
        (1, "Bear", 1, 1, 1, 0, D("60.00"), D("25.00"), D("35.00"), 58.33, 1, D("10.00"), 100.0),
    ]


def test_orders_enriched_three_valued_flags(shop_rows):
    r = shop_rows
    wide = shop.orders_enriched(r["orders"], r["sessions"], r["products"], r["items"], r["refunds"])
    assert wide.columns == shop.ORDERS_ENRICHED_COLUMNS
    cols = ["order_id", "website_session_id", "primary_product_name", "item_count", "cross_sell_count",
            "has_cross_sell", "refund_count", "refund_amount", "has_refund", "net_revenue", "order_tier",
            "channel_group"]
    rows = sorted(tuple(x) for x in wide.select(*cols).collect())
    assert rows == [
        (100, 1, "Bear", 2, 1, True, 2, D("50.00"), True, D("50.00"), "High Value", "Google Search"),
        (101, 4, "Panda", 1, 0, False, 0, D("0.00"), None, D("50.00"), "Medium Value", "Direct"),
        (102, None, None, 0, 0, None, 0, D("0.00"), None, D("49.99"), "Low Value", "Other"),
    ]


def test_clean_sessions_flags_and_weeks(shop_rows):
    rows = {r["website_session_id"]: r for r in shop.clean_sessions(shop_rows["sessions"]).collect()}
    assert [rows[i]["is_repeat_session"] for i in range(1, 6)] == [False, False, False, True, False]
    assert rows[1]["session_week"] == dt.date(2024, 1, 1) and rows[4]["session_week"] == dt.date(2024, 1, 8)
    assert rows[4]["utm_source"] == "direct" and rows[5]["utm_source"] == ""


def test_sales_kpis_card(shop_rows):
    row = reports.sales_kpis(shop_rows["orders"]).first()
    assert tuple(row) == (3, D("199.99"), D("120.50"), 66.66)
    empty = reports.sales_kpis(shop_rows["orders"], shop_rows["sessions"], "2030-01-01", "2030-12-31",
                               ("gsearch",)).first()
    assert tuple(empty) == (0, D("0.00"), D("0.00"), None)


def test_shop_check_suite_fails_only_the_device_check(spark, shop_rows):
    r = shop_rows
    models = {
        "clean_sessions": shop.clean_sessions(r["sessions"]),
        "clean_orders": shop.clean_orders(r["orders"]),
        "clean_order_items": shop.clean_order_items(r["items"], r["products"]),
        "clean_pageviews": shop.clean_pageviews(spark.createDataFrame([], schemas.WEBSITE_PAGEVIEWS)),
        "clean_refunds": shop.clean_refunds(r["refunds"]),
        "daily_sales": shop.daily_sales(r["sessions"], r["orders"], r["refunds"]),
        "channel_performance": shop.channel_performance(shop.clean_sessions(r["sessions"]), r["orders"]),
        "product_performance": shop.product_performance(r["items"], r["products"], r["refunds"]),
        "orders_enriched": shop.orders_enriched(r["orders"], r["sessions"], r["products"], r["items"],
                                                r["refunds"]),
    }
    report = check_report(models, SHOP_CHECKS).collect()
    assert len(report) == 20
    failed = [(x["model"], x["check_name"], x["failures"]) for x in report if x["failures"] > 0]
    assert failed == [("clean_sessions", "accepted_values", 1)]


def _forecast(**over):
    row = {"dt": 1709240400, "dt_txt": "2024-02-29 21:00:00", "sys": {"pod": "n"},
           "weather": [{"id": 500, "main": "Rain", "description": "light rain", "icon": "10n"},
                       {"id": 701, "main": "Mist", "description": "mist", "icon": "50n"}],
           "main": {"temp": 20.0, "feels_like": 21.0, "temp_min": 9.5, "temp_max": 10.5, "humidity": 80,
                    "pressure": 1010, "sea_level": 1010, "grnd_level": 990},
           "wind": {"speed": 2.0, "deg": 180, "gust": None}, "clouds": {"all": 75}, "pop": 0.0,
           "rain": None, "visibility": None,
           "city": {"id": 7, "name": "Ciudad del Este", "country": "PY", "coord": {"lat": -25.53, "lon": -54.63}},
           "extracted_at": dt.datetime(2024, 2, 29, 12, 0)}
    row.update(over)
    return row


def test_flatten_forecast_edge_cases(spark):
    rows = [_forecast(dt=1),
            _forecast(weather=[], sys=None, dt_txt="2024-03-01 00:00:00",
                      main=dict(_forecast()["main"], temp_min=11.0, temp_max=10.0), pop=1.01)]
    df = feeds.flatten_forecast(spark.createDataFrame(rows, schemas.FORECASTS))
    first, second = df.collect()
    assert (first["fecha"], first["hora"], first["anio"], first["mes"], first["dia"]) == \
        (dt.date(2024, 2, 29), 21, 2024, 2, 29)
    assert first["condicion_codigo"] == 500 and first["lluvia_3h_mm"] is None and first["parte_dia"] == "n"
    assert (second["condicion_codigo"], second["condicion_principal"], second["condicion_descripcion"],
            second["condicion_icono"]) == (None, None, None, None)
    assert second["parte_dia"] is None
    assert [r["dt_unix"] for r in C.temperature_order_violations(df).collect()] == [1709240400]
    assert [r["prob_precipitacion"] for r in C.between_violations(df, "prob_precipitacion", 0, 1).collect()] == [1.01]


def test_day_part_given_as_json_text(spark):
    raw = spark.createDataFrame([_forecast()], schemas.FORECASTS).withColumn("sys", F.to_json("sys"))
    assert raw.schema["sys"].dataType.simpleString() == "string"
    assert feeds.flatten_forecast(raw).first()["parte_dia"] == "n"


def test_day_part_and_bounds_checks(spark):
    df = spark.createDataFrame([("d",), ("n",), ("x",), (None,)], "parte_dia string")
    assert [r[0] for r in C.day_part_violations(df).collect()] == ["x"]
    temps = spark.createDataFrame([(9.5, 10.5), (10.0, 10.0), (11.0, 10.0), (None, 1.0)],
                                  "temp_min_c double, temp_max_c double")
    assert [tuple(r) for r in C.temperature_order_violations(temps).collect()] == [(11.0, 10.0)]
    for n, breach in ((0, True), (1, False), (40, False), (41, True)):
        rows = spark.range(n).toDF("dt_unix")
        assert (C.row_count_violation(rows, 1, 40).count() == 1) == breach


def test_unique_and_not_null_checks(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,)], "k int")
    assert [tuple(r) for r in C.unique_violations(df, "k").collect()] == [(1, 2)]
    assert C.not_null_violations(df, "k").count() == 2
    orders = spark.createDataFrame([(1, D("0.00")), (2, D("-0.01"))], "order_id bigint, price_usd decimal(6,2)")
    assert [r[0] for r in C.revenue_sign_violations(orders).collect()] == [2]


def test_star_activity_fan_out_and_repository_names(spark):
    # Made-up stars and branches covering malformed repository names.
    user = {"login": "ana", "type": "User", "site_admin": False, "html_url": "u", "avatar_url": "a"}
    stars = spark.createDataFrame([
        (1, user, "o/two", ts("2024-05-01 10:00")),
        (2, None, "o/none", ts("2024-05-02 10:00")),
        (3, user, "a/b/c", ts("2024-05-03 10:00")),
        (4, user, "/r", ts("2024-05-03 10:00")),
        (5, user, "o/", ts("2024-05-03 10:00")),
        (6, user, "/", ts("2024-05-03 10:00")),
        (7, user, "plain", ts("2024-05-03 10:00")),
    ], schemas.STARGAZERS)
    branches = spark.createDataFrame([
        ("o/two", "main", {"sha": "s1", "url": "x"}, True),
        ("o/two", "dev", {"sha": "s2", "url": "y"}, False),
        ("a/b/c", "master", {"sha": "s3", "url": "z"}, False),
    ], schemas.BRANCHES)
    flat_b = feeds.flatten_branches(branches)
    activity = feeds.star_activity(feeds.flatten_stars(stars), flat_b)
    by_user = {}
    for r in activity.collect():
        by_user.setdefault(r["usuario_github_id"], []).append(r)
    assert len(by_user[1]) == 2 and len(by_user[2]) == 1
    assert by_user[2][0]["rama_principal_nombre"] is None and by_user[2][0]["usuario_login"] is None
    abc = by_user[3][0]
    assert (abc["repositorio_propietario"], abc["repositorio_nombre"]) == ("a", "b")
    wide = feeds.star_activity_wide(activity)
    assert sorted(r["estrella_id"] for r in wide.collect()) == list(range(1, 9))
    bad = sorted(r["repositorio_nombre_completo"] for r in C.repository_format_violations(wide).collect())
    assert bad == ["/", "/r", "o/", "plain"]
    orphans = C.relationship_violations(activity, "repositorio_nombre_completo", flat_b,
                                        "repositorio_nombre_completo")
    assert sorted(r["repositorio_nombre_completo"] for r in orphans.collect()) == ["/", "/r", "o/", "o/none", "plain"]
    main = feeds.star_activity_main_branch(feeds.flatten_stars(stars), flat_b).collect()
    assert len(main) == 7
    assert {r["usuario_github_id"]: r["rama_principal_nombre"] for r in main}[1] == "main"
    assert {r["usuario_github_id"]: r["rama_principal_nombre"] for r in main}[3] == "master"


def test_item_with_null_flag_counts_differently(spark, shop_rows):
    r = shop_rows
    items = r["items"].union(spark.createDataFrame(
        [(1003, ts("2024-01-08 09:30"), 101, 2, None, D("5.00"), D("1.00"))], schemas.ORDER_ITEMS))
    perf = {x["product_id"]: x for x in shop.product_performance(items, r["products"], r["refunds"]).collect()}
    assert (perf[2]["times_as_primary"], perf[2]["times_as_cross_sell"], perf[2]["units_sold"]) == (1, 1, 3)
    wide = {x["order_id"]: x for x in shop.orders_enriched(r["orders"], r["sessions"], r["products"], items,
                                                            r["refunds"]).collect()}
    assert wide[101]["cross_sell_count"] == 1 and wide[101]["has_cross_sell"] is True


def test_contract_violations(spark):
    from quarry.operators.contracts import flag_violations, violation_report
    # Made-up product rows: a repeated key, a NULL name and a 46-character name.
    products = spark.createDataFrame([
        (1, ts("2024-01-01 00:00"), "Bear"), (1, ts("2024-01-01 00:00"), "Bear copy"),
        (2, ts("2024-01-01 00:00"), None), (3, ts("2024-01-01 00:00"), "x" * 46),
        (4, ts("2024-01-01 00:00"), "ñ" * 45),
    ], schemas.PRODUCTS)
    contract = schemas.SHOP_CONTRACTS["products"]
    report = sorted(tuple(r) for r in violation_report(flag_violations(products, contract), contract).collect())
    assert report == [
        ("products", 1, "product_id", "primary_key"), ("products", 1, "product_id", "primary_key"),
        ("products", 2, "product_name", "not_null"), ("products", 3, "product_name", "max_length"),
    ]


def test_star_feed_gate_opens_on_clean_rows_and_skips_downstream_of_a_failure(spark, tmp_path):
    from quarry.jobs import feeds as feed_jobs
    # Made-up accounts and repositories: two users starring repositories that have branches.
    user = {"login": "ana", "type": "User", "site_admin": False, "html_url": "u", "avatar_url": "a"}
    stars = [(1, user, "o/r", ts("2024-05-01 10:00")), (2, dict(user, login="bo"), "o/s", ts("2024-05-02 10:00"))]
    branches = [("o/r", "main", {"sha": "s1", "url": "x"}, True), ("o/s", "main", {"sha": "s2", "url": "y"}, True)]
    clean = str(tmp_path / "clean")
    spark.createDataFrame(stars, schemas.STARGAZERS).write.parquet(os.path.join(clean, "stargazers.parquet"))
    spark.createDataFrame(branches, schemas.BRANCHES).write.parquet(os.path.join(clean, "branches.parquet"))
    report = feed_jobs.star_feed_build(spark, clean).collect()
    assert len(report) == 19 and {r["status"] for r in report} == {"pass"}
    assert_same_rows(feed_jobs.star_feed_build(spark, clean), reference_sql("star_feed_build"), clean)
    assert sorted(r["estrella_id"] for r in spark.table("feed_marts.star_activity_wide").collect()) == [1, 2]
    broken = str(tmp_path / "broken")
    orphan = stars + [(3, dict(user, login="cy"), "o/gone", ts("2024-05-03 10:00"))]
    spark.createDataFrame(orphan, schemas.STARGAZERS).write.parquet(os.path.join(broken, "stargazers.parquet"))
    spark.createDataFrame(branches, schemas.BRANCHES).write.parquet(os.path.join(broken, "branches.parquet"))
    by_model = {}
    for r in feed_jobs.star_feed_build(spark, broken).collect():
        by_model.setdefault(r["model"], set()).add(r["status"])
    assert by_model["star_activity"] == {"pass", "fail"}
    assert by_model["star_activity_wide"] == {"skipped"}
    assert_same_rows(feed_jobs.star_feed_build(spark, broken), reference_sql("star_feed_build"), broken)
    assert sorted(r["estrella_id"] for r in spark.table("feed_marts.star_activity_wide").collect()) == [1, 2]
