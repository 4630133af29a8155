"""Shop staging models and marts against their reference SQL."""

from __future__ import annotations

import os

import pytest

from quarry.jobs import refresh
from quarry.jobs import shop as jobs
from quarry.schemas import SHOP_TABLES
from quarry.sources.tables import read_table
from quarry.plans.sql import reference_sql

from rowcompare import assert_same_rows, normalized

MODELS = {
    "clean_sessions": jobs.staged_sessions,
    "clean_orders": jobs.staged_orders,
    "clean_order_items": jobs.staged_order_items,
    "clean_pageviews": jobs.staged_pageviews,
    "clean_refunds": jobs.staged_refunds,
    "daily_sales": jobs.build_daily_sales,
    "channel_performance": jobs.build_channel_performance,
    "product_performance": jobs.build_product_performance,
    "orders_enriched": jobs.build_orders_enriched,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(MODELS))
def test_model_matches_reference_sql(spark, data_dir, name, scale):
    base = os.path.join(data_dir, scale)
    n = assert_same_rows(MODELS[name](spark, base), reference_sql(name), base)
    assert n > 0


def test_refresh_runs_on_contract_clean_tables(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    violations = refresh.enforce_shop_contracts(spark, base)
    clean = refresh.clean_tables_base(spark)
    assert spark.table("stg_orders").count() == read_table(spark, clean, "shop_orders").count()
    assert normalized(refresh.refresh_shop_warehouse(spark, base, clean=True, namespace="shop_from_clean").collect()) == normalized(
        refresh.refresh_shop_warehouse(spark, clean, namespace="shop_from_clean").collect())
    report = refresh.shop_warehouse_refresh(spark, clean).collect()
    assert len(report) == 20
    quarantined = {r["table_name"] for r in violations.collect()}
    for name in SHOP_TABLES:
        kept = read_table(spark, clean, name).count()
        assert kept <= read_table(spark, base, name).count()
        if name not in quarantined:
            assert kept == read_table(spark, base, name).count()


def test_stored_wide_order_table_prunes_months(spark, data_dir):
    import contextlib
    import io
    from pyspark.sql import functions as F
    base = os.path.join(data_dir, "sf0.001")
    jobs.build_orders_enriched(spark, base)
    stored = spark.table("shop_marts.orders_enriched").where(F.col("order_month") == "2025-01-01")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        stored.explain()
    assert "PartitionFilters: [isnotnull(order_month" in out.getvalue()
