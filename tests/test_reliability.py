"""Nothing is lost, repeated or left half-done when files arrive late, loads fail or runs resume."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from quarry.jobs import incremental, refresh
from quarry.jobs import shop as shop_jobs
from quarry.plans import feeds
from quarry.schemas import FEED_TABLES, WEBSITE_PAGEVIEWS
from quarry.sources import files
from quarry.sources.store import publish_table
from quarry.sources.tables import read_table
from quarry.streaming import jobs


@pytest.fixture
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _one_file(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}-{name}")
    part = next(f for f in os.listdir(f"{folder}-{name}") if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    return shutil.copy(f"{folder}-{name}/{part}", f"{folder}/{name}.parquet")


def test_a_file_dated_long_ago_still_lands_after_a_restart(spark, base, tmp_path):
    views = read_table(spark, base, "website_pageviews").orderBy("website_pageview_id")
    source, target, checkpoint = (str(tmp_path / p) for p in ("source", "target", "checkpoint"))
    _one_file(views.limit(10), source, "new")
    jobs.land_pageviews(spark, source, target, checkpoint)
    late = _one_file(views.limit(25).subtract(views.limit(10)), source, "late")
    os.utime(late, (time.time() - 10 * 86400,) * 2)
    jobs.land_pageviews(spark, source, target, checkpoint)
    assert spark.read.parquet(target).count() == 25
    assert spark.read.parquet(target).schema["website_pageview_id"].dataType == WEBSITE_PAGEVIEWS["website_pageview_id"].dataType


def test_forecasts_fetched_microseconds_apart_are_different_records(spark, base):
    one = read_table(spark, base, "forecasts").limit(1).withColumn("extracted_at", F.lit("2025-01-01 00:00:00.000100").cast("timestamp_ntz"))
    two = one.withColumn("extracted_at", F.lit("2025-01-01 00:00:00.000900").cast("timestamp_ntz"))
    both = one.union(two)
    assert both.select(jobs.row_fingerprint(both)).distinct().count() == 2


def test_partitioned_table_can_be_read_by_name(spark, base):
    stored = shop_jobs.build_orders_enriched(spark, base)
    assert spark.table("shop_marts.orders_enriched").count() == stored.count() > 0


def test_failed_write_keeps_the_old_table(spark):
    publish_table(spark.range(5), "reliability", "kept")
    with pytest.raises(Exception, match="made to fail"):
        publish_table(spark.range(5).select(F.when(F.col("id") > 3, F.raise_error(F.lit("made to fail")).cast("long")).otherwise(F.col("id")).alias("id")),
                      "reliability", "kept")
    assert spark.table("reliability.kept").count() == 5


def test_a_session_that_moves_to_another_month_is_stored_once(spark, base, tmp_path):
    sessions = read_table(spark, base, "website_sessions")
    location = str(tmp_path / "sessions")
    from quarry.plans.shop import clean_sessions
    alone = sessions.where("created_at < timestamp_ntz'2024-02-01'").limit(3)
    incremental.store_sessions(location, clean_sessions(alone))
    moved = alone.withColumn("created_at", F.lit("2025-05-05 10:00:00").cast("timestamp_ntz"))
    for _ in range(2):
        merged = incremental.merge_sessions(spark, location, moved)
        rows = merged.collect()
        assert len(rows) == 3
        assert {r["session_month"] for r in rows} == {dt.date(2025, 5, 1)}


def test_resume_rebuilds_marts_that_another_input_replaced(spark, base, data_dir):
    shop_jobs.build_daily_sales(spark, base)
    expected = sorted(spark.table("shop_marts.daily_sales").collect())
    refresh.refresh_shop_warehouse(spark, base, steps=["daily_sales"])
    shop_jobs.build_daily_sales(spark, os.path.join(data_dir, "sf0.01"))
    refresh.refresh_shop_warehouse(spark, base, resume=True)
    assert sorted(spark.table("shop_marts.daily_sales").collect()) == expected


def test_refresh_without_checks_publishes_the_staging_views(spark, base):
    for view in ("stg_sessions", "stg_refunds"):
        spark.catalog.dropTempView(view)
    refresh.refresh_shop_warehouse(spark, base, check=False)
    assert spark.table("stg_sessions").count() > 0
    assert spark.table("stg_refunds").count() > 0


def test_refresh_reads_clean_tables_through_a_file_system_address(spark, base):
    refresh.enforce_shop_contracts(spark, base)
    report = refresh.shop_warehouse_refresh(spark, "file://" + refresh.clean_tables_base(spark))
    assert report.count() == 20


def test_blank_lines_are_skipped_and_unreadable_nested_text_is_set_aside(spark, tmp_path):
    # Made-up payload lines: one whole, one blank, one whose day part is broken text.
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "a.json").write_text('{"dt": 1, "sys": "{\\"pod\\": \\"d\\"}"}\n\n{"dt": 2, "sys": "{pod"}\n{"dt": 3, "sys": {"pod": "n"}}\n{"dt": 4}\n')
    good, rejected = files.read_json(spark, str(tmp_path / "feed"), FEED_TABLES["forecasts"], ("sys",))
    assert sorted((r["dt"], r["sys"] and r["sys"]["pod"]) for r in good.collect()) == [(1, "d"), (3, "n"), (4, None)]
    assert [r["line"] for r in rejected.collect()] == ['{"dt": 2, "sys": "{pod"}']
    assert good.schema["sys"].dataType == feeds.FORECASTS["sys"].dataType
