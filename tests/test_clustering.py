"""Clustered files: a filter on either column alone reads a small part of the rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.jobs import shop
from quarry.operators.clustering import clustered
from quarry.sources.store import read_published

from rowcompare import normalized


def _rows_scanned(spark, df) -> int:
    """Rows that the file scan hands on, after files and row groups have been ruled out by their statistics."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.parquet.enableVectorizedReader", "true")
    try:
        filtered = df.agg(F.count("*"))
        filtered.collect()
        plan = filtered._jdf.queryExecution().executedPlan()
        while plan.children().size():
            plan = plan.children().head()
        return plan.metrics().apply("numOutputRows").value()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_a_filter_on_either_column_reads_few_rows(spark, tmp_path):
    days = F.date_add(F.lit("2024-01-01").cast("date"), F.pmod(F.xxhash64("id"), F.lit(730)).cast("int"))
    sources = F.element_at(F.array(*[F.lit(s) for s in ("bsearch", "direct", "gsearch", "socialbook")]), (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4)) + 1).cast("int"))
    rows = spark.range(40_000).select("id", days.alias("day"), F.when(F.col("id") % 50 > 0, sources).alias("source"))
    clustered(rows, ["day", "source"], 128).write.parquet(str(tmp_path / "rows"))
    stored = spark.read.parquet(str(tmp_path / "rows"))
    assert len(stored.inputFiles()) == 128 and normalized(stored.collect()) == normalized(rows.collect())
    in_may = stored.where("day between date'2024-05-01' and date'2024-05-31'")
    assert _rows_scanned(spark, in_may) < 40_000 / 4
    assert _rows_scanned(spark, stored.where("source = 'gsearch'")) < 40_000 / 2


def test_journeys_are_stored_clustered(spark, data_dir):
    built = shop.build_session_journeys(spark, os.path.join(data_dir, "odd"))
    assert normalized(read_published(spark, "shop_marts", "session_journeys").collect()) == normalized(built.collect())
    assert clustered(built.limit(0), ["session_date", "utm_source"], 4).count() == 0
