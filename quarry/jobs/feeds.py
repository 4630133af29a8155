"""Feed jobs: read the feed tables under a base location, build, publish.

Flat models are published as session views; the two wide tables are
overwritten as stored tables in ``feed_marts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.jobs.builds import Step, gated_build
from quarry.jobs.suites import forecast_checks, star_checks
from quarry.plans import feeds
from quarry.operators.keys import extend_keyed
from quarry.sources.store import commit_tables, open_snapshot, publish_table, publish_view, stage_table
from quarry.sources.tables import input_mark, read_table

MARTS = "feed_marts"


def flat_forecast(spark: SparkSession, base: str) -> DataFrame:
    return publish_view(feeds.flatten_forecast(read_table(spark, base, "forecasts")), "stg_forecast")


def flat_stars(spark: SparkSession, base: str) -> DataFrame:
    return publish_view(feeds.flatten_stars(read_table(spark, base, "stargazers")), "stg_stars")


def flat_branches(spark: SparkSession, base: str) -> DataFrame:
    return publish_view(feeds.flatten_branches(read_table(spark, base, "branches")), "stg_branches")


def star_activity(spark: SparkSession, base: str) -> DataFrame:
    activity = feeds.star_activity(feeds.flatten_stars(read_table(spark, base, "stargazers")),
                                   feeds.flatten_branches(read_table(spark, base, "branches")))
    return publish_view(activity, "int_star_activity")


def star_activity_main_branch(spark: SparkSession, base: str) -> DataFrame:
    return feeds.star_activity_main_branch(feeds.flatten_stars(read_table(spark, base, "stargazers")),
                                           feeds.flatten_branches(read_table(spark, base, "branches")))


def latest_forecast_per_slot(spark: SparkSession, base: str) -> DataFrame:
    return feeds.latest_forecasts(read_table(spark, base, "forecasts"))


def build_forecast_wide(spark: SparkSession, base: str) -> DataFrame:
    wide = feeds.forecast_wide(feeds.flatten_forecast(read_table(spark, base, "forecasts")))
    return publish_table(wide, MARTS, "forecast_wide", note=input_mark(spark, base, "forecasts"))


def build_star_activity_wide(spark: SparkSession, base: str) -> DataFrame:
    wide = feeds.star_activity_wide(star_activity(spark, base))
    return publish_table(wide, MARTS, "star_activity_wide", note=input_mark(spark, base, "stargazers", "branches"))


def stored_forecast_wide(spark: SparkSession, base: str) -> DataFrame:
    """The stored wide forecast table, built first if it doesn't hold the forecasts at ``base``."""
    stored = open_snapshot(spark, MARTS)
    current = stored.note("forecast_wide") == input_mark(spark, base, "forecasts")
    return stored.read("forecast_wide") if current else build_forecast_wide(spark, base)


def stored_star_activity_wide(spark: SparkSession, base: str) -> DataFrame:
    """The stored wide star table, built first if it doesn't hold the stars and branches at ``base``."""
    stored = open_snapshot(spark, MARTS)
    current = stored.note("star_activity_wide") == input_mark(spark, base, "stargazers", "branches")
    return stored.read("star_activity_wide") if current else build_star_activity_wide(spark, base)


def take_in_forecasts(spark: SparkSession, forecasts: DataFrame, namespace: str = "feed_register") -> DataFrame:
    """Add a full load of the feed to the stored wide forecast table, whose rows keep the number they have.

    New rows get the next numbers and the load's own (``carga``); files of earlier loads stay as they are, and taking
    in the same load again changes nothing. Returns the table with ``pronostico_id_anterior``, each row's number before this load.
    """
    flat = feeds.flatten_forecast(forecasts, carry={"extracted_at": "extraido_en"}).select(*feeds.FORECAST_WIDE_COLUMNS, "extraido_en")
    before = open_snapshot(spark, namespace)
    stored = before.read("forecast_wide") if "forecast_wide" in before.tables else None
    load = 1 if stored is None else (stored.agg(F.max("carga")).first()[0] or 0) + 1
    new = extend_keyed(stored, flat, "pronostico_id").withColumn("carga", F.lit(load))
    now = stored
    if stored is None or not new.isEmpty():
        staged = stage_table(new, namespace, "forecast_wide", partition_by=["carga"], replaces=[load])
        now = commit_tables(spark, [staged], namespace, based_on=before).read("forecast_wide")
    known = now.limit(0) if stored is None else stored
    return now.join(known.select("pronostico_id", F.col("pronostico_id").alias("pronostico_id_anterior")), "pronostico_id", "left")


def forecast_feed_build(spark: SparkSession, base: str, low: int = 1, high: int = 40) -> DataFrame:
    """Flat forecast, checked; then the wide table, checked and published only if clean.

    ``low``/``high`` bound the flat forecast's row count (a single fetch holds
    up to 40 slots). Returns the fifteen-row check report.
    """
    raw = read_table(spark, base, "forecasts")
    steps = [
        Step("flatten_forecast", (), lambda built: feeds.flatten_forecast(raw)),
        Step("forecast_wide", ("flatten_forecast",),
             lambda built: feeds.forecast_wide(built["flatten_forecast"]), store=(MARTS, "forecast_wide"), note=input_mark(spark, base, "forecasts")),
    ]
    return gated_build(spark, steps, forecast_checks(low, high))


def star_feed_build(spark: SparkSession, base: str, low: int = 1, high: int = 100) -> DataFrame:
    """Flat stars and branches, star activity and its wide table, each gated on its checks.

    ``low``/``high`` bound the number of star rows. Returns the nineteen-row
    check report; the wide table is published only when all its checks pass.
    """
    stars = read_table(spark, base, "stargazers")
    branches = read_table(spark, base, "branches")
    steps = [
        Step("flatten_stars", (), lambda built: feeds.flatten_stars(stars)),
        Step("flatten_branches", (), lambda built: feeds.flatten_branches(branches)),
        Step("star_activity", ("flatten_stars", "flatten_branches"),
             lambda built: feeds.star_activity(built["flatten_stars"], built["flatten_branches"])),
        Step("star_activity_wide", ("star_activity",),
             lambda built: feeds.star_activity_wide(built["star_activity"]),
             store=(MARTS, "star_activity_wide"), note=input_mark(spark, base, "stargazers", "branches")),
    ]
    return gated_build(spark, steps, star_checks(low, high))


def forecast_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far forecasts lay from the last one for the same slot, per city and days ahead."""
    return feeds.forecast_drift(read_table(spark, base, "forecasts"))
