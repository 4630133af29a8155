"""Single-check jobs over the raw tables.

Each function reads the raw tables under a base location, builds the model
a check is declared on, and returns its violations (empty when it passes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.jobs import feeds as feed_jobs
from quarry.operators import checks as C
from quarry.jobs.suites import DEVICE_TYPES
from quarry.sources.tables import read_table

# --- single checks over the raw tables ----------------------------------------------

def forecast_time_key_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Forecast slot times (``dt_unix``) held by more than one flat forecast row."""
    return C.unique_violations(feed_jobs.flat_forecast(spark, base), "dt_unix")


def stars_without_login(spark: SparkSession, base: str) -> DataFrame:
    """Star rows whose user login is missing (deleted or incomplete accounts)."""
    flat = feed_jobs.flat_stars(spark, base)
    return C.not_null_violations(flat, "usuario_login").select(
        "usuario_github_id", "repositorio_nombre_completo", "starred_at")


def sessions_with_unknown_device(spark: SparkSession, base: str) -> DataFrame:
    """Sessions whose device type is not exactly ``mobile`` or ``desktop``."""
    sessions = read_table(spark, base, "website_sessions")
    return C.accepted_values_violations(sessions, "device_type", DEVICE_TYPES).select(
        "website_session_id", "device_type")


def stars_without_branch_record(spark: SparkSession, base: str) -> DataFrame:
    """Star activity rows whose repository has no branch record (exact text)."""
    activity = feed_jobs.star_activity(spark, base)
    branches = feed_jobs.flat_branches(spark, base)
    return C.relationship_violations(activity, "repositorio_nombre_completo", branches,
                                     "repositorio_nombre_completo").select(
        "repositorio_nombre_completo", "usuario_github_id", "starred_at")


def forecast_row_count_breach(spark: SparkSession, base: str, low: int = 1, high: int = 40) -> DataFrame:
    """The flat forecast's row count when it lies outside ``[low, high]``."""
    return C.row_count_violation(feed_jobs.flat_forecast(spark, base), low, high)


def rain_probability_out_of_range(spark: SparkSession, base: str) -> DataFrame:
    """Forecast rows whose rain probability lies outside 0..1.

    The wide table carries the flat rows unchanged plus a key, so the check
    reads the flat rows and skips numbering them.
    """
    flat = feed_jobs.flat_forecast(spark, base)
    return C.between_violations(flat, "prob_precipitacion", 0, 1).select(
        "dt_unix", "ciudad_id", "prob_precipitacion")


def negative_revenue_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders priced below zero."""
    return C.revenue_sign_violations(read_table(spark, base, "shop_orders"))


def wide_forecast_bad_day_part(spark: SparkSession, base: str) -> DataFrame:
    """Stored wide forecast rows whose day part is neither ``d`` nor ``n``, whole."""
    return C.day_part_violations(feed_jobs.stored_forecast_wide(spark, base))


def wide_forecast_temperature_inverted(spark: SparkSession, base: str) -> DataFrame:
    """Stored wide forecast rows whose minimum temperature exceeds the maximum, whole."""
    return C.temperature_order_violations(feed_jobs.stored_forecast_wide(spark, base))


def wide_stars_bad_repository_name(spark: SparkSession, base: str) -> DataFrame:
    """Stored wide star rows with an empty repository owner or name, whole."""
    return C.repository_format_violations(feed_jobs.stored_star_activity_wide(spark, base))
