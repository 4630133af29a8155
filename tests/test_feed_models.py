"""Feed models against their reference SQL, and the laws of the wide tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from quarry.jobs import feeds as jobs
from quarry.plans import feeds
from quarry.sources.tables import read_table

from rowcompare import normalized

MODELS = {
    "flatten_forecast": jobs.flat_forecast,
    "flatten_stars": jobs.flat_stars,
    "flatten_branches": jobs.flat_branches,
    "star_activity": jobs.star_activity,
    "star_activity_main_branch": jobs.star_activity_main_branch,
}


def _dense_law(wide, key, rest):
    ids = [r[0] for r in wide.select(key).collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    return normalized(wide.drop(key).collect()) == normalized(rest.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_forecast_wide_ids_are_dense(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    wide = jobs.build_forecast_wide(spark, base)
    assert wide.columns[0] == "pronostico_id"
    flat = feeds.flatten_forecast(read_table(spark, base, "forecasts")).select(*feeds.FORECAST_WIDE_COLUMNS)
    assert _dense_law(wide, "pronostico_id", flat)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_star_activity_wide_ids_are_dense(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    wide = jobs.build_star_activity_wide(spark, base)
    assert wide.columns[:7] == ["estrella_id", "starred_at", "fecha", "anio", "mes", "dia", "usuario_login"]
    activity = jobs.star_activity(spark, base).select(*feeds.ACTIVITY_WIDE_COLUMNS)
    assert _dense_law(wide, "estrella_id", activity)


def test_dense_key_follows_ordering_across_partitions(spark):
    from quarry.operators.keys import dense_key
    rows = [(i % 7, i) for i in range(1000)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(13)
    keyed = dense_key(df, "k", order_by=["a", "b"], partitions=5).collect()
    expected = {row: i + 1 for i, row in enumerate(sorted(rows))}
    assert Counter(r["k"] for r in keyed) == Counter(range(1, 1001))
    assert all(expected[(r["a"], r["b"])] == r["k"] for r in keyed)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_latest_forecast_per_slot_against_brute_force(spark, data_dir, scale):
    raw = read_table(spark, os.path.join(data_dir, scale), "forecasts")
    rows = raw.collect()
    latest = {}
    for r in rows:
        key = (r["city"]["id"], r["dt"])
        latest[key] = max(latest.get(key, r["extracted_at"]), r["extracted_at"])
    got = feeds.latest_forecasts(raw).collect()
    keys = [(r["ciudad_id"], r["dt_unix"]) for r in got]
    assert sorted(keys) == sorted(latest)
    assert all(r["extraido_en"] == latest[(r["ciudad_id"], r["dt_unix"])] for r in got)
    flat = feeds.flatten_forecast(raw, carry={"extracted_at": "extraido_en"})
    candidates = Counter(normalized(flat.collect()))
    assert all(candidates[k] > 0 for k in normalized(got))
    again = normalized(feeds.latest_forecasts(raw.repartition(5)).collect())
    assert again == normalized(got)


def test_ordered_wide_ids_are_stable_across_partitionings(spark, data_dir):
    flat = feeds.flatten_forecast(read_table(spark, os.path.join(data_dir, "sf0.001"), "forecasts"))
    order = list(feeds.FORECAST_WIDE_COLUMNS)
    runs = [feeds.forecast_wide(flat.repartition(n), order_by=order) for n in (2, 7)]
    first, second = (sorted(tuple(r) for r in run.collect()) for run in runs)
    assert first == second
    assert [r[0] for r in first] == sorted(r[0] for r in first)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_wide_checks_return_whole_violating_rows(spark, data_dir, scale):
    from quarry.jobs import quality
    base = os.path.join(data_dir, scale)
    flat = [r.asDict() for r in feeds.flatten_forecast(read_table(spark, base, "forecasts"))
            .select(*feeds.FORECAST_WIDE_COLUMNS).collect()]
    day_part = [r for r in flat if r["parte_dia"] is not None and r["parte_dia"] not in ("d", "n")]
    inverted = [r for r in flat if r["temp_min_c"] is not None and r["temp_max_c"] is not None
                and r["temp_min_c"] > r["temp_max_c"]]
    for query, expected in ((quality.wide_forecast_bad_day_part, day_part),
                            (quality.wide_forecast_temperature_inverted, inverted)):
        got = query(spark, base)
        assert got.columns == ["pronostico_id", *feeds.FORECAST_WIDE_COLUMNS]
        assert normalized(got.drop("pronostico_id").collect()) == normalized(
            [tuple(r[c] for c in feeds.FORECAST_WIDE_COLUMNS) for r in expected])
    activity = [r.asDict() for r in jobs.star_activity(spark, base).select(*feeds.ACTIVITY_WIDE_COLUMNS).collect()]
    bad = [r for r in activity if r["repositorio_propietario"] == "" or r["repositorio_nombre"] == ""]
    got = quality.wide_stars_bad_repository_name(spark, base)
    assert normalized(got.drop("estrella_id").collect()) == normalized(
        [tuple(r[c] for c in feeds.ACTIVITY_WIDE_COLUMNS) for r in bad])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_nested_fields_as_json_text_flatten_the_same(spark, data_dir, scale):
    from pyspark.sql import functions as F
    base = os.path.join(data_dir, scale)
    forecasts = read_table(spark, base, "forecasts")
    nested = ["sys", "weather", "main", "wind", "clouds", "rain", "city"]
    as_text = forecasts.select(*[F.to_json(c).alias(c) if c in nested else F.col(c) for c in forecasts.columns])
    assert normalized(feeds.flatten_forecast(as_text).collect()) == normalized(
        feeds.flatten_forecast(forecasts).collect())
    stars = read_table(spark, base, "stargazers")
    stars_text = stars.withColumn("user", F.to_json("user"))
    assert normalized(feeds.flatten_stars(stars_text).collect()) == normalized(feeds.flatten_stars(stars).collect())
