"""Loaders on rows the tests build: CSV round trips, JSON landing, JDBC snapshots."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from quarry import schemas
from quarry.sources import files

from rowcompare import normalized


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# Made-up sessions with the awkward text cases: commas, quotes, line breaks,
# empty strings next to NULLs, leading spaces, non-ASCII and long text.
SESSIONS = [
    (1, ts("2024-01-01 00:00:17"), 10, "MQ==", "gsearch", "brand", 'a,b "quoted"', "desktop", None),
    (2, ts("2024-01-01 00:00:18.250000"), 11, "AQ==", "", None, "line\nbreak", "Mobile", ""),
    (3, ts("2024-01-02 10:00:00"), 12, "MA==", " gsearch", "ñandú", None, "tablet", "x" * 60),
]


def test_csv_round_trip_keeps_nulls_empty_strings_and_text(spark, tmp_path):
    df = spark.createDataFrame(SESSIONS, schemas.WEBSITE_SESSIONS)
    folder = str(tmp_path / "sessions")
    files.write_csv(df.repartition(2), folder)
    loaded = files.read_csv(spark, folder, schemas.WEBSITE_SESSIONS)
    assert normalized(loaded.collect()) == normalized(df.collect())


def test_csv_binds_columns_by_position(spark, tmp_path):
    folder = tmp_path / "products"
    folder.mkdir()
    (folder / "part-0.csv").write_text("id_renamed,when,label\n7,2024-01-01 00:00:00,Bear\n")
    row = files.read_csv(spark, str(folder), schemas.PRODUCTS).first()
    assert (row["product_id"], row["product_name"]) == (7, "Bear")


def test_json_landing_accepts_day_part_as_object_or_text(spark, tmp_path):
    folder = tmp_path / "forecasts"
    folder.mkdir()
    base = {"dt": 1704067200, "dt_txt": "2024-01-01 00:00:00", "weather": [], "main": None, "wind": None,
            "clouds": {"all": 5}, "pop": 0.5, "rain": {"3h": 1.25}, "visibility": 10000,
            "city": {"id": 1, "name": "Ciudad", "country": "PY", "coord": {"lat": -25.5, "lon": -54.6}},
            "extracted_at": "2024-01-01T00:00:00.000000"}
    lines = [json.dumps(dict(base, sys={"pod": "d"})),
             json.dumps(dict(base, sys=json.dumps({"pod": "n"}))),
             json.dumps(dict(base, sys=None)),
             # A deliberately broken line, made up for the test.
             '{"dt": 1, "dt_txt": ']
    (folder / "part-0.json").write_text("\n".join(lines) + "\n")
    parsed, rejected = files.read_json(spark, str(folder), schemas.FORECASTS, ("sys",))
    pods = sorted(str(r["sys"]["pod"] if r["sys"] else None) for r in parsed.collect())
    assert pods == ["None", "d", "n"]
    assert [r["line"] for r in rejected.collect()] == [lines[3]]
    assert {r["rain"]["3h"] for r in parsed.collect()} == {1.25}


@pytest.fixture()
def derby_url(spark):
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex[:8]}"
    sessions = spark.createDataFrame(SESSIONS, schemas.WEBSITE_SESSIONS)
    stored = sessions.withColumn("is_repeat_session", F.unbase64("is_repeat_session"))
    stored.write.jdbc(url + ";create=true", "website_sessions", mode="overwrite",
                      properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    return url, sessions


def test_csv_without_line_breaks_splits_large_files(spark, tmp_path):
    rows = [(i, ts("2024-01-01 00:00:00"), f"name {i}") for i in range(20000)]
    df = spark.createDataFrame(rows, schemas.PRODUCTS)
    folder = str(tmp_path / "products")
    files.write_csv(df.coalesce(1), folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        split = files.read_csv(spark, folder, schemas.PRODUCTS, multi_line=False)
        assert split.rdd.getNumPartitions() > 1
        assert normalized(split.collect()) == normalized(df.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("part_bytes", ["300", "4000", "134217728"])
def test_large_csv_with_line_breaks_is_read_by_several_tasks(spark, tmp_path, part_bytes):
    from quarry.sources.records import read_records
    texts = ["plain", 'a "quoted", word', "two\nlines", "\n\n", '"\n"', "", None, "ends with \r", "long " * 150 + "\n" + "text " * 150, "ñ☃"]
    rows = [(i, ts("2024-01-01 00:00:00"), texts[i * i % len(texts)] if i % 3 else texts[i % len(texts)]) for i in range(300)]
    df = spark.createDataFrame(rows, schemas.PRODUCTS)
    files.write_csv(df.repartition(2), str(tmp_path / "products"))
    whole = (spark.read.schema(schemas.PRODUCTS).options(**files.CSV_OPTIONS).option("multiLine", "true")
             .option("nullValue", files._NULL_MARK).option("emptyValue", "").csv(str(tmp_path / "products")))
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        split = files.read_csv(spark, str(tmp_path / "products"), schemas.PRODUCTS)
        assert normalized(split.collect()) == normalized(whole.collect()) == normalized(df.collect())
        assert read_records(spark, str(tmp_path / "products")).rdd.getNumPartitions() > (8 if part_bytes == "300" else 0)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
