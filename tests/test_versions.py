"""Stored tables as versions: readers, writers that stop midway, writers that meet, and single partitions."""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from quarry.sources.store import (PublishConflict, commit_tables, open_snapshot, publish_table, read_published,
                                  stage_table)


def _numbers(spark, n):
    return spark.range(n).select("id", (F.col("id") % 3).cast("int").alias("third"))


def _files_read(table):
    return {r[0] for r in table.select(F.input_file_name()).collect()}


def test_readers_finish_on_the_version_they_began_with(spark):
    publish_table(_numbers(spark, 9), "versions", "read")
    stop = threading.Event()

    def publish_on():
        n = 10
        while not stop.is_set():
            publish_table(_numbers(spark, n), "versions", "read")
            n += 1

    writer = threading.Thread(target=publish_on)
    writer.start()
    try:
        for _ in range(10):
            began = read_published(spark, "versions", "read")
            first = began.count()
            assert began.count() == began.agg(F.max("id")).first()[0] + 1 == first
            assert spark.table("versions.read").count() >= first
    finally:
        stop.set()
        writer.join()


def test_a_run_that_stops_midway_leaves_the_last_whole_version(spark):
    publish_table(_numbers(spark, 5), "versions", "kept")
    stage_table(_numbers(spark, 0), "versions", "kept")  # written whole, never committed
    with pytest.raises(Exception, match="made to fail"):
        publish_table(_numbers(spark, 5).withColumn("id", F.when(F.col("id") > 3, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id"))),
                      "versions", "kept")
    assert read_published(spark, "versions", "kept").count() == spark.table("versions.kept").count() == 5


def test_writers_that_meet_all_commit(spark):
    def publish(n):
        publish_table(_numbers(spark, n), "meeting", f"table_{n}")
        publish_table(_numbers(spark, n), "meeting", "shared")

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(publish, range(1, 9)))
    now = open_snapshot(spark, "meeting")
    assert now.number == 16 and [now.read(f"table_{n}").count() for n in range(1, 9)] == list(range(1, 9))
    assert spark.table("meeting.shared").count() == now.read("shared").count()


def test_contents_computed_from_a_replaced_version_are_refused(spark):
    publish_table(_numbers(spark, 5), "versions", "base")
    seen = open_snapshot(spark, "versions")
    late = stage_table(seen.read("base").where("id > 0"), "versions", "base")
    publish_table(_numbers(spark, 7), "versions", "other")  # another table doesn't matter
    publish_table(_numbers(spark, 6), "versions", "base")
    with pytest.raises(PublishConflict):
        commit_tables(spark, [late], "versions", based_on=seen)
    assert read_published(spark, "versions", "base").count() == 6
    assert open_snapshot(spark, "versions", number=seen.number).read("base").count() == 5


def test_single_partitions_are_replaced_emptied_and_kept(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "it's 5%/x"), (5, "")], "id long, part string")
    publish_table(rows, "versions", "parts", partition_by=["part"])
    files = _files_read(read_published(spark, "versions", "parts"))
    new = spark.createDataFrame([(6, None), (7, "it's 5%/x")], "id long, part string")
    staged = stage_table(new, "versions", "parts", partition_by=["part"], replaces=[None, "it's 5%/x", "a"])
    commit_tables(spark, [staged], "versions")
    for table in (read_published(spark, "versions", "parts"), spark.table("versions.parts")):
        assert sorted((r["id"], r["part"]) for r in table.collect()) == [(2, "b"), (6, None), (7, "it's 5%/x")]
    assert len(files & _files_read(read_published(spark, "versions", "parts"))) == 1
    everything = stage_table(new.limit(0), "versions", "parts", partition_by=["part"], replaces=[None, "it's 5%/x", "b"])
    commit_tables(spark, [everything], "versions")
    assert read_published(spark, "versions", "parts").count() == spark.table("versions.parts").count() == 0
