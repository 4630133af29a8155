"""Session helpers and table locations."""

from __future__ import annotations

import os

from quarry.session import checkpoint_root, new_run_folder, shuffle_partitions_for
from quarry.sources.tables import table_path


def test_shuffle_partitions_scale_with_input():
    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(100 * 1024 ** 4) == 819200
    assert shuffle_partitions_for(300 * 1024 ** 2, target_bytes=100 * 1024 ** 2, minimum=1) == 3


def test_checkpoint_root_follows_the_session(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir")
    first, second = new_run_folder(spark, "x"), new_run_folder(spark, "x")
    assert first != second and first.startswith(root)


def test_table_path_accepts_files_and_folders(spark, tmp_path):
    (tmp_path / "orders.parquet").mkdir()
    (tmp_path / "branches").mkdir()
    assert table_path(spark, str(tmp_path), "orders") == os.path.join(str(tmp_path), "orders.parquet")
    assert table_path(spark, str(tmp_path), "branches") == os.path.join(str(tmp_path), "branches")
