"""The command-line entry point, run in its own process."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path


def test_cli_runs_a_job_and_prints_its_rows(data_dir, tmp_path):
    root = Path(__file__).resolve().parents[1]
    env = dict(os.environ, PYTHONPATH=str(root))
    result = subprocess.run(
        [sys.executable, "-m", "quarry", "sales_kpis", os.path.join(data_dir, "sf0.001"), "--master", "local[2]"],
        cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert result.returncode == 0, result.stderr[-2000:]
    assert "avg_order_value" in result.stdout
