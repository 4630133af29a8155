"""Checked builds: write, audit, publish.

Two ways of running checks around a build:

* **Gated** (feeds): models are built in dependency order and each model's
  checks run before anything downstream reads it. A model whose inputs failed
  a check is not built and its checks are reported as ``skipped``. A stored
  model is first written to a staging folder, checked there, and copied over
  the published table only when all its checks pass, so a failed build leaves
  the previous table in place.
* **Checked after publishing** (shop refresh): every model is published and
  the checks run afterwards, reporting failures without withdrawing tables.

Only the tiny check report (one count per check) reaches the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.checks import Check, check_report
from quarry.sources.store import commit_tables, stage_table

STATUS_SCHEMA = "model string, check_name string, column_name string, status string, failures bigint"


@dataclass(frozen=True)
class Step:
    """A model in a gated build: its name, the models it reads, how to build it.

    ``build`` receives the models built so far, by name. ``store`` names the
    ``(namespace, table)`` a clean result is published to, with a ``note`` of its input.
    """

    model: str
    reads: tuple[str, ...]
    build: Callable[[dict[str, DataFrame]], DataFrame]
    store: tuple[str, str] | None = None
    note: str | None = None


def gated_build(spark: SparkSession, steps: list[Step], checks: list[Check]) -> DataFrame:
    """Build ``steps`` in order, checking each before its consumers read it.

    Returns one row per check: model, check_name, column_name, status
    (``pass``, ``fail`` or ``skipped``) and failures (NULL when skipped).
    """
    built: dict[str, DataFrame] = {}
    blocked: set[str] = set()
    rows: list[tuple] = []
    for step in steps:
        mine = [c for c in checks if c.model == step.model]
        if any(name in blocked for name in step.reads):
            blocked.add(step.model)
            rows.extend((c.model, c.kind, c.column_name, "skipped", None) for c in mine)
            continue
        model = step.build(built)
        staging = None
        if step.store is not None:
            staging = stage_table(model, *step.store, note=step.note)
            model = staging.rows
        results = []
        if mine:
            results = check_report({**built, step.model: model}, mine).collect()
        failed = any(r["failures"] > 0 for r in results)
        rows.extend((r["model"], r["check_name"], r["column_name"], "fail" if r["failures"] > 0 else "pass",
                     r["failures"]) for r in results)
        if failed:
            blocked.add(step.model)
        elif staging is not None:
            commit_tables(spark, [staging], step.store[0])
        built[step.model] = model
    return spark.createDataFrame(rows, STATUS_SCHEMA)
