"""Shop warehouse refresh and load-contract enforcement.

``refresh_shop_warehouse`` is the end-to-end shop job: count the raw tables,
publish the five staging views, publish the four marts, then run the
twenty shop checks and return their report. Each stage runs only if the one
before it finished; an exception stops the run. Every mart is a full
overwrite, so a second run over unchanged input leaves the same tables.

Progress is recorded per finished step as an empty marker file under the
marts' folder (one folder per run and base location). A run started with ``resume=True`` after an interrupted run skips
the steps that run already finished (unless a mart was rebuilt from other input since) and completes the rest, ending with the
same marts and report as an uninterrupted run.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.jobs import shop as shop_jobs
from quarry.jobs.suites import SHOP_CHECKS
from quarry.operators.checks import check_report
from quarry.operators.contracts import flag_violations, split_clean, violation_report
from quarry.plans import reports
from quarry.schemas import SHOP_CONTRACTS, SHOP_TABLES
from quarry.session import checkpoint_root
from quarry.sources.store import list_markers, open_snapshot, publish_table, table_location, touch_marker
from quarry.sources.tables import read_table

MARTS = shop_jobs.MARTS

#: Marts in build order, with their builders.
MART_BUILDERS = {
    "daily_sales": shop_jobs.build_daily_sales,
    "channel_performance": shop_jobs.build_channel_performance,
    "product_performance": shop_jobs.build_product_performance,
    "orders_enriched": shop_jobs.build_orders_enriched,
}

#: Staging views, with the functions that publish them.
STAGING_VIEWS = {
    "clean_sessions": shop_jobs.staged_sessions,
    "clean_orders": shop_jobs.staged_orders,
    "clean_order_items": shop_jobs.staged_order_items,
    "clean_pageviews": shop_jobs.staged_pageviews,
    "clean_refunds": shop_jobs.staged_refunds,
}


def _progress_folder(spark: SparkSession, base: str, namespace: str) -> str:
    digest = hashlib.sha256(base.encode()).hexdigest()[:16]
    return table_location(spark, namespace, f"_refresh_progress/{digest}")


def _open_run(spark: SparkSession, folder: str) -> tuple[str | None, set[str]]:
    """The latest run recorded in ``folder`` and the steps it finished, unless it finished entirely."""
    runs = list_markers(spark, folder)
    if not runs:
        return None, set()
    latest = max(runs, key=lambda r: r[1])[0]
    steps = {name for name, _ in list_markers(spark, f"{folder}/{latest}")}
    if "done" in steps:
        return None, set()
    return latest, steps


def shop_models(spark: SparkSession, base: str, marts: dict[str, DataFrame] | None = None,
                namespace: str = MARTS) -> dict[str, DataFrame]:
    """The five staging views and the four stored marts, by model name.

    ``marts`` holds stored marts already at hand (as returned when they were
    published); the others are read from their published location.
    """
    models = {name: publish(spark, base) for name, publish in STAGING_VIEWS.items()}
    marts = marts or {}
    stored = None if set(MART_BUILDERS) <= set(marts) else open_snapshot(spark, namespace)
    return models | {name: marts[name] if name in marts else stored.read(name) for name in MART_BUILDERS}


def refresh_shop_warehouse(spark: SparkSession, base: str, resume: bool = False,
                           steps: list[str] | None = None, check: bool = True,
                           extract: Callable[[], object] | None = None,
                           transform: bool = True, namespace: str = MARTS, clean: bool = False) -> DataFrame | None:
    """Refresh the shop warehouse from the raw tables at ``base``; return the check report.

    Stages run in order and an exception stops the ones after it:
    ``extract`` (optional) lands fresh raw tables at ``base``, for example a
    JDBC snapshot; the load is verified by counting the raw tables;
    ``transform`` publishes the staging views and the four marts; ``check``
    runs the twenty shop checks. ``steps`` limits the run to some of the
    marts (the run then stays open and a later ``resume=True`` run completes
    it). With ``clean``, the raw tables are held to their load contracts first and only rows that meet them go
    into staging and marts. Marts and report are stored in ``namespace``. The report has one row per check: model, check_name, column_name,
    failures and passed.
    """
    progress = _progress_folder(spark, base, namespace)
    run_id, finished = _open_run(spark, progress) if resume else (None, set())
    run_id = run_id or uuid.uuid4().hex
    finished = {step for step in finished
                if step not in MART_BUILDERS or shop_jobs.holds_input(spark, step, base, namespace)}

    def record(step: str) -> None:
        """Mark one step of this run finished: an empty marker file ``<run>/<step>``."""
        touch_marker(spark, f"{progress}/{run_id}/{step}")

    if extract is not None and "extract" not in finished:
        extract()
        record("extract")
    if clean:
        enforce_shop_contracts(spark, base)
        base = clean_tables_base(spark)
    if "load" not in finished:
        counts = reports.table_row_counts({name: read_table(spark, base, name) for name in SHOP_TABLES})
        publish_table(counts, namespace, "load_row_counts")
        record("load")
    todo = [name for name in MART_BUILDERS
            if transform and name not in finished and (steps is None or name in steps)]

    if transform:
        for publish in STAGING_VIEWS.values():
            publish(spark, base)
    built: dict[str, DataFrame] = {}

    def build(name: str) -> str:
        built[name] = MART_BUILDERS[name](spark, base, namespace)
        record(name)
        return name

    # The marts read only raw tables, so they are independent Spark jobs and
    # are submitted together; the scheduler shares the executors among them.
    with ThreadPoolExecutor(max_workers=max(1, len(todo))) as pool:
        for done in pool.map(build, todo):
            finished = finished | {done}
    if transform and not set(MART_BUILDERS) <= finished:
        return None
    result = None
    if check:
        report = check_report(shop_models(spark, base, built, namespace), SHOP_CHECKS)
        result = publish_table(report.withColumn("passed", F.col("failures") == 0), namespace, "check_report")
    record("done")
    return result


def shop_warehouse_refresh(spark: SparkSession, base: str) -> DataFrame:
    """A full refresh from scratch; returns the twenty-row check report."""
    return refresh_shop_warehouse(spark, base)


#: The models of each layer of the warehouse.
LAYERS = {"staging": tuple(STAGING_VIEWS), "marts": tuple(MART_BUILDERS)}


def refresh_layer(spark: SparkSession, base: str, layer: str, namespace: str = MARTS) -> DataFrame:
    """Build and check one layer, ``staging`` or ``marts``, and leave the other as it stands.

    Returns one row per model of both layers: model, layer, row_count as published, checks_run
    and checks_failed. The other layer is only counted; a mart that was never built
    counts NULL rows. The rows are counted once, as this run leaves them, and stored as ``layer_report``.
    """
    chosen = LAYERS[layer]
    models = {name: publish(spark, base) for name, publish in STAGING_VIEWS.items()}
    if layer == "marts":
        models |= {name: build(spark, base, namespace) for name, build in MART_BUILDERS.items()}
    else:
        stored = open_snapshot(spark, namespace)
        models |= {name: stored.read(name) for name in MART_BUILDERS if name in stored.tables}
    ran = (check_report({name: models[name] for name in chosen}, [c for c in SHOP_CHECKS if c.model in chosen])
           .groupBy("model").agg(F.count("*").alias("run"), F.count_if(F.col("failures") > 0).alias("failed")))
    counts = []
    for part, names in LAYERS.items():
        for name in names:
            count = (models[name].agg(F.count("*").alias("row_count")) if name in models
                     else spark.range(1).select(F.lit(None).cast("bigint").alias("row_count")))
            counts.append(count.select(F.lit(name).alias("model"), F.lit(part).alias("layer"), "row_count"))
    report = (reduce(DataFrame.unionByName, counts).join(ran, "model", "left")
              .select("model", "layer", "row_count", F.coalesce("run", F.lit(0)).cast("bigint").alias("checks_run"),
                      F.coalesce("failed", F.lit(0)).cast("bigint").alias("checks_failed")))
    return publish_table(report, namespace, "layer_report")


# --- load contracts ----------------------------------------------------------------

QUARANTINE = "shop_quarantine"
CLEAN = "shop_clean"


def clean_tables_base(spark: SparkSession) -> str:
    """Base folder of the clean tables written by :func:`enforce_shop_contracts`.

    Pass it to :func:`refresh_shop_warehouse` (or any shop job) so that
    staging reads only rows that met their load contract.
    """
    return table_location(spark, CLEAN, "").rstrip("/")


def enforce_shop_contracts(spark: SparkSession, base: str) -> DataFrame:
    """Hold the six landed shop tables to their contracts.

    Writes each table's violating rows (with their violations) to
    ``shop_quarantine.<table>`` and its clean rows to ``shop_clean.<table>``. The staging
    views then read the clean tables only. Returns one row per violating row and rule.
    """
    parts = []
    for name, contract in SHOP_CONTRACTS.items():
        flagged = flag_violations(read_table(spark, base, name), contract)
        checkpoint_root(spark)
        clean, quarantined = split_clean(flagged.checkpoint())  # evaluated once, then split
        publish_table(clean, CLEAN, name)
        stored = publish_table(quarantined, QUARANTINE, name)
        parts.append(violation_report(stored, contract))
    for publish in STAGING_VIEWS.values():
        publish(spark, clean_tables_base(spark))
    return reduce(DataFrame.unionByName, parts)
