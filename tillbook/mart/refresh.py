"""Scheduled refresh: stage sources, update snapshots, rebuild dimensions, load the fact table and run data tests."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillbook.functions.keys import fingerprint, split_int64
from tillbook.functions.times import END_OF_TIME, run_label, timestamp
from tillbook.history.snapshot import Snapshot, rebuild_dimension
from tillbook.mart.fact_loads import load_fact
from tillbook.model import (
    ENTITIES,
    MASTERS,
    ORDER_ITEMS,
    ORDERS,
    TRANSACTIONS,
    Entity,
    Master,
)
from tillbook.operators.checks import run_rules
from tillbook.operators.relational import union_all
from tillbook.plans.dimensions import calendar
from tillbook.plans.fact import FACT_KEY, FACT_NAME
from tillbook.plans.staging import stage_entity
from tillbook.quality.rules import RULES
from tillbook.session import map_in_parallel
from tillbook.sources.deliveries import Deliveries
from tillbook.sources.table import Table
from tillbook.warehouse import Warehouse

logger = logging.getLogger(__name__)

TASKS = ("staging", "snapshots", "dimensions", "fact", "tests")
TEST_REPORTS = "test_reports"


def refresh(
    raw: Deliveries,
    warehouse: Warehouse,
    run_time: datetime,
    tasks: Collection[str] = TASKS,
    lookback_days: int | None = None,
    extend_staging: bool = False,
) -> DataFrame | None:
    """Refresh the warehouse with data delivered up to ``run_time``. Return the test report if tests ran.

    Tasks share data only through stored tables, so a scheduler can run each one separately. A failed
    task stops downstream tasks; to retry, call this again with the same run time. Retries are idempotent:
    completed work is skipped or recomputed with the same result. Data test failures are reported but do
    not trigger a rollback.

    With ``extend_staging``, orders and lines staged by an earlier refresh are not copied again.
    """
    if unknown_tasks := set(tasks) - set(TASKS):
        raise ValueError(f"Unknown tasks {sorted(unknown_tasks)}; choose from {TASKS}.")
    steps = {
        "staging": partial(stage_sources, raw, warehouse, run_time, extend_staging),
        "snapshots": partial(capture_history, warehouse, run_time),
        "dimensions": partial(rebuild_dimensions, warehouse),
        "fact": partial(advance_fact, warehouse, run_time, lookback_days),
        "tests": partial(run_data_tests, warehouse, run_time),
    }
    results = {}
    for task in sorted(set(tasks), key=TASKS.index):
        logger.info("Refresh of %s: running %s.", run_time, task)
        results[task] = steps[task]()
    return results.get("tests")


def stage_sources(
    raw: Deliveries, warehouse: Warehouse, run_time: datetime, extend: bool = False
) -> None:
    """Overwrite the six staging tables with data delivered up to ``run_time``.

    With ``extend``, transaction tables only append deliveries received since they were last staged. The
    result is the same provided past deliveries are unchanged, and the cost does not grow with history.

    A retry skips any table already staged for this run if it still matches the delivered rows.
    """

    def stage_table(entity: Entity) -> None:
        table = warehouse.staging(entity)
        deliveries = raw.until(run_time)
        manifest = table.contents()
        staged_until = datetime.fromisoformat(
            manifest.notes.get("staged_until", END_OF_TIME.isoformat())
        )
        if extend and entity in TRANSACTIONS and staged_until <= run_time:
            new_manifest = manifest + table.stage(
                stage_entity(deliveries.after(staged_until), entity)
            )
        elif (
            manifest.folders
            and staged_until == run_time
            and _has_same_rows(manifest.read(), stage_entity(deliveries, entity))
        ):
            return
        else:
            new_manifest = table.stage(stage_entity(deliveries, entity))
        table.publish(new_manifest, staged_until=run_time.isoformat())

    map_in_parallel(warehouse.spark, stage_table, ENTITIES)


def capture_history(warehouse: Warehouse, run_time: datetime) -> None:
    """Apply the staged extracts to the four snapshots. Changes are timestamped with the run that detects them."""

    def update_snapshot(master: Master) -> None:
        snapshot = Snapshot.of(warehouse, master)
        extract = warehouse.staging(master)
        _run_step_if_needed(
            snapshot.table,
            extract,
            lambda: snapshot.apply(extract.read(), run_time),
            run_label(run_time),
        )

    map_in_parallel(warehouse.spark, update_snapshot, MASTERS)


def rebuild_dimensions(warehouse: Warehouse) -> None:
    """Rebuild the four dimension tables from the stored snapshots."""

    def rebuild_if_needed(master: Master) -> None:
        step = partial(rebuild_dimension, warehouse, master)
        _run_step_if_needed(
            warehouse.dimension(master), warehouse.snapshot(master), step
        )

    map_in_parallel(warehouse.spark, rebuild_if_needed, MASTERS)


def rebuild_calendar(warehouse: Warehouse) -> None:
    """Rebuild ``dim_dates`` for the date range of the staged orders. This task is not part of the refresh."""
    warehouse.calendar.overwrite(calendar(warehouse.staging(ORDERS).read()))


def advance_fact(
    warehouse: Warehouse, run_time: datetime, lookback_days: int | None = None
) -> None:
    """Merge newly staged order lines into the fact table."""
    items = warehouse.staging(ORDER_ITEMS).read()
    orders = warehouse.staging(ORDERS).read()
    load_fact(
        warehouse, items, orders, warehouse.read_dimensions(), run_time, lookback_days
    )


def run_data_tests(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Run the data quality rules on the stored tables and save the report alongside those of earlier runs."""
    tables = warehouse.star_schema()
    table_dfs = dict(
        zip(tables, map_in_parallel(warehouse.spark, Table.read, tables.values()))
    )
    report = run_rules(table_dfs, RULES).selectExpr(
        f"{timestamp(run_time)} AS run_ts", "*"
    )
    return warehouse.audit(TEST_REPORTS).put(run_label(run_time), report).read()


def collect_table_counts(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Count rows, distinct ids and rows written at ``run_time`` in each stateful table, to validate a retry."""

    def count_rows(name: str, key: str, timestamp_column: str) -> DataFrame:
        df = warehouse.star_schema()[name].read()
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS record_count",
            f"count(DISTINCT {key}) AS id_count",
            f"count_if({timestamp_column} = {timestamp(run_time)}) AS last_run_count",
        )

    scd_counts = (
        count_rows(name, master.key, "scd_updated_at")
        for master in MASTERS
        for name in (master.snapshot_name, master.dimension_name)
    )
    return union_all([*scd_counts, count_rows(FACT_NAME, FACT_KEY, "loaded_at")])


def _run_step_if_needed(
    target: Table, source: Table, step: Callable[[], object], run_id: str = ""
) -> None:
    """Run ``step`` to update ``target`` from ``source``, unless it ran for ``run_id`` and neither has changed since.

    Published files are immutable, so their names identify the data. A step is marked complete only after it finishes.
    """
    inputs = [run_id, source.contents().sources()]
    manifest = target.contents()
    if manifest.notes.get("last_step") != [*inputs, manifest.sources()]:
        step()
        new_manifest = target.contents()
        target.publish(new_manifest, last_step=[*inputs, new_manifest.sources()])


def _has_same_rows(stored_df: DataFrame, expected_df: DataFrame) -> bool:
    """Return whether two DataFrames have the same columns, types, row count and sums of 64-bit row hashes."""

    def compute_checksum(df: DataFrame) -> tuple:
        row_hashes = df.selectExpr(f"{fingerprint(df.columns)} AS content")
        return tuple(
            row_hashes.selectExpr(
                "count(*)", *(f"sum({half})" for half in split_int64("content"))
            ).first()
        )

    return stored_df.dtypes == expected_df.dtypes and compute_checksum(
        stored_df
    ) == compute_checksum(expected_df)
