"""Load strategies for the sales fact table: full refresh, incremental load and order corrections."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tillbook.functions.times import run_label, timestamp, utc_now
from tillbook.history.snapshot import backfill_dimensions
from tillbook.model import ORDER_CORRECTIONS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillbook.operators.key_counts import count_keys_by_block
from tillbook.operators.key_filter import prefilter_for_join
from tillbook.operators.merge import (
    MergeResult,
    get_high_water_mark,
    build_incremental_filter,
    upsert,
)
from tillbook.operators.relational import union_all
from tillbook.operators.temporal import get_history_at_run
from tillbook.plans.dimensions import Dimensions
from tillbook.plans.fact import (
    FACT_KEY,
    FACT_NAME,
    get_corrected_headers,
    fact_rows,
    order_lines,
)
from tillbook.plans.popularity import popular_products
from tillbook.plans.staging import stage_entity
from tillbook.session import create_local_df
from tillbook.sources.deliveries import Deliveries
from tillbook.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOAD_LOG_TABLE = "fact_loads"
LOAD_LOG_SCHEMA = (
    "run_ts timestamp_ntz, mark_before timestamp_ntz, candidate_count bigint, taken_count bigint, "
    "replaced_count bigint, stored_count bigint, mark_after timestamp_ntz"
)


@dataclass(frozen=True)
class FactLoad:
    """The result of one incremental load. ``mark_before`` (the prior high-water mark) is None for the initial load."""

    run_time: datetime
    mark_before: datetime | None
    merge: MergeResult


def rebuild_fact(
    warehouse: Warehouse,
    items: DataFrame,
    orders: DataFrame,
    dimensions: Dimensions,
    run_time: datetime,
) -> DataFrame:
    """Rebuild the fact table from all order lines and return the published table."""
    staged = warehouse.fact.stage_in_place(
        fact_rows(items, orders, dimensions, run_time)
    )
    warehouse.fact.publish(staged)
    return staged.read()


def load_fact(
    warehouse: Warehouse,
    items: DataFrame,
    orders: DataFrame,
    dimensions: Dimensions,
    run_time: datetime,
    lookback_days: int | None = None,
) -> FactLoad | None:
    """Upsert lines dated after the ``order_date`` high-water mark, or load all lines if the table does not exist.

    Late-arriving lines are missed unless ``lookback_days`` reprocesses the days before the high-water mark.
    Reprocessing requires a merge key, so it quarantines lines without an id.
    If ``run_time`` is not later than the last run, do nothing and return None.
    """
    fact, run_id = warehouse.fact, run_label(run_time)
    if fact.contents().notes.get("last_run", "") >= run_id:
        logger.warning(
            "The fact has already been loaded for %s or a later run; nothing is loaded.",
            run_time,
        )
        return None
    if lookback_days is not None:
        items = _quarantine_unkeyed_lines(warehouse, items, orders, "lookback", run_id)
    high_water_mark = get_high_water_mark(fact, "order_date") if fact.exists() else None
    if high_water_mark is not None:
        orders = orders.filter(
            build_incremental_filter("order_date", high_water_mark, lookback_days)
        )
        items = prefilter_for_join(items, "order_item_order_id", orders, "order_id")
        validity_filter = f"valid_to IS NULL OR {build_incremental_filter('valid_to', high_water_mark, lookback_days)}"
        dimensions = {
            entity: versions.filter(validity_filter)
            for entity, versions in dimensions.items()
        }
    with popular_products(items, dimensions[PRODUCTS]) as hot_products:
        merge_result = upsert(
            fact,
            fact_rows(items, orders, dimensions, run_time, hot_products),
            FACT_KEY,
            last_run=run_id,
        )
    return FactLoad(run_time, high_water_mark, merge_result)


def replay_fact_loads(
    raw: Deliveries,
    warehouse: Warehouse,
    lookback_days: int | None = None,
    after_each: Callable[[FactLoad], object] = lambda load: None,
) -> None:
    """Replay one incremental load per delivery, using only the data available at that run time.

    Later extracts never change a version's key or attributes, so the dimensions are built once and read
    as of each run. If there are no deliveries, an empty fact table is created.
    """
    dimensions = backfill_dimensions(raw, warehouse)
    for run_time in raw.run_times():
        raw_as_of_run = raw.until(run_time)
        items = stage_entity(raw_as_of_run, ORDER_ITEMS)
        orders = stage_entity(raw_as_of_run, ORDERS)
        dimensions_as_of_run = {
            entity: get_history_at_run(versions, run_time)
            for entity, versions in dimensions.items()
        }
        if load := load_fact(
            warehouse, items, orders, dimensions_as_of_run, run_time, lookback_days
        ):
            after_each(load)
    if not warehouse.fact.exists():
        rebuild_fact(
            warehouse,
            stage_entity(raw, ORDER_ITEMS),
            stage_entity(raw, ORDERS),
            dimensions,
            utc_now(),
        )


def log_load(warehouse: Warehouse, load: FactLoad, raw: Deliveries) -> None:
    """Write the high-water marks and row counts of the load that just finished to the audit log.

    ``candidate_count`` is cumulative: the previous entry's count plus the line-header pairs completed since then.
    """
    earlier_entries = read_load_log(warehouse).filter(
        f"run_ts < {timestamp(load.run_time)}"
    )
    prev_run_time, prev_candidate_count = earlier_entries.selectExpr(
        "max(run_ts)", "max_by(candidate_count, run_ts)"
    ).first()
    mark_before = (
        timestamp(load.mark_before)
        if load.mark_before
        else "CAST(NULL AS TIMESTAMP_NTZ)"
    )
    entry = _count_completed_pairs(raw.until(load.run_time), prev_run_time).selectExpr(
        f"{timestamp(load.run_time)} AS run_ts",
        f"{mark_before} AS mark_before",
        f"{prev_candidate_count or 0} + coalesce(sum(line_count * header_count), 0) AS candidate_count",
        f"{load.merge.delta.count()}L AS taken_count",
        f"{load.merge.replaced_count}L AS replaced_count",
        f"{warehouse.fact.read().count()}L AS stored_count",
        f"{timestamp(get_high_water_mark(warehouse.fact, 'order_date'))} AS mark_after",
    )
    warehouse.audit(LOAD_LOG_TABLE).put(run_label(load.run_time), entry)


def read_load_log(warehouse: Warehouse) -> DataFrame:
    """Return one row per load recorded by ``log_load``."""
    log_table = warehouse.audit(LOAD_LOG_TABLE)
    return (
        log_table.read()
        if log_table.exists()
        else create_local_df(warehouse.spark, [], LOAD_LOG_SCHEMA)
    )


def merge_corrections(
    warehouse: Warehouse,
    corrections: DataFrame,
    items: DataFrame,
    dimensions: Dimensions,
    run_time: datetime,
) -> MergeResult:
    """Rebuild the lines of corrected orders from their latest headers and upsert them into the fact table.

    A changed date or customer resolves to different dimension versions and may move a row to another month.
    """
    warehouse.quarantine(ORDER_CORRECTIONS.name).put(
        run_label(run_time), corrections.filter("order_id IS NULL")
    )
    headers = get_corrected_headers(corrections)
    items = prefilter_for_join(items, "order_item_order_id", corrections, "order_id")
    items = _quarantine_unkeyed_lines(
        warehouse, items, headers, "corrections", run_label(run_time)
    )
    return upsert(
        warehouse.fact, fact_rows(items, headers, dimensions, run_time), FACT_KEY
    )


def _count_completed_pairs(raw: Deliveries, after: datetime | None) -> DataFrame:
    """Return per-order line and header counts that multiply to the number of pairs completed since ``after``."""

    def count_per_order(items: DataFrame, orders: DataFrame) -> DataFrame:
        line_counts = count_keys_by_block(items, "order_item_order_id", "line_count")
        header_counts = count_keys_by_block(orders, "order_id", "header_count")
        return line_counts.join(header_counts, "block_no").selectExpr(
            "inline(arrays_zip(line_count, header_count))"
        )

    if after is None:
        return count_per_order(raw[ORDER_ITEMS], raw[ORDERS])
    new_items = raw.after(after)[ORDER_ITEMS]
    new_orders = raw.after(after)[ORDERS]
    orders_for_new_items = prefilter_for_join(
        raw[ORDERS], "order_id", new_items, "order_item_order_id"
    )
    earlier_items = prefilter_for_join(
        raw.until(after)[ORDER_ITEMS], "order_item_order_id", new_orders, "order_id"
    )
    return union_all(
        [
            count_per_order(new_items, orders_for_new_items),
            count_per_order(earlier_items, new_orders),
        ]
    )


def _quarantine_unkeyed_lines(
    warehouse: Warehouse,
    items: DataFrame,
    orders: DataFrame,
    job_name: str,
    run_id: str,
) -> DataFrame:
    """Quarantine order lines with a null merge key and return the remaining items.

    Lines already quarantined by another run of the same job are not written again.
    """
    quarantine = warehouse.quarantine(FACT_NAME)
    partition_name = f"{job_name}-{run_id}"
    null_key_items = items.filter(f"{FACT_KEY} IS NULL")
    lines = order_lines(
        null_key_items,
        prefilter_for_join(orders, "order_id", null_key_items, "order_item_order_id"),
        {},
    )
    other_partitions = quarantine.contents().without([partition_name])
    already_quarantined = other_partitions.only(
        partition
        for partition in other_partitions.partitions
        if partition.startswith(job_name)
    )
    quarantine.put(
        partition_name,
        (
            lines.exceptAll(already_quarantined.read())
            if already_quarantined.folders
            else lines
        ),
    )
    return items.filter(f"{FACT_KEY} IS NOT NULL")
