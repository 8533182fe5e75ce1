"""Streaming jobs on order headers: incremental data quality checks and upserts from a corrections feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillbook.functions.text import not_in
from tillbook.model import ORDER_CORRECTIONS, ORDER_STATUSES, ORDERS
from tillbook.operators.key_filter import filter_by_keys
from tillbook.operators.merge import accumulate_totals, upsert
from tillbook.operators.relational import aggregate
from tillbook.plans.fact import get_corrected_headers, get_latest_headers
from tillbook.sources.table import Table
from tillbook.streaming.inbox import (
    get_batch_partition_name,
    claim_table_ownership,
    rows_of,
)
from tillbook.warehouse import Warehouse


@dataclass(frozen=True)
class OrderChecks:
    """Counts order data quality failures per delivery. Deliveries must arrive in chronological order."""

    warehouse: Warehouse

    @property
    def table(self) -> Table:
        return self.warehouse.audit("order_checks")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        claim_table_ownership(self.table)
        orders = rows_of(batch, ORDERS)
        counts = aggregate(
            orders,
            ["run_ts"],
            row_count="count(*)",
            null_ids="count_if(order_id IS NULL)",
            null_dates="count_if(order_date IS NULL)",
            null_customers="count_if(order_customer_id IS NULL)",
            null_statuses="count_if(order_status IS NULL)",
            bad_statuses=f"count_if({not_in('order_status', ORDER_STATUSES)})",
        )
        new_id_counts = aggregate(
            self._remember_new_ids(orders, batch_id), ["run_ts"], new_ids="count(*)"
        )
        results = counts.join(new_id_counts, "run_ts", "left").selectExpr(
            *counts.columns,
            "row_count - null_ids - coalesce(new_ids, 0) AS repeated_ids",
        )
        accumulate_totals(self.table, results, ["run_ts"], batch_id)

    def _remember_new_ids(self, orders: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the order ids not seen in previous batches, each with its earliest ``run_ts``."""
        seen_ids_table = self.warehouse.audit("seen_order_ids")
        ids = aggregate(
            orders.filter("order_id IS NOT NULL"), ["order_id"], run_ts="min(run_ts)"
        )
        previous_batches = seen_ids_table.contents().without(
            [get_batch_partition_name(batch_id)]
        )
        if previous_batches.folders:
            ids = ids.join(
                filter_by_keys(previous_batches.read(), orders, "order_id"),
                "order_id",
                "left_anti",
            )
        return seen_ids_table.put(get_batch_partition_name(batch_id), ids).read()


@dataclass(frozen=True)
class CurrentOrders:
    """Maintains one current header per order from corrections that may be duplicated or arrive out of order."""

    warehouse: Warehouse

    @property
    def table(self) -> Table:
        return self.warehouse.by_order_month("current_orders")

    def start_from(self, orders: DataFrame) -> None:
        """Initialize the table with the latest delivered header for each order."""
        headers = get_latest_headers(orders)
        self.table.overwrite(
            headers.selectExpr(
                "*", "CAST(NULL AS BIGINT) AS correction_id", "0L AS correction_count"
            )
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Append the batch to the correction log, then recompute affected headers from all their corrections."""
        partition_name = get_batch_partition_name(batch_id)
        correction_log = self.warehouse.raw(ORDER_CORRECTIONS)
        claim_table_ownership(self.table, correction_log)
        incoming = correction_log.put(
            partition_name, rows_of(batch, ORDER_CORRECTIONS)
        ).read()
        self.warehouse.quarantine(ORDER_CORRECTIONS.name).put(
            partition_name, incoming.filter("order_id IS NULL")
        )
        upsert(
            self.table,
            get_corrected_headers(
                filter_by_keys(correction_log.read(), incoming, "order_id")
            ),
            "order_id",
        )
