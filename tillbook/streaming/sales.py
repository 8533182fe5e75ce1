"""Streaming jobs on order lines: header joins, daily totals, and fact table upserts by order item."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillbook.functions.measures import SALES_TOTALS
from tillbook.model import ORDER_ITEMS, ORDERS, PRODUCTS, TRANSACTIONS, Entity
from tillbook.operators.key_counts import find_duplicate_keys
from tillbook.operators.key_filter import key_marker, prefilter_for_join, filter_by_keys
from tillbook.operators.merge import accumulate_totals, upsert
from tillbook.operators.relational import aggregate, get_max_row_per_key, union_all
from tillbook.plans.dimensions import Dimensions
from tillbook.plans.fact import FACT_COLUMNS, FACT_KEY, FACT_NAME, order_lines
from tillbook.plans.popularity import popular_products
from tillbook.session import map_in_parallel, materialized
from tillbook.sources.table import Table
from tillbook.streaming.inbox import (
    get_batch_partition_name,
    claim_table_ownership,
    rows_of,
)
from tillbook.warehouse import Warehouse


def receive_pairs(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> DataFrame:
    """Append a batch's orders and lines to the raw tables, and return the newly joined order lines.

    The result is the union of new lines joined to all headers so far and previous lines joined to new headers.
    """
    partition_name = get_batch_partition_name(batch_id)

    def write_raw(entity: Entity) -> DataFrame:
        return warehouse.raw(entity).put(partition_name, rows_of(batch, entity)).read()

    new_orders, new_items = map_in_parallel(warehouse.spark, write_raw, TRANSACTIONS)
    all_orders = warehouse.raw(ORDERS).read()
    previous_items = (
        warehouse.raw(ORDER_ITEMS).contents().without([partition_name]).read()
    )
    joined_dfs = [
        order_lines(
            new_items,
            prefilter_for_join(
                all_orders, "order_id", new_items, "order_item_order_id"
            ),
            {},
        ),
        order_lines(
            prefilter_for_join(
                previous_items, "order_item_order_id", new_orders, "order_id"
            ),
            new_orders,
            {},
        ),
    ]
    return union_all(joined_dfs).drop("run_ts")


@dataclass(frozen=True)
class OrderLineJoiner:
    """Joins order lines to their headers and appends each match once, regardless of which side arrives first."""

    warehouse: Warehouse

    @property
    def table(self) -> Table:
        return self.warehouse.table("marts", "order_lines")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        claim_table_ownership(self.table, *map(self.warehouse.raw, TRANSACTIONS))
        joined = receive_pairs(self.warehouse, batch, batch_id)
        self.table.put(
            get_batch_partition_name(batch_id),
            joined.selectExpr(*sorted(joined.columns, key=FACT_COLUMNS.index)),
        )


@dataclass(frozen=True)
class DailyRevenue:
    """Accumulates sales totals by order date and department, with no cutoff for late-arriving lines."""

    warehouse: Warehouse
    orders: DataFrame
    dimensions: Dimensions

    @property
    def table(self) -> Table:
        return self.warehouse.table("marts", "daily_revenue")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        claim_table_ownership(self.table)
        items = rows_of(batch, ORDER_ITEMS)
        group_keys = ["order_date_key", "department_id"]
        orders = prefilter_for_join(
            self.orders, "order_id", items, "order_item_order_id"
        )
        additive_measures = {
            name: SALES_TOTALS[name]
            for name in ("line_count", "quantity", "gross", "net")
        }
        increments = aggregate(
            order_lines(items, orders, self.dimensions), group_keys, **additive_measures
        )
        accumulate_totals(self.table, increments, group_keys, batch_id)


# Columns that rank duplicate rows of an order item, in priority order, mapped to their fact table columns.
LINE_PRECEDENCE = {
    "run_ts": "loaded_at",
    "order_item_order_id": "order_id",
    "order_item_product_id": "product_id",
    "order_item_quantity": "quantity",
    "order_item_subtotal": "net_sales_amount",
    "order_item_product_price": "unit_price",
}


@dataclass(frozen=True)
class LatestLineFact:
    """Maintains a fact table with the latest delivered line per order item, regardless of arrival order.

    ``headers`` has one row per order. A row's ``loaded_at`` is the ``run_ts`` of its line's delivery.
    Only lines whose id is duplicated in the batch or already in the table are shuffled for deduplication.
    """

    warehouse: Warehouse
    headers: DataFrame
    dimensions: Dimensions

    @property
    def table(self) -> Table:
        return self.warehouse.fact

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        claim_table_ownership(self.table)
        items = rows_of(batch, ORDER_ITEMS)
        headers = prefilter_for_join(
            self.headers, "order_id", items, "order_item_order_id"
        )
        reject_reason = f"CASE WHEN {FACT_KEY} IS NULL THEN 'null_id' WHEN NOT has_header THEN 'unknown_order' END"
        order_ids = headers.selectExpr("order_id AS order_item_order_id")
        with (
            key_marker(
                order_ids, "order_item_order_id", "has_header"
            ) as flag_has_header,
            key_marker(
                self._contested_ids(items), FACT_KEY, "contested"
            ) as flag_conflicts,
            popular_products(items, self.dimensions[PRODUCTS]) as hot_products,
        ):
            checked = flag_has_header(items).selectExpr(
                *items.columns, f"{reject_reason} AS reason"
            )
            self.warehouse.quarantine(FACT_NAME).put(
                get_batch_partition_name(batch_id), checked.filter("reason IS NOT NULL")
            )
            valid = flag_conflicts(checked.filter("reason IS NULL"))
            unique, conflicting = (
                valid.filter(cond).select(*items.columns)
                for cond in ("NOT contested", "contested")
            )
            with materialized(self._beating_stored_rows(conflicting)) as deduplicated:
                lines = union_all([unique, deduplicated]).withColumnRenamed(
                    "run_ts", "loaded_at"
                )
                fact_rows = order_lines(lines, headers, self.dimensions, hot_products)
                upsert(self.table, fact_rows.selectExpr(*FACT_COLUMNS), FACT_KEY)

    def _contested_ids(self, items: DataFrame) -> DataFrame:
        duplicate_ids = find_duplicate_keys(items, FACT_KEY)
        if not self.table.exists():
            return duplicate_ids
        return duplicate_ids.union(
            filter_by_keys(self.table.read().select(FACT_KEY), items, FACT_KEY)
        )

    def _beating_stored_rows(self, items: DataFrame) -> DataFrame:
        latest_items = get_max_row_per_key(items, FACT_KEY, list(LINE_PRECEDENCE))
        if not self.table.exists():
            return latest_items
        existing_rows = filter_by_keys(self.table.read(), items, FACT_KEY)
        precedence_fields = ", ".join(
            f"{fact_col} AS {raw_col}" for raw_col, fact_col in LINE_PRECEDENCE.items()
        )
        existing_precedence = existing_rows.selectExpr(
            FACT_KEY, f"struct({precedence_fields}) AS rival"
        )
        upsert_condition = (
            f"rival IS NULL OR struct({', '.join(LINE_PRECEDENCE)}) > rival"
        )
        return (
            latest_items.join(existing_precedence, FACT_KEY, "left")
            .filter(upsert_condition)
            .drop("rival")
        )
