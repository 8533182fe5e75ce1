"""Compute the standard reports using only a persisted warehouse and write them as tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.measures import TOTAL_AMOUNT_TYPE, total
from tillbook.history.changes import find_address_changes, find_category_changes
from tillbook.model import CUSTOMERS, PRODUCTS
from tillbook.operators.relational import union_all
from tillbook.reports.customers import build_segment_history
from tillbook.reports.sales import sales_by, compute_sales_trend
from tillbook.session import map_in_parallel
from tillbook.sources.folder import Folder
from tillbook.sources.table import Table
from tillbook.warehouse import Warehouse

Report = Callable[[Warehouse], DataFrame]


def _make_sales_report(*group_by: str, rescan: bool = False) -> Report:
    return lambda warehouse: sales_by(warehouse.fact.read(), *group_by, rescan=rescan)


def _build_segment_report(warehouse: Warehouse) -> DataFrame:
    return build_segment_history(warehouse.fact.read(), "customer_state", rescan=True)


def _build_category_moves_report(warehouse: Warehouse) -> DataFrame:
    source_names = {
        dimension_name: source_name
        for source_name, dimension_name in PRODUCTS.dimension_renames.items()
    }
    return find_category_changes(
        warehouse.dimension(PRODUCTS).read().withColumnsRenamed(source_names)
    )


REPORTS: Mapping[str, Report] = {
    "sales_by_customer": _make_sales_report(
        "customer_id", "customer_fname", "customer_lname"
    ),
    "sales_by_city": _make_sales_report("customer_state", "customer_city", rescan=True),
    "sales_by_state": _make_sales_report("customer_state", rescan=True),
    "sales_by_product": _make_sales_report("product_id", "product_name"),
    "sales_by_category": _make_sales_report(
        "category_id", "category_name", rescan=True
    ),
    "sales_by_department": _make_sales_report(
        "department_id", "department_name", rescan=True
    ),
    "customer_segments_history": _build_segment_report,
    "revenue_trend": lambda warehouse: compute_sales_trend(
        warehouse.fact.read(), rescan=True
    ),
    "product_category_movement": _build_category_moves_report,
    "customer_address_changes": lambda warehouse: find_address_changes(
        warehouse.dimension(CUSTOMERS).read()
    ),
}

# Each entry is (alias, source column, aggregate expression, data type).
CONTROL_TOTALS = (
    ("line_total", "line_count", "sum(line_count)", "BIGINT"),
    ("order_total", "order_count", "sum(order_count)", "BIGINT"),
    ("net_total", "net", total("net"), TOTAL_AMOUNT_TYPE),
    ("greatest_net", "net", "max(net)", TOTAL_AMOUNT_TYPE),
)


def publish_reports(
    spark: SparkSession,
    warehouse_path: str,
    output_path: str,
    names: Collection[str] = tuple(REPORTS),
) -> DataFrame:
    """Overwrite each named report as a ``Table`` under ``output_path`` and return control totals for the written data.

    Reads only the persisted fact and dimension tables and does not modify the warehouse.
    """
    if not names or not set(names) <= set(REPORTS):
        raise ValueError(
            f"Cannot publish {sorted(names)}; choose from {list(REPORTS)}."
        )
    warehouse = Warehouse.at(spark, warehouse_path)

    def publish_report(name: str) -> DataFrame:
        report_table = Table(Folder(spark, output_path) / name).overwrite(
            REPORTS[name](warehouse)
        )
        return compute_control_totals(name, report_table.read())

    return union_all(map_in_parallel(spark, publish_report, dict.fromkeys(names)))


def compute_control_totals(name: str, report: DataFrame) -> DataFrame:
    """Return one row with a report's row count, the distinct count of its first column and any applicable totals."""
    total_exprs = (
        f"CAST({agg_expr if column in report.columns else 'NULL'} AS {data_type}) AS {alias}"
        for alias, column, agg_expr, data_type in CONTROL_TOTALS
    )
    distinct_count_expr = f"count(DISTINCT {report.columns[0]}) AS subject_count"
    return report.selectExpr(
        f"'{name}' AS report_name",
        "count(*) AS row_count",
        distinct_count_expr,
        *total_exprs,
    )
