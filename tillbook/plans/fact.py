"""The sales fact table: order lines joined to the dimension versions valid at order time."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr

from tillbook.functions.measures import discount_amount, gross_amount
from tillbook.functions.times import timestamp
from tillbook.model import (
    CATALOGUE,
    CATEGORIES,
    CUSTOMERS,
    DEPARTMENTS,
    MASTERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Master,
)
from tillbook.operators.relational import get_max_row_per_key, union_all
from tillbook.operators.temporal import point_in_time_join
from tillbook.plans.dimensions import Dimensions, build_full_dimensions
from tillbook.plans.staging import stage_entity
from tillbook.sources.deliveries import Deliveries

FACT_NAME = "fact_sales"
FACT_KEY = "order_item_id"

# The columns of the fact table, in order.
FACT_COLUMNS = (
    "order_item_id",
    "order_id",
    "order_date",
    "order_date_key",
    "order_status",
    "customer_key",
    "product_key",
    "category_key",
    "department_key",
    "customer_id",
    "product_id",
    "category_id",
    "department_id",
    "customer_fname",
    "customer_lname",
    "customer_city",
    "customer_state",
    "customer_zipcode",
    "product_name",
    "current_product_price",
    "category_name",
    "department_name",
    "quantity",
    "unit_price",
    "gross_sales_amount",
    "net_sales_amount",
    "discount_amount",
    "loaded_at",
)

# Fact columns supplied by each dimension. Each catalogue level provides the join key for the next.
COLUMNS_BY_DIMENSION = {
    CUSTOMERS: (
        "customer_key",
        "customer_fname",
        "customer_lname",
        "customer_city",
        "customer_state",
        "customer_zipcode",
    ),
    PRODUCTS: ("product_key", "product_name", "current_product_price", "category_id"),
    CATEGORIES: ("category_key", "category_name", "department_id"),
    DEPARTMENTS: ("department_key", "department_name"),
}
VERSION_COLUMNS = tuple(
    column for columns in COLUMNS_BY_DIMENSION.values() for column in columns
)
SURROGATE_KEYS = tuple(master.surrogate_key for master in MASTERS)

# Join customers after products: few lines share a customer, so customer strings are the costliest to shuffle.
LARGE_MASTERS = (PRODUCTS, CUSTOMERS)
JOIN_ORDER = (*LARGE_MASTERS, CATEGORIES, DEPARTMENTS)


def with_sort_merge_hints(dimensions: Dimensions) -> Dimensions:
    """Hint a sort-merge join for the dimensions that grow with the business, regardless of their current size.

    Rows of the same version are then adjacent in the join output, so their key and string columns compress well in
    the next shuffle or file. The join's shuffle also produces well-sized partitions for writing.
    """
    return {
        master: df.hint("merge") if master in LARGE_MASTERS else df
        for master, df in dimensions.items()
    }


def attach_versions(
    df: DataFrame, dimensions: Dimensions, masters: Collection[Master] = MASTERS
) -> DataFrame:
    """Join each of the given dimensions as of ``order_date``. Unmatched rows are kept, with nulls."""
    selected_masters = [
        master for master in MASTERS if master in masters and master in dimensions
    ]
    columns = [
        *df.columns,
        *(name for master in selected_masters for name in COLUMNS_BY_DIMENSION[master]),
    ]
    if set(LARGE_MASTERS) <= set(selected_masters):
        dimensions = with_sort_merge_hints(dimensions)
    for master in sorted(selected_masters, key=JOIN_ORDER.index):
        versions = dimensions[master].withColumnRenamed(
            "product_price", "current_product_price"
        )
        df = point_in_time_join(
            df, versions, master.key, "order_date", COLUMNS_BY_DIMENSION[master]
        )
    return df.select(*columns)


def select_order_headers(orders: DataFrame) -> DataFrame:
    """Select the header columns of staged orders, using the fact table's column names."""
    return orders.selectExpr(
        "order_id", "order_date", "order_status", "order_customer_id AS customer_id"
    )


def order_lines(
    items: DataFrame,
    orders: DataFrame,
    dimensions: Dimensions,
    popular_ids: DataFrame | None = None,
) -> DataFrame:
    """Join order lines to their headers, and add the measures and the dimension versions valid at order time.

    Duplicates on either side fan out. Only the given dimensions are joined, so reports avoid unnecessary
    joins. Customers are joined to the headers, which are far fewer than the lines, unless that would carry
    customer strings through the product join. Derived columns are computed after the last shuffle.
    Columns of ``items`` outside the staging schema are passed through.

    With all four dimensions, pass the ``popular_products`` result as ``popular_ids`` to skip a shuffle for their lines.
    """
    passthrough_columns = [
        name for name in items.columns if name not in ORDER_ITEMS.columns
    ]
    lines = items.selectExpr(
        "order_item_id",
        "order_item_order_id AS order_id",
        "order_item_product_id AS product_id",
        "order_item_quantity AS quantity",
        "order_item_product_price AS unit_price",
        "order_item_subtotal AS net_sales_amount",
        *passthrough_columns,
    )
    header_masters, line_masters = (
        ((), MASTERS) if PRODUCTS in dimensions else ([CUSTOMERS], CATALOGUE)
    )
    headers = attach_versions(select_order_headers(orders), dimensions, header_masters)
    if popular_ids is None:
        joined = attach_versions(
            lines.join(headers, "order_id"), dimensions, line_masters
        )
    else:
        joined = _join_by_popularity(lines, headers, dimensions, popular_ids)
    gross_expr = gross_amount("quantity", "unit_price")
    return joined.selectExpr(
        "order_id",
        "order_item_id",
        "product_id",
        "quantity",
        "unit_price",
        f"{gross_expr} AS gross_sales_amount",
        "net_sales_amount",
        f"{discount_amount(gross_expr, 'net_sales_amount')} AS discount_amount",
        *passthrough_columns,
        "order_date",
        "CAST(order_date AS DATE) AS order_date_key",
        "order_status",
        "customer_id",
        *(
            name
            for master in MASTERS
            if master in dimensions
            for name in COLUMNS_BY_DIMENSION[master]
        ),
    )


def _join_by_popularity(
    lines: DataFrame, headers: DataFrame, dimensions: Dimensions, popular_ids: DataFrame
) -> DataFrame:
    """Join lines to headers and dimensions, broadcast-joining popular products after the last shuffle.

    Only the lines of rare products are shuffled by product and carry product strings through later shuffles.
    """

    def split_by_popularity(df: DataFrame) -> list[DataFrame]:
        return [
            df.join(broadcast(popular_ids), PRODUCTS.key, how)
            for how in ("left_semi", "left_anti")
        ]

    popular_lines, rare_lines = (
        subset.join(headers, "order_id") for subset in split_by_popularity(lines)
    )
    popular_versions, rare_versions = split_by_popularity(dimensions[PRODUCTS])
    hinted_dimensions = with_sort_merge_hints({**dimensions, PRODUCTS: rare_versions})
    rare_aliases = {name: f"rare_{name}" for name in COLUMNS_BY_DIMENSION[PRODUCTS]}
    rare_lines = attach_versions(
        rare_lines, hinted_dimensions, [PRODUCTS]
    ).withColumnsRenamed(rare_aliases)
    joined = attach_versions(
        union_all([popular_lines, rare_lines]), hinted_dimensions, [CUSTOMERS]
    )
    joined = attach_versions(joined, {PRODUCTS: broadcast(popular_versions)})
    joined = joined.withColumns(
        {name: coalesce(name, alias) for name, alias in rare_aliases.items()}
    )
    return attach_versions(
        joined.drop(*rare_aliases.values()), dimensions, [CATEGORIES, DEPARTMENTS]
    )


def to_fact_rows(lines: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add ``loaded_at`` and select the fact columns from order lines already joined to all four dimensions."""
    return lines.withColumn("loaded_at", expr(timestamp(loaded_at))).selectExpr(
        *FACT_COLUMNS
    )


def fact_rows(
    items: DataFrame,
    orders: DataFrame,
    dimensions: Dimensions,
    loaded_at: datetime,
    popular_ids: DataFrame | None = None,
) -> DataFrame:
    """Build the fact table rows for the given order items and orders."""
    return to_fact_rows(order_lines(items, orders, dimensions, popular_ids), loaded_at)


def build_sales_lines(raw: Deliveries, *masters: Master) -> DataFrame:
    """Build sales lines from all delivered data, joining only the given dimensions."""
    return order_lines(
        stage_entity(raw, ORDER_ITEMS),
        stage_entity(raw, ORDERS),
        build_full_dimensions(raw, masters),
    )


def get_latest_headers(orders: DataFrame) -> DataFrame:
    """Return the latest delivered header per order ID, breaking ties by the greatest date, customer and status."""
    order_by = ["run_ts", "order_date", "order_customer_id", "order_status"]
    return get_max_row_per_key(
        orders.filter("order_id IS NOT NULL"), "order_id", order_by
    ).drop("run_ts")


def get_corrected_headers(corrections: DataFrame) -> DataFrame:
    """Return the header from each corrected order's latest correction, with the order's correction count."""
    headers = get_max_row_per_key(
        corrections.filter("order_id IS NOT NULL"),
        "order_id",
        ["correction_id", "order_date", "order_customer_id", "order_status"],
        correction_count="count(DISTINCT correction_id)",
    )
    return headers.select(*ORDERS.columns, "correction_id", "correction_count")
