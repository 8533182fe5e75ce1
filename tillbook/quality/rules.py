"""Data quality rules that run after every refresh. Add new rules to the relevant table's entry below."""

from __future__ import annotations

from collections.abc import Iterable

from tillbook.model import MASTERS, ORDER_STATUSES
from tillbook.operators.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    Rule,
    Unique,
)
from tillbook.plans.fact import FACT_KEY, FACT_NAME, SURROGATE_KEYS


def _build_table_rules(
    table_name: str, keys: Iterable[str], required: Iterable[str] = ()
) -> list[Rule]:
    """Build unique and not-null rules for each of ``keys``, and a not-null rule for each ``required`` column."""
    return [
        *(Unique(table_name, key) for key in keys),
        *(NotNull(table_name, column) for column in (*keys, *required)),
    ]


STAGING_RULES = (
    *_build_table_rules(
        "stg_orders",
        keys=["order_id"],
        required=["order_date", "order_customer_id", "order_status"],
    ),
    AcceptedValues("stg_orders", "order_status", ORDER_STATUSES),
    *_build_table_rules(
        "stg_order_items",
        keys=["order_item_id"],
        required=[
            "order_item_order_id",
            "order_item_product_id",
            "order_item_quantity",
            "order_item_subtotal",
            "order_item_product_price",
        ],
    ),
    *_build_table_rules("stg_customers", keys=["customer_id"]),
    *_build_table_rules(
        "stg_products",
        keys=["product_id"],
        required=["product_category_id", "product_name", "product_price"],
    ),
    *_build_table_rules(
        "stg_categories",
        keys=["category_id"],
        required=["category_department_id", "category_name"],
    ),
    *_build_table_rules(
        "stg_departments", keys=["department_id"], required=["department_name"]
    ),
)

SNAPSHOT_RULES = tuple(
    rule
    for master in MASTERS
    for rule in _build_table_rules(
        master.snapshot_name, keys=["scd_id"], required=[master.key, "valid_from"]
    )
)

DIMENSION_RULES = (
    *_build_table_rules(
        "dim_customers",
        keys=["customer_key", "scd_id"],
        required=["customer_id", "valid_from"],
    ),
    *_build_table_rules(
        "dim_products",
        keys=["product_key", "scd_id"],
        required=[
            "product_id",
            "category_id",
            "product_name",
            "product_price",
            "valid_from",
        ],
    ),
    *_build_table_rules(
        "dim_categories",
        keys=["category_key", "scd_id"],
        required=["category_id", "department_id", "category_name", "valid_from"],
    ),
    *_build_table_rules(
        "dim_departments",
        keys=["department_key", "scd_id"],
        required=["department_id", "department_name", "valid_from"],
    ),
)

FACT_RULES = (
    *_build_table_rules(
        FACT_NAME,
        keys=[FACT_KEY],
        required=[
            "order_id",
            "order_date",
            "order_date_key",
            "order_status",
            *SURROGATE_KEYS,
            "quantity",
            "unit_price",
            "gross_sales_amount",
            "net_sales_amount",
        ],
    ),
    *(
        Relationship(
            FACT_NAME, master.surrogate_key, master.dimension_name, master.surrogate_key
        )
        for master in MASTERS
    ),
)

RULES = (*STAGING_RULES, *SNAPSHOT_RULES, *DIMENSION_RULES, *FACT_RULES)
