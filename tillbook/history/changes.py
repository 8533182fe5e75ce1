"""Analyses of customer and catalogue changes based on the SCD2 history tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.functions.measures import safe_divide
from tillbook.model import CUSTOMERS
from tillbook.operators.relational import aggregate, join_summary
from tillbook.operators.temporal import (
    get_versions_as_of,
    get_changed_versions,
    get_current_versions,
)

ADDRESS_PARTS = ("street", "city", "state", "zipcode")


def find_category_changes(product_history_df: DataFrame) -> DataFrame:
    """Return every product category change, ignoring first versions and changes to other attributes."""
    return get_changed_versions(
        product_history_df, "product_id", ["product_category_id"]
    ).selectExpr(
        "product_id",
        "valid_from AS moved_at",
        "product_name",
        "previous.product_category_id AS old_category_id",
        "product_category_id AS new_category_id",
    )


def find_address_changes(customer_history_df: DataFrame) -> DataFrame:
    """Return every change to a customer's address fields, with the full old and new addresses."""
    changes_df = get_changed_versions(
        customer_history_df,
        "customer_id",
        [f"customer_{part}" for part in ADDRESS_PARTS],
    )
    return changes_df.selectExpr(
        "customer_id",
        "valid_from AS changed_at",
        *(f"previous.customer_{part} AS old_{part}" for part in ADDRESS_PARTS),
        *(f"customer_{part} AS new_{part}" for part in ADDRESS_PARTS),
    )


def count_state_migrations(customer_history_df: DataFrame) -> DataFrame:
    """Count customer moves by old state, new state and the year the change was detected."""
    moves_df = get_changed_versions(
        customer_history_df, "customer_id", ["customer_state"]
    ).selectExpr(
        "customer_id",
        "year(CAST(valid_from AS DATE)) AS move_year",
        "previous.customer_state AS old_state",
        "customer_state AS new_state",
    )
    return aggregate(
        moves_df,
        ["move_year", "old_state", "new_state"],
        move_count="count(*)",
        customer_count="count(DISTINCT customer_id)",
    )


def get_current_with_version_count(history_df: DataFrame, key: str) -> DataFrame:
    """Return each key's current version with its total ``version_count``."""
    return get_current_versions(
        history_df.selectExpr(
            "*", f"count(*) OVER (PARTITION BY {key}) AS version_count"
        )
    )


def get_current_customers(
    customer_history_df: DataFrame, extracts_df: DataFrame
) -> DataFrame:
    """Return each customer's current version, flagging whether the customer is in the latest extract."""
    last_seen_df = aggregate(extracts_df, ["customer_id"], last_seen_at="max(run_ts)")
    return (
        get_current_with_version_count(customer_history_df, "customer_id")
        .join(last_seen_df, "customer_id")
        .select(
            "customer_id",
            *CUSTOMERS.tracked,
            "valid_from",
            "version_count",
            "last_seen_at",
        )
        .withColumn(
            "in_last_extract",
            col("last_seen_at") == extracts_df.selectExpr("max(run_ts)").scalar(),
        )
    )


def get_catalogue_as_of(
    product_history_df: DataFrame,
    category_history_df: DataFrame,
    department_history_df: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Join each product to its category and department, using the versions valid at ``as_of``."""
    catalogue_df = get_versions_as_of(product_history_df, as_of).withColumnRenamed(
        "product_category_id", "category_id"
    )
    categories_df = get_versions_as_of(category_history_df, as_of).selectExpr(
        "category_id", "category_name", "category_department_id AS department_id"
    )
    departments_df = get_versions_as_of(department_history_df, as_of).select(
        "department_id", "department_name"
    )
    catalogue_df = join_summary(catalogue_df, categories_df, ["category_id"], "left")
    return join_summary(catalogue_df, departments_df, ["department_id"], "left").select(
        "product_id",
        "product_name",
        "product_price",
        "category_id",
        "category_name",
        "department_id",
        "department_name",
        "valid_from",
        "valid_to",
    )


def diff_history(
    old_df: DataFrame, new_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return versions that were added or removed, or whose ``valid_to`` changed, with the given ``attributes``."""
    version_struct = f"struct(valid_to, {', '.join(attributes)})"
    before_df = old_df.selectExpr(key, "valid_from", f"{version_struct} AS before")
    after_df = new_df.selectExpr(key, "valid_from", f"{version_struct} AS after")
    change_kind = """
        CASE WHEN before IS NULL THEN 'added'
             WHEN after IS NULL THEN 'removed'
             WHEN NOT before.valid_to <=> after.valid_to THEN 'end_moved' END"""
    diff_df = before_df.join(after_df, [key, "valid_from"], "full").selectExpr(
        key,
        "valid_from",
        f"{change_kind} AS change_kind",
        "before.valid_to AS old_valid_to",
        "after.valid_to AS new_valid_to",
        *(f"coalesce(after, before).{name} AS {name}" for name in attributes),
    )
    return diff_df.filter("change_kind IS NOT NULL")


def compute_change_rates(history_df: DataFrame, key: str) -> DataFrame:
    """Count new and changed keys per run, and compute the fraction of existing keys that changed.

    A rate near 1 usually indicates a source formatting change rather than a real data change.
    """
    is_first = f"valid_from = min(valid_from) OVER (PARTITION BY {key})"
    versions_df = history_df.selectExpr(
        "scd_updated_at AS run_ts", f"{is_first} AS is_first"
    )
    run_counts_df = aggregate(
        versions_df,
        ["run_ts"],
        new_ids="count_if(is_first)",
        changed_ids="count_if(NOT is_first)",
    )
    # The unpartitioned window is safe because there is only one row per run.
    cumulative_df = run_counts_df.selectExpr(
        "*", "sum(new_ids) OVER (ORDER BY run_ts) AS known_ids"
    )
    return cumulative_df.selectExpr(
        "*", f"{safe_divide('changed_ids', 'known_ids - new_ids')} AS changed_share"
    )
