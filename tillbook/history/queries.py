"""History and dimension jobs over a data folder. Jobs that write tables use a temporary warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.history import changes
from tillbook.history.snapshot import Snapshot, rebuild_dimension
from tillbook.model import (
    CATALOGUE,
    CATEGORIES,
    CUSTOMERS,
    DEPARTMENTS,
    MASTERS,
    ORDERS,
    PRODUCTS,
    Master,
)
from tillbook.operators.relational import union_all
from tillbook.operators.scd2 import Scd2Config, changed_attributes_expr
from tillbook.plans.dimensions import (
    calendar,
    build_full_dimensions,
    build_full_history,
    build_hierarchy_timeline,
)
from tillbook.sources.deliveries import filter_by_delivery, read_deliveries
from tillbook.warehouse import Warehouse

CUSTOMERS_BY_EDIT_TIME = Scd2Config(
    key="customer_id",
    attributes=(
        "customer_fname",
        "customer_lname",
        "customer_email",
        "customer_city",
        "customer_state",
    ),
    updated_at="updated_at",
)


def snap_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD2 history of customer names, emails and addresses, one extract at a time."""
    return _replay_extracts(spark, data_dir, CUSTOMERS)


def snap_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD2 history of each product's category, name, description, price and image."""
    return _replay_extracts(spark, data_dir, PRODUCTS)


def snap_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD2 history of each category's department and name."""
    return _replay_extracts(spark, data_dir, CATEGORIES)


def snap_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD2 history of department names."""
    return _replay_extracts(spark, data_dir, DEPARTMENTS)


def scd2_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD2 customer history using the source's update timestamp instead of comparing values."""
    history_df = _replay_extracts(spark, data_dir, CUSTOMERS, CUSTOMERS_BY_EDIT_TIME)
    return history_df.selectExpr(
        "customer_id",
        *CUSTOMERS_BY_EDIT_TIME.attributes,
        "valid_from",
        "valid_to",
        "scd_updated_at AS run_ts",
    )


def scd2_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest customer extract into the prior history and return the merge action for each key."""
    raw = read_deliveries(spark, data_dir)
    last_run_time = raw.last_run([CUSTOMERS])
    snapshot = Snapshot.of(Warehouse.temporary(spark), CUSTOMERS)
    snapshot.backfill(raw.before(last_run_time)[CUSTOMERS])
    actions_df = snapshot.apply(
        filter_by_delivery(raw[CUSTOMERS], last_run_time), last_run_time
    ).selectExpr(
        "customer_id",
        "merge_action",
        f"{changed_attributes_expr(snapshot.tracking)} AS changed_columns",
    )
    current_df = changes.get_current_with_version_count(
        snapshot.table.read(), "customer_id"
    )
    return actions_df.join(current_df, "customer_id", "left").selectExpr(
        *actions_df.columns, "coalesce(version_count, 0) AS version_count", "valid_from"
    )


def scd2_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every customer's current version, flagging customers missing from the latest extract."""
    raw = read_deliveries(spark, data_dir)
    return changes.get_current_customers(
        build_full_history(raw, CUSTOMERS), raw[CUSTOMERS]
    )


def scd2_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2023, 9, 1)
) -> DataFrame:
    """Return a point-in-time view of the catalogue, with categories and departments."""
    raw = read_deliveries(spark, data_dir)
    product_history_df, category_history_df, department_history_df = (
        build_full_history(raw, master) for master in CATALOGUE
    )
    return changes.get_catalogue_as_of(
        product_history_df, category_history_df, department_history_df, as_of
    )


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with surrogate keys, backdating first versions to cover older orders."""
    return _build_dimension(spark, data_dir, CUSTOMERS)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with surrogate keys, backdating first versions to cover older orders."""
    return _build_dimension(spark, data_dir, PRODUCTS)


def dim_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension with surrogate keys, backdating first versions to cover older orders."""
    return _build_dimension(spark, data_dir, CATEGORIES)


def dim_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the department dimension with surrogate keys, backdating first versions to cover older orders."""
    return _build_dimension(spark, data_dir, DEPARTMENTS)


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension referenced by the fact table's ``order_date_key``."""
    dates_df = calendar(read_deliveries(spark, data_dir)[ORDERS])
    return Warehouse.temporary(spark).calendar.overwrite(dates_df).read()


def product_hierarchy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten product, category and department history into one timeline per product."""
    return build_hierarchy_timeline(
        build_full_dimensions(read_deliveries(spark, data_dir), CATALOGUE)
    )


def product_category_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every product category change."""
    return changes.find_category_changes(
        build_full_history(read_deliveries(spark, data_dir), PRODUCTS)
    )


def customer_address_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every customer address change, with old and new values."""
    return changes.find_address_changes(
        build_full_history(read_deliveries(spark, data_dir), CUSTOMERS)
    )


def customer_state_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer moves between states per year."""
    return changes.count_state_migrations(
        build_full_history(read_deliveries(spark, data_dir), CUSTOMERS)
    )


def history_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and changed keys per snapshot and run, to detect extracts with abnormally high churn."""
    raw = read_deliveries(spark, data_dir)
    return union_all(
        changes.compute_change_rates(
            build_full_history(raw, master), master.key
        ).selectExpr(f"'{master.snapshot_name}' AS table_name", "*")
        for master in MASTERS
    )


def _replay_extracts(
    spark: SparkSession, data_dir: str, master: Master, config: Scd2Config | None = None
) -> DataFrame:
    snapshot = Snapshot.of(Warehouse.temporary(spark), master, config)
    snapshot.apply_all(read_deliveries(spark, data_dir)[master])
    return snapshot.table.read()


def _build_dimension(spark: SparkSession, data_dir: str, master: Master) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    Snapshot.of(warehouse, master).backfill(read_deliveries(spark, data_dir)[master])
    rebuild_dimension(warehouse, master)
    return warehouse.dimension(master).read()
