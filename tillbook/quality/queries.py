"""Data quality checks and audits over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import (
    ENTITIES,
    MASTERS,
    ORDER_ITEMS,
    ORDER_STATUSES,
    ORDERS,
    PRODUCTS,
    Entity,
    Master,
)
from tillbook.operators import checks
from tillbook.operators.relational import union_all
from tillbook.plans.dimensions import build_dimension, build_full_history
from tillbook.plans.fact import FACT_NAME, order_lines, build_sales_lines
from tillbook.plans.staging import stage_entity
from tillbook.quality import audits
from tillbook.quality.rules import FACT_RULES, RULES
from tillbook.session import map_in_parallel, materialize
from tillbook.sources.deliveries import read_deliveries
from tillbook.warehouse import Warehouse


def dq_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all data quality rules against the staging tables, snapshots, dimensions and fully built fact table."""
    raw = read_deliveries(spark, data_dir)
    histories = map_in_parallel(
        spark, lambda master: materialize(build_full_history(raw, master)), MASTERS
    )
    dimensions = {
        master: build_dimension(history, master)
        for master, history in zip(MASTERS, histories)
    }
    tables = {
        **{entity.staging_name: stage_entity(raw, entity) for entity in ENTITIES},
        **{
            master.snapshot_name: history for master, history in zip(MASTERS, histories)
        },
        **{
            master.dimension_name: dimension for master, dimension in dimensions.items()
        },
        FACT_NAME: order_lines(
            stage_entity(raw, ORDER_ITEMS), stage_entity(raw, ORDERS), dimensions
        ),
    }
    return checks.run_rules(tables, RULES).drop("record_count")


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate ids in each staging table, distinguishing exact duplicates from conflicting rows."""
    raw = read_deliveries(spark, data_dir)

    def find_duplicate_ids(entity: Entity) -> DataFrame:
        return checks.find_duplicates(stage_entity(raw, entity), entity.key).selectExpr(
            f"'{entity.staging_name}' AS table_name",
            f"{entity.key} AS id_value",
            "row_count",
            "variant_count",
        )

    return union_all(map_in_parallel(spark, find_duplicate_ids, ENTITIES))


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact rows with a null in a required column, along with the ids needed to trace them."""
    required_columns = [
        rule.column for rule in FACT_RULES if isinstance(rule, checks.NotNull)
    ]
    violations = checks.find_missing_values(
        build_sales_lines(read_deliveries(spark, data_dir), *MASTERS), required_columns
    )
    return violations.select(
        "column_name", "order_item_id", "order_id", *(master.key for master in MASTERS)
    )


def dq_unmatched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales with no matching customer, product, category or department, by root cause."""
    return audits.summarize_unmatched_sales(
        build_sales_lines(read_deliveries(spark, data_dir), *MASTERS)
    )


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order statuses that are not among the accepted values, without normalizing them."""
    orders = stage_entity(read_deliveries(spark, data_dir), ORDERS)
    return checks.find_unaccepted_values(orders, "order_status", ORDER_STATUSES)


def dq_source_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the five natural-key relationships between the staging tables and count the orphans."""
    raw = read_deliveries(spark, data_dir)
    return audits.check_source_integrity(
        {entity: stage_entity(raw, entity) for entity in ENTITIES}
    )


def dq_extract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every master data extract before the SCD2 load, quarantine rejected rows and list their ids."""
    raw = read_deliveries(spark, data_dir)
    warehouse = Warehouse.temporary(spark)

    def validate_extracts(master: Master) -> DataFrame:
        rejected_rows = audits.find_rejected_extract_rows(raw[master], master)
        quarantine_table = warehouse.quarantine(f"{master.name}_extracts").overwrite(
            rejected_rows
        )
        return audits.summarize_extract_rejects(quarantine_table.read(), master)

    return union_all(map_in_parallel(spark, validate_extracts, MASTERS))


def dq_sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts and net sales between the raw order lines and the fact table, per delivery."""
    raw = read_deliveries(spark, data_dir)
    return audits.reconcile_sales(raw[ORDER_ITEMS], raw[ORDERS])


def dq_price_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product versions not sold at the catalogue price, e.g. because a price change was detected late."""
    return audits.find_price_mismatches(
        build_sales_lines(read_deliveries(spark, data_dir), PRODUCTS)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far behind the high-water mark orders arrive, to help size the lookback window."""
    return audits.measure_arrival_lateness(read_deliveries(spark, data_dir)[ORDERS])
