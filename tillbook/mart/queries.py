"""Star schema jobs that run on a data directory. Each job starts from an empty temporary warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.measures import SALES_TOTALS
from tillbook.functions.times import END_OF_TIME, run_label, timestamp, utc_now
from tillbook.history.snapshot import Snapshot, backfill_dimensions, rebuild_dimension
from tillbook.ingest.loader import RawLoader, load_landing, read_loaded_deliveries
from tillbook.mart import fact_loads
from tillbook.mart.refresh import TEST_REPORTS, rebuild_calendar, refresh, stage_sources
from tillbook.mart.repair import detect_drift, repair_keys
from tillbook.mart.summary import update_daily_summary
from tillbook.mart.withdrawal import roll_back_run
from tillbook.model import (
    CATEGORIES,
    CUSTOMERS,
    DEPARTMENTS,
    ENTITIES,
    MASTERS,
    ORDER_CORRECTIONS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Master,
)
from tillbook.operators.checks import profile_columns
from tillbook.operators.relational import aggregate, union_all
from tillbook.plans.dimensions import build_full_dimensions
from tillbook.plans.fact import FACT_KEY, order_lines
from tillbook.plans.popularity import popular_products
from tillbook.plans.staging import stage_entity
from tillbook.reports.sales import ORDER_MONTH, sales_by
from tillbook.session import map_in_parallel, create_local_df, materialize
from tillbook.sources.archive import csv_lines, restore_files
from tillbook.sources.deliveries import read_deliveries
from tillbook.warehouse import Warehouse

REFRESH_SUMMARY_SCHEMA = (
    "run_ts timestamp_ntz, table_name string, record_count bigint, "
    "rule_count bigint, failed_rules bigint, failures bigint"
)

# A typical analytical query over the full star schema. The small dimensions are joined first so that
# their long surrogate keys are not carried through the shuffles for the large dimensions.
QUARTERLY_SALES_SQL = """
    SELECT calendar_year, calendar_quarter, c.customer_state, d.department_id, d.department_name,
        count(*) AS line_count,
        count(DISTINCT f.order_id) AS order_count,
        count(DISTINCT p.product_id) AS product_count,
        count(DISTINCT g.category_id) AS category_count,
        CAST(sum(f.net_sales_amount) AS DECIMAL(38,2)) AS net
    FROM fact_sales f
    LEFT JOIN dim_dates USING (order_date_key)
    LEFT JOIN dim_categories g USING (category_key)
    LEFT JOIN dim_departments d USING (department_key)
    LEFT JOIN dim_customers c USING (customer_key)
    LEFT JOIN dim_products p USING (product_key)
    GROUP BY ALL"""


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every delivered order header, unchanged and without audit columns."""
    return stage_entity(read_deliveries(spark, data_dir), ORDERS)


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every delivered order line, unchanged and without audit columns."""
    return stage_entity(read_deliveries(spark, data_dir), ORDER_ITEMS)


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest customer extract, unchanged and without audit columns."""
    return stage_entity(read_deliveries(spark, data_dir), CUSTOMERS)


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest product extract, unchanged and without audit columns."""
    return stage_entity(read_deliveries(spark, data_dir), PRODUCTS)


def stg_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest category extract, unchanged and without audit columns."""
    return stage_entity(read_deliveries(spark, data_dir), CATEGORIES)


def stg_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest department extract, unchanged and without audit columns."""
    return stage_entity(read_deliveries(spark, data_dir), DEPARTMENTS)


def staging_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the six staging tables and profile every stored column as a completeness check."""
    warehouse = Warehouse.temporary(spark)
    stage_sources(read_deliveries(spark, data_dir), warehouse, END_OF_TIME)
    return union_all(
        profile_columns(warehouse.staging(entity).read()).selectExpr(
            f"'{entity.staging_name}' AS table_name", "*"
        )
        for entity in ENTITIES
    )


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the full sales fact, joining each order line to the dimension versions valid at order time."""
    raw = read_deliveries(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    items = stage_entity(raw, ORDER_ITEMS)
    orders = stage_entity(raw, ORDERS)
    return fact_loads.rebuild_fact(
        warehouse, items, orders, build_full_dimensions(raw), raw.last_run([ORDERS])
    )


def fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table incrementally, merging only lines past its order date high-water mark on each run."""
    warehouse = Warehouse.temporary(spark)
    fact_loads.replay_fact_loads(read_deliveries(spark, data_dir), warehouse)
    return warehouse.fact.read()


def fact_late_lookback(
    spark: SparkSession, data_dir: str, lookback_days: int = 7
) -> DataFrame:
    """Load the fact table incrementally with a lookback window for late-arriving orders and lines."""
    warehouse = Warehouse.temporary(spark)
    fact_loads.replay_fact_loads(
        read_deliveries(spark, data_dir), warehouse, lookback_days
    )
    return warehouse.fact.read()


def fact_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each incremental load's high-water marks and its source, loaded and replaced row counts."""
    raw = read_deliveries(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    fact_loads.replay_fact_loads(
        raw,
        warehouse,
        after_each=lambda load: fact_loads.log_load(warehouse, load, raw),
    )
    return fact_loads.read_load_log(warehouse)


def fact_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order items that differ between the incrementally loaded fact table and a full rebuild."""
    raw = read_deliveries(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    fact_loads.replay_fact_loads(raw, warehouse)
    items = stage_entity(raw, ORDER_ITEMS)
    dimensions = warehouse.read_dimensions()
    with popular_products(items, dimensions[PRODUCTS]) as hot_products:
        rebuilt_df = order_lines(
            items, stage_entity(raw, ORDERS), dimensions, hot_products
        )
        return materialize(detect_drift(warehouse.fact.read(), rebuilt_df))


def fact_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill surrogate keys for late-arriving customer or catalogue records and return the repaired fact rows."""
    warehouse = Warehouse.temporary(spark)
    fact_loads.replay_fact_loads(read_deliveries(spark, data_dir), warehouse)
    return repair_keys(warehouse.fact, warehouse.read_dimensions())


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrected orders into the fact table and label each row as replaced, inserted or kept."""
    raw = read_deliveries(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    items = stage_entity(raw, ORDER_ITEMS)
    dimensions = backfill_dimensions(raw, warehouse)
    fact_loads.rebuild_fact(
        warehouse, items, stage_entity(raw, ORDERS), dimensions, raw.last_run([ORDERS])
    )
    corrected_at = raw.last_run([ORDER_CORRECTIONS])
    merge = fact_loads.merge_corrections(
        warehouse, raw[ORDER_CORRECTIONS], items, dimensions, corrected_at
    )
    return merge.labelled_rows()


def sales_summary_upkeep(
    spark: SparkSession, data_dir: str, lookback_days: int = 7
) -> DataFrame:
    """Incrementally maintain daily sales by department as late-arriving and re-dated lines are merged."""
    raw = read_deliveries(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    summary = warehouse.table("marts", "daily_sales")
    fact_loads.replay_fact_loads(
        raw,
        warehouse,
        lookback_days,
        lambda _: update_daily_summary(summary, warehouse.fact),
    )
    update_daily_summary(summary, warehouse.fact)
    return summary.read()


def fact_compaction(
    spark: SparkSession, data_dir: str, lookback_days: int = 7
) -> DataFrame:
    """Compact the fact table before and after its last load, then summarise the rows in its data files."""
    raw = read_deliveries(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    compaction_run_times = raw.run_times()[-2:-1]

    def compact_if_due(load: fact_loads.FactLoad) -> None:
        if load.run_time in compaction_run_times:
            warehouse.fact.compact()

    fact_loads.replay_fact_loads(raw, warehouse, lookback_days, compact_if_due)
    warehouse.fact.compact()
    return aggregate(
        warehouse.fact.contents().read_files(),
        [ORDER_MONTH, "loaded_at"],
        line_count="count(*)",
        item_count=f"count(DISTINCT {FACT_KEY})",
        net=SALES_TOTALS["net"],
    )


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all refresh tasks once per delivery and aggregate each run's test report by table."""
    raw = read_deliveries(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    run_times = raw.run_times()
    if not run_times:
        return create_local_df(spark, [], REFRESH_SUMMARY_SCHEMA)
    for run_time in run_times:
        refresh(raw, warehouse, run_time)
    return aggregate(
        warehouse.audit(TEST_REPORTS).read(),
        ["run_ts", "table_name", "record_count"],
        rule_count="count(*)",
        failed_rules="count_if(NOT passed)",
        failures="sum(failures)",
    )


def warehouse_sql(
    spark: SparkSession, data_dir: str, sql: str = QUARTERLY_SALES_SQL
) -> DataFrame:
    """Run a SQL query against the warehouse tables after each refresh and return the results by run."""
    raw = read_deliveries(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    results = warehouse.audit("answers")
    for run_time in raw.run_times() or [utc_now()]:
        refresh(raw, warehouse, run_time)
        rebuild_calendar(warehouse)
        results.put(
            run_label(run_time),
            warehouse.sql(sql).selectExpr(f"{timestamp(run_time)} AS run_ts", "*"),
        )
    return results.read()


def extract_withdrawal(
    spark: SparkSession, data_dir: str, faulty_run: datetime | None = None
) -> DataFrame:
    """Roll back the master extracts of a run (default: the second to last) and return the changed fact rows."""
    raw = read_deliveries(spark, data_dir)
    warehouse = Warehouse.temporary(spark)

    def backfill_master(master: Master) -> None:
        Snapshot.of(warehouse, master).backfill(raw[master])
        rebuild_dimension(warehouse, master)

    map_in_parallel(spark, backfill_master, MASTERS)
    items = stage_entity(raw, ORDER_ITEMS)
    orders = stage_entity(raw, ORDERS)
    fact_df = fact_loads.rebuild_fact(
        warehouse, items, orders, warehouse.read_dimensions(), raw.last_run([ORDERS])
    )
    faulty_run = faulty_run or max(raw.run_times(MASTERS)[:-1], default=None)
    return (
        roll_back_run(raw, warehouse, faulty_run) if faulty_run else fact_df.limit(0)
    ).drop("loaded_at")


def build_mart_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed CSV files into raw tables, build and test the star schema, and return sales by department."""
    lines = csv_lines(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    run_time = lines.selectExpr("max(landed_at)").first()[0] or utc_now()
    loaders = load_landing(restore_files(lines), warehouse, ENTITIES, run_time)
    map_in_parallel(spark, RawLoader.check_row_count, loaders)
    refresh(read_loaded_deliveries(warehouse), warehouse, run_time)
    return sales_by(warehouse.fact.read(), "department_id", "department_name")
