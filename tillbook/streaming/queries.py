"""Streaming jobs that replay a data directory's stored deliveries in batches, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.times import utc_now
from tillbook.history.snapshot import Snapshot, backfill_dimensions
from tillbook.ingest.loader import RawLoader
from tillbook.model import (
    CATEGORIES,
    ENTITIES,
    ORDER_CORRECTIONS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TRANSACTIONS,
)
from tillbook.plans.fact import get_latest_headers
from tillbook.reports.sales import ORDER_MONTH, sales_by
from tillbook.session import materialize
from tillbook.sources.archive import (
    CHUNK_MARKER,
    csv_lines,
    restore_files,
    with_archived_names,
)
from tillbook.sources.deliveries import read_deliveries
from tillbook.sources.lines import list_file_chunks
from tillbook.streaming.files import load_new_files
from tillbook.streaming.inbox import replay, rows_of
from tillbook.streaming.live_warehouse import StreamingWarehouse
from tillbook.streaming.orders import CurrentOrders, OrderChecks
from tillbook.streaming.sales import DailyRevenue, LatestLineFact, OrderLineJoiner
from tillbook.warehouse import Warehouse

# Number of batches to split a backlog into, for jobs whose result does not depend on batch boundaries.
BACKLOG_BATCHES = 3


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each order line file exactly once as it lands in a watched directory."""
    landing = restore_files(csv_lines(spark, data_dir, [ORDER_ITEMS]))
    pending_dir = landing.folder(ORDER_ITEMS)
    watched_dir = landing.root / "watched"
    watched_dir.create()
    loader = RawLoader(
        Warehouse.temporary(spark), ORDER_ITEMS, volume_mark=CHUNK_MARKER
    )
    for file_names in landing.arrivals(ORDER_ITEMS):
        for chunk in list_file_chunks(pending_dir, file_names, CHUNK_MARKER):
            pending_dir.move(chunk, watched_dir.path_of(chunk))
        load_new_files(loader, watched_dir, landing.root / "progress")
    if not loader.table.exists():
        loader.load(watched_dir, [], utc_now())
    return with_archived_names(loader.table.read().drop("run_ts"))


def stream_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply incoming product extracts to the SCD Type 2 table, with multiple extracts per batch."""
    snapshot = Snapshot.of(Warehouse.temporary(spark), PRODUCTS)

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        snapshot.apply_all(rows_of(batch, PRODUCTS))

    replay(read_deliveries(spark, data_dir), [PRODUCTS], process_batch, BACKLOG_BATCHES)
    return snapshot.table.read()


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming lines into the fact table by order item, using dimension versions valid at order time."""
    raw = read_deliveries(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    job = LatestLineFact(
        warehouse,
        materialize(get_latest_headers(raw[ORDERS])),
        backfill_dimensions(raw, warehouse),
    )
    replay(raw, [ORDER_ITEMS], job, BACKLOG_BATCHES)
    return job.table.read()


def stream_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order line and header streams, regardless of arrival order, and compute the measures."""
    job = OrderLineJoiner(Warehouse.temporary(spark))
    replay(read_deliveries(spark, data_dir), TRANSACTIONS, job, BACKLOG_BATCHES)
    return job.table.read()


def stream_order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain current order headers from corrections that may be duplicated or arrive out of order."""
    raw = read_deliveries(spark, data_dir)
    job = CurrentOrders(Warehouse.temporary(spark))
    job.start_from(raw[ORDERS])
    replay(raw, [ORDER_CORRECTIONS], job, BACKLOG_BATCHES)
    return job.table.read()


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily revenue per department, including late-arriving order lines."""
    raw = read_deliveries(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    job = DailyRevenue(
        warehouse,
        raw[ORDERS],
        backfill_dimensions(raw, warehouse, (PRODUCTS, CATEGORIES)),
    )
    replay(raw, [ORDER_ITEMS], job, BACKLOG_BATCHES)
    return job.table.read()


def stream_order_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on incoming orders, detecting duplicate ids across deliveries."""
    job = OrderChecks(Warehouse.temporary(spark))
    replay(read_deliveries(spark, data_dir), [ORDERS], job, BACKLOG_BATCHES)
    return job.table.read()


def stream_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update snapshot, dimension and fact tables per delivery, then report sales by month, state and department."""
    warehouse = Warehouse.temporary(spark)
    replay(read_deliveries(spark, data_dir), ENTITIES, StreamingWarehouse(warehouse))
    return sales_by(
        warehouse.fact.read(),
        ORDER_MONTH,
        "customer_state",
        "department_id",
        "department_name",
    )
