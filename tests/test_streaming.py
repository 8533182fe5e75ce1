"""Test that streaming jobs produce the same tables when batches are replayed, reordered or interrupted."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    to_multiset,
    make_customer,
    day,
    make_deliveries,
    item,
    make_order,
    product,
    values,
)
from tillbook.mart.fact_loads import rebuild_fact
from tillbook.mart.repair import find_affected_rows
from tillbook.model import ENTITIES, MASTERS, ORDER_CORRECTIONS, ORDER_ITEMS, ORDERS
from tillbook.operators.relational import union_all
from tillbook.plans.dimensions import build_full_dimensions
from tillbook.plans.fact import get_latest_headers, build_sales_lines
from tillbook.sources.deliveries import filter_by_delivery
from tillbook.streaming.inbox import (
    OWNER_FILE,
    StreamOwnershipError,
    Inbox,
    process_available_batches,
)
from tillbook.streaming.live_warehouse import StreamingWarehouse
from tillbook.streaming.orders import CurrentOrders, OrderChecks
from tillbook.streaming.sales import DailyRevenue, LatestLineFact, OrderLineJoiner


def make_batch(raw, run_time):
    entities = (*ENTITIES, ORDER_CORRECTIONS)
    return union_all(
        filter_by_delivery(raw[e], run_time).selectExpr("*", f"'{e.name}' AS entity")
        for e in entities
    )


def run_batches_twice(job, raw, run_times):
    for batch_id, run_time in enumerate(run_times):
        batch_df = make_batch(raw, run_time)
        job(batch_df, batch_id)
        job(batch_df, batch_id)


def test_stream_does_not_double_count_batch_after_post_write_failure(spark, warehouse):
    orders = [
        make_order(1, day(1), day(1)),
        make_order(1, None, day(2)),
        make_order(2, day(1), day(2), status="closed"),
    ]
    raw = make_deliveries(spark, orders=orders)
    job = OrderChecks(warehouse)
    inbox = Inbox(warehouse.root / "inbox", [ORDERS])
    checkpoint_dir = warehouse.root / "progress"

    def write_delivery(run_day):
        filter_by_delivery(raw[ORDERS], day(run_day)).write.parquet(
            inbox.root.path_of(f"orders/delivery-{run_day}")
        )

    def process_then_fail(batch_df, batch_id):
        job(batch_df, batch_id)
        raise ConnectionError

    write_delivery(1)
    process_available_batches(inbox.stream(), job, checkpoint_dir)
    write_delivery(2)
    with pytest.raises(StreamingQueryException):
        process_available_batches(inbox.stream(), process_then_fail, checkpoint_dir)
    process_available_batches(inbox.stream(), job, checkpoint_dir)
    assert to_multiset(job.table.read()) == Counter(
        [(day(1), 1, 0, 0, 0, 0, 0, 0), (day(2), 2, 0, 1, 0, 0, 1, 1)]
    )


@pytest.fixture
def raw(spark):
    return make_deliveries(
        spark,
        orders=[
            make_order(1, day(1), day(1)),
            make_order(1, day(1), day(2), status="CANCELED"),
            make_order(2, None, day(2)),
        ],
        order_items=[
            item(1, 1, day(1)),
            item(2, 2, day(1)),
            item(1, 1, day(2), quantity=5),
            item(3, 9, day(2)),
        ],
        order_corrections=[
            (7, *make_order(1, None, day(1), status="ON_HOLD")),
            (7, *make_order(1, None, day(1), status="ON_HOLD")),
            (6, *make_order(1, day(1), day(2), status="PENDING")),
            (8, *make_order(3, day(1), day(2))),
            (9, *make_order(None, day(1), day(2))),
        ],
    )


def test_order_line_join_emits_matches_once_regardless_of_arrival_order(raw, warehouse):
    job = OrderLineJoiner(warehouse)
    run_batches_twice(job, raw, [day(1), day(2)])
    assert to_multiset(
        job.table.read(), *build_sales_lines(raw).columns
    ) == to_multiset(build_sales_lines(raw))


def test_daily_revenue_is_idempotent_on_batch_replay(raw, warehouse):
    job = DailyRevenue(warehouse, raw[ORDERS], build_full_dimensions(raw))
    run_batches_twice(job, raw, [day(2), day(1)])
    assert to_multiset(
        job.table.read(), "day(order_date_key)", "line_count", "quantity"
    ) == {(1, 4, 12): 1, (None, 1, 1): 1}


def test_stale_line_does_not_overwrite_newer_version(raw, warehouse):
    job = LatestLineFact(
        warehouse, get_latest_headers(raw[ORDERS]), build_full_dimensions(raw)
    )
    run_batches_twice(job, raw, [day(2), day(1)])
    assert to_multiset(
        job.table.read(), "order_item_id", "quantity", "order_status"
    ) == Counter([(1, 5, "CANCELED"), (2, 1, "CLOSED")])
    assert to_multiset(
        warehouse.quarantine("fact_sales").read(), "order_item_id", "reason"
    ) == {(3, "unknown_order"): 1}


def test_stale_correction_is_counted_but_not_applied(raw, warehouse):
    job = CurrentOrders(warehouse)
    job.start_from(raw[ORDERS])
    run_batches_twice(job, raw, [day(1), day(2)])
    assert to_multiset(
        job.table.read(), "order_id", "order_date", "correction_id", "correction_count"
    ) == Counter([(1, None, 7, 2), (2, None, None, 0), (3, day(1), 8, 1)])
    assert values(
        warehouse.quarantine("order_corrections").read(), "correction_id"
    ) == [9]


def test_streaming_fact_matches_full_rebuild_after_each_delivery(spark, warehouse):
    raw = make_deliveries(
        spark,
        orders=[
            make_order(1, day(1), day(1), customer=2),
            make_order(2, day(9, 2), day(1)),
            make_order(3, None, day(2)),
        ],
        order_items=[
            item(1, 1, day(1)),
            item(2, 2, day(1)),
            item(3, 3, day(1)),
            item(None, 1, day(2)),
        ],
        customers=[
            make_customer(1, day(1)),
            make_customer(1, day(2), state="ZR"),
            make_customer(2, day(2)),
        ],
        products=[product(1, day(1))],
        categories=[(1, 1, "Pots", day(1))],
        departments=[
            (1, "Kitchen", day(1)),
            (None, "Nameless", day(1)),
            (2, "Toys", day(2)),
            (2, "Pets", day(2)),
        ],
    )
    for batch_id in (0, 1, 1):
        StreamingWarehouse(warehouse)(make_batch(raw, day(batch_id + 1)), batch_id)
        expected_df = build_sales_lines(raw.until(day(batch_id + 1)), *MASTERS)
        assert to_multiset(warehouse.fact.read(), *expected_df.columns) == to_multiset(
            expected_df
        )
    assert to_multiset(
        warehouse.quarantine("snap_departments").read(), "department_name", "reason"
    ) == Counter(
        [
            ("Nameless", "null_id"),
            ("Toys", "disagreeing_rows"),
            ("Pets", "disagreeing_rows"),
        ]
    )


def test_old_partitions_are_reprocessed_only_for_new_dimension_ids(spark, warehouse):
    raw = make_deliveries(
        spark,
        orders=[
            make_order(i, day(9, month), day(1), customer=i)
            for i, month in [(1, 1), (2, 1), (3, 1), (4, 3)]
        ],
        order_items=[item(i, i, day(1)) for i in (1, 2, 3, 4)],
        customers=[
            make_customer(1, day(1)),
            make_customer(1, day(1, 3), state="ZR"),
            make_customer(2, day(2, 3)),
        ],
    )
    rebuild_fact(
        warehouse,
        raw[ORDER_ITEMS],
        raw[ORDERS],
        build_full_dimensions(raw.until(day(1))),
        day(1),
    )

    affected_df = find_affected_rows(
        warehouse.fact.contents(),
        build_full_dimensions(raw.until(day(1, 3))),
        day(1, 3),
    )
    assert all("2024-03" in path for path in affected_df.inputFiles())
    assert values(affected_df, "order_id") == [4]
    assert values(
        find_affected_rows(
            warehouse.fact.contents(), build_full_dimensions(raw), day(2, 3)
        ),
        "order_id",
    ) == [2, 4]


def test_different_checkpoint_is_rejected_without_modifying_table(raw, warehouse):
    inbox = Inbox(warehouse.root / "inbox", [ORDERS])
    job = OrderChecks(warehouse)
    raw[ORDERS].write.parquet(inbox.root.path_of("orders/delivery"))
    process_available_batches(inbox.stream(), job, warehouse.root / "progress")
    initial_contents = job.table.contents()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        process_available_batches(inbox.stream(), job, warehouse.root / "new-progress")
    assert job.table.contents() == initial_contents


def test_jobs_reject_tables_owned_by_another_stream(raw, warehouse):
    lookups = raw[ORDERS], build_full_dimensions(raw)
    jobs = [OrderLineJoiner(warehouse), CurrentOrders(warehouse)]
    jobs += [DailyRevenue(warehouse, *lookups), LatestLineFact(warehouse, *lookups)]
    for job in jobs:
        job.table.folder.write_text(OWNER_FILE, "another")
    for job in (*jobs, StreamingWarehouse(warehouse)):
        with pytest.raises(StreamOwnershipError):
            job(make_batch(raw, day(1)), 0)
