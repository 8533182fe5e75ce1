from collections import Counter

import pytest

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
from tillbook.mart.refresh import TASKS, TEST_REPORTS, refresh, collect_table_counts
from tillbook.model import CUSTOMERS, ORDERS
from tillbook.sources.deliveries import Deliveries
from tillbook.sources.table import Table


@pytest.fixture
def raw(spark):
    return make_deliveries(
        spark,
        orders=[make_order(1, day(5), day(10)), make_order(2, day(20), day(20))],
        order_items=[item(1, 1, day(10)), item(2, 2, day(20))],
        customers=[make_customer(1, day(10)), make_customer(1, day(20), state="ZR")],
        products=[product(1, day(10)), product(1, day(20), price="12.00")],
        categories=[(1, 1, "Pots", day(10))],
        departments=[(1, "Kitchen", day(10))],
    )


def test_refresh_can_be_restarted_after_partial_failure(raw, warehouse, monkeypatch):
    for task in TASKS:
        refresh(raw, warehouse, day(10), [task])
    original_publish = Table.publish

    def run_failing_refresh(table_name):
        def failing_publish(table, contents, **metadata):
            if table == warehouse.star_schema()[table_name]:
                raise ConnectionError(table_name)
            original_publish(table, contents, **metadata)

        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(Table, "publish", failing_publish)
            refresh(raw, warehouse, day(20))

    run_failing_refresh("snap_products")
    row_counts = {
        name: table.read().count()
        for name, table in warehouse.star_schema().items()
        if "customers" in name
    }
    assert row_counts == {"stg_customers": 1, "snap_customers": 2, "dim_customers": 1}
    run_failing_refresh("fact_sales")
    assert values(warehouse.fact.read(), "order_item_id") == [1]

    report_df = refresh(raw, warehouse, day(20))
    assert to_multiset(report_df, "passed") == {(True,): 91}
    assert to_multiset(warehouse.audit(TEST_REPORTS).read(), "run_ts") == {
        (day(10),): 91,
        (day(20),): 91,
    }
    assert to_multiset(
        warehouse.fact.read(), "order_item_id", "customer_state"
    ) == Counter([(1, "QB"), (2, "ZR")])
    counts_df = collect_table_counts(warehouse, day(20))
    assert to_multiset(counts_df, "record_count", "id_count", "last_run_count") == {
        (2, 1, 1): 4,
        (1, 1, 0): 4,
        (2, 2, 1): 1,
    }


def test_incremental_staging_matches_rebuild_without_rewriting_old_deliveries(
    raw, warehouse
):
    def refresh_staging(run_day):
        refresh(raw, warehouse, day(run_day), ["staging"], extend_staging=True)
        return warehouse.staging(ORDERS).contents()

    initial_contents = refresh_staging(10)
    for updated_contents in (refresh_staging(20), refresh_staging(20)):
        assert values(updated_contents.read(), "order_id") == [1, 2]
        assert initial_contents.folders.items() < updated_contents.folders.items()
    assert values(warehouse.staging(CUSTOMERS).read(), "customer_state") == ["ZR"]
    assert values(refresh_staging(10).read(), "order_id") == [1]


def test_refresh_raises_on_unknown_task_or_missing_input(raw, warehouse):
    with pytest.raises(ValueError, match="facts"):
        refresh(raw, warehouse, day(10), ["facts"])
    with pytest.raises(FileNotFoundError, match="stg_"):
        refresh(raw, warehouse, day(10), ["fact"])


def test_rerun_rewrites_only_changed_tables(spark, raw, warehouse):
    def refresh_and_get_folders(deliveries):
        refresh(deliveries, warehouse, day(10), TASKS[:-1])
        return {
            name: table.contents().folders
            for name, table in warehouse.star_schema().items()
        }

    folders_before = refresh_and_get_folders(raw)
    assert refresh_and_get_folders(raw) == folders_before

    resent = make_deliveries(spark, customers=[make_customer(2, day(10))])
    folders_after = refresh_and_get_folders(
        Deliveries(
            spark, lambda entity: (resent if entity is CUSTOMERS else raw)[entity]
        )
    )
    assert {
        name for name in folders_before if folders_before[name] != folders_after[name]
    } == {
        "stg_customers",
        "snap_customers",
        "dim_customers",
    }
    assert values(warehouse.dimension(CUSTOMERS).read(), "customer_id") == [1, 2]
