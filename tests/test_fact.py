from collections import Counter
from datetime import date, datetime, timedelta
from unittest.mock import Mock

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
from tillbook.mart.fact_loads import (
    load_fact,
    merge_corrections,
    rebuild_fact,
    replay_fact_loads,
)
from tillbook.mart.repair import repair_keys
from tillbook.mart.summary import update_daily_summary
from tillbook.model import MASTERS, ORDER_CORRECTIONS, ORDER_ITEMS, ORDERS
from tillbook.operators.merge import get_high_water_mark, upsert
from tillbook.plans.dimensions import build_full_dimensions
from tillbook.plans.fact import build_sales_lines
from tillbook.session import create_local_df
from tillbook.sources.table import Table


def load(warehouse, order_dates, run_time, lookback_days=None):
    """Load one line per order, using each date's index as both the order ID and the order item ID."""
    raw = make_deliveries(
        warehouse.spark,
        orders=[
            make_order(i, order_date, run_time)
            for i, order_date in enumerate(order_dates)
        ],
        order_items=[item(i, i, run_time) for i in range(len(order_dates))],
    )
    return load_fact(
        warehouse,
        raw[ORDER_ITEMS],
        raw[ORDERS],
        build_full_dimensions(raw),
        run_time,
        lookback_days,
    )


def test_lines_join_dimension_versions_as_of_order_date(spark):
    changed_at = day(10)
    order_dates = [
        changed_at - timedelta(microseconds=1),
        changed_at,
        datetime(1900, 1, 1),
    ]
    unmatched_dates = [None, datetime(1899, 12, 31), datetime(9999, 12, 31)]
    raw = make_deliveries(
        spark,
        orders=[
            make_order(i, order_date, day(1))
            for i, order_date in enumerate(order_dates + unmatched_dates)
        ],
        order_items=[item(i, i, day(1)) for i in range(6)],
        customers=[make_customer(1, day(1)), make_customer(1, changed_at, state="ZR")],
        products=[product(1, day(1), category=1), product(1, changed_at, category=2)],
        categories=[(1, 1, "Pots", day(1)), (2, 2, "Gifts", day(1))],
        departments=[(1, "Kitchen", day(1)), (2, "Seasonal", day(1))],
    )
    assert to_multiset(
        build_sales_lines(raw, *MASTERS),
        "order_id",
        "customer_state",
        "department_name",
    ) == Counter(
        [
            (0, "QB", "Kitchen"),
            (1, "ZR", "Seasonal"),
            (2, "QB", "Kitchen"),
            *((n, None, None) for n in (3, 4, 5)),
        ]
    )


def test_missing_dimension_row_preserves_line_and_upstream_ids(spark):
    raw = make_deliveries(
        spark,
        orders=[make_order(1, day(2), day(1)), make_order(None, day(2), day(1))],
        order_items=[
            item(1, 1, day(1), product=9),
            item(2, 1, day(1)),
            item(3, 7, day(1)),
            item(4, None, day(1)),
        ],
        products=[product(1, day(1), category=8)],
    )
    lines_df = build_sales_lines(raw, *MASTERS)
    assert to_multiset(
        lines_df,
        "order_item_id",
        "product_id",
        "product_key IS NULL",
        "category_id",
        "category_key",
    ) == Counter([(1, 9, True, None, None), (2, 1, False, 8, None)])


@pytest.mark.parametrize(
    ("lookback_days", "loaded"), [(None, [0, 1, 2]), (7, [0, 1, 2, 3, 4])]
)
def test_incremental_load_filters_by_high_water_mark_and_lookback(
    warehouse, lookback_days, loaded
):
    high_water_mark = datetime(2024, 3, 14, 12)
    lookback_start = high_water_mark - timedelta(days=7)
    initial_dates = [high_water_mark, None]
    new_dates = [
        high_water_mark + timedelta(microseconds=1),
        high_water_mark,
        lookback_start,
        lookback_start - timedelta(seconds=1),
        None,
    ]
    load(warehouse, initial_dates, day(1, 4), lookback_days)
    assert (
        load(warehouse, initial_dates + new_dates, day(2, 4), lookback_days).mark_before
        == high_water_mark
    )
    assert load(warehouse, initial_dates + new_dates, day(2, 4), lookback_days) is None
    assert values(warehouse.fact.read(), "order_item_id") == loaded


def test_empty_fact_loads_rows_after_default_high_water_mark(warehouse):
    load(warehouse, [], day(1))
    assert get_high_water_mark(warehouse.fact, "order_date") == datetime(1900, 1, 1)
    load(warehouse, [datetime(1900, 1, 1), datetime(1900, 1, 2), None], day(2))
    assert values(warehouse.fact.read(), "order_item_id") == [1]


def make_dated_df(spark, *keys_and_months):
    rows = [
        (key, datetime(2024 + (month - 1) // 12, (month - 1) % 12 + 1, 1))
        for key, month in keys_and_months
    ]
    return create_local_df(spark, rows, "id bigint, order_date timestamp_ntz")


def test_upsert_replaces_all_matching_rows_and_never_matches_null_keys(
    spark, warehouse
):
    table = warehouse.by_order_month("lines")
    table.overwrite(make_dated_df(spark, (1, 1), (1, 2), (2, 2), (3, 3), (None, 3)))

    result = upsert(
        table, make_dated_df(spark, (1, 3), (1, 3), (4, 3), (None, 4)), "id"
    )
    assert result.replaced_count == 2
    assert to_multiset(
        result.labelled_rows(), "id", "month(order_date)", "merge_action"
    ) == {
        **{(key, month, "kept"): 1 for key, month in [(2, 2), (3, 3), (None, 3)]},
        **{(1, 3, "replaced"): 2, (4, 3, "inserted"): 1, (None, 4, "inserted"): 1},
    }
    assert to_multiset(table.read()) == to_multiset(
        result.labelled_rows().drop("merge_action")
    )
    assert upsert(table, make_dated_df(spark, (4, 4), (1, 1)), "id").replaced_count == 3
    assert to_multiset(table.read(), "id", "month(order_date)") == Counter(
        [(1, 1), (2, 2), (3, 3), (None, 3), (4, 4), (None, 4)]
    )


def test_upsert_across_24_partitions_does_not_rewrite_unchanged_rows(spark, warehouse):
    table = warehouse.by_order_month("lines")
    months = range(1, 25)
    initial_contents = table.overwrite(
        make_dated_df(
            spark, *((10 * month + i, month) for month in months for i in range(5))
        )
    )
    upsert(
        table, make_dated_df(spark, *((10 * month, month) for month in months)), "id"
    )

    assert initial_contents.folders.items() < table.contents().folders.items()
    assert table.contents().read_files().count() == 24 * 5 + 24
    assert to_multiset(table.read()) == to_multiset(initial_contents.read())


def test_high_water_mark_decreases_when_upsert_empties_latest_partition(
    spark, warehouse
):
    table = warehouse.by_order_month("lines")
    table.overwrite(make_dated_df(spark, (1, 2), (2, 5)))
    upsert(table, make_dated_df(spark, (2, 1)), "id")
    assert get_high_water_mark(table, "order_date") == day(1, 2)


def test_compaction_removes_replaced_rows_from_files(spark, warehouse, monkeypatch):
    table = warehouse.by_order_month("lines")
    unchanged_partition = table.overwrite(
        make_dated_df(spark, (1, 1), (2, 2), (None, 2), (None, 2), (3, 3))
    ).only(["2024-03"])
    upsert(table, make_dated_df(spark, (1, 2)), "id")
    expected = to_multiset(table.read())
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "publish", Mock(side_effect=ConnectionError))
        table.compact()
    assert to_multiset(table.read()) == expected

    assert table.compact() == ["2024-01", "2024-02"]
    compacted = table.contents()
    assert to_multiset(compacted.read_files()) == to_multiset(table.read()) == expected
    assert (
        len(compacted.folders) == 2
        and unchanged_partition.folders.items() < compacted.folders.items()
    )
    assert table.compact() == [] and table.contents() == compacted
    assert upsert(table, make_dated_df(spark, (1, 3)), "id").replaced_count == 1


def test_lookback_quarantines_each_null_id_line_once(spark, warehouse):
    raw = make_deliveries(
        spark,
        orders=[make_order(1, day(1), day(2)), make_order(2, day(20), day(21))],
        order_items=[
            item(None, 1, day(2)),
            item(None, 2, day(2)),
            item(5, 2, day(21)),
            item(None, 1, day(22)),
        ],
    )
    replay_fact_loads(raw, warehouse, lookback_days=7)
    quarantined = warehouse.quarantine("fact_sales").contents()
    assert [
        values(quarantined.only([run]).read(), "order_id")
        for run in quarantined.partitions
    ] == [[1], [2], [1]]
    assert values(warehouse.fact.read(), "order_item_id") == [5]


def test_corrections_update_order_dates_and_daily_summary(spark, warehouse):
    raw = make_deliveries(
        spark,
        orders=[make_order(1, day(5), day(9)), make_order(2, day(5, 2), day(9))],
        order_items=[item(1, 1, day(9)), item(2, 2, day(9)), item(None, 3, day(9))],
        order_corrections=[
            (2, *make_order(1, day(7, 3), day(10))),
            (1, *make_order(1, day(6), day(11))),
            (3, *make_order(3, day(6), day(11))),
            (4, *make_order(None, day(6), day(11))),
        ],
    )
    dimensions = build_full_dimensions(raw)
    summary = warehouse.table("marts", "daily_sales")
    rebuild_fact(warehouse, raw[ORDER_ITEMS], raw[ORDERS], dimensions, day(9))
    update_daily_summary(summary, warehouse.fact)
    for _ in range(2):
        merge_corrections(
            warehouse, raw[ORDER_CORRECTIONS], raw[ORDER_ITEMS], dimensions, day(11)
        )
    update_daily_summary(summary, warehouse.fact)

    assert to_multiset(summary.read(), "order_date_key", "line_count") == {
        (date(2024, 2, 5), 1): 1,
        (date(2024, 3, 7), 1): 1,
    }
    assert values(
        warehouse.quarantine("order_corrections").read(), "correction_id"
    ) == [4]
    assert values(warehouse.quarantine("fact_sales").read(), "order_id") == [3]
    contents_before_rerun = summary.contents()
    update_daily_summary(summary, warehouse.fact)
    assert summary.contents() == contents_before_rerun


def test_key_repair_updates_only_rows_with_late_arriving_dimensions(spark, warehouse):
    raw = make_deliveries(
        spark,
        orders=[make_order(i, day(5), day(1), customer=i) for i in (1, 2, 3)],
        order_items=[
            item(1, 1, day(1)),
            *(item(key, 2, day(1)) for key in (2, 2, None)),
            item(2, 3, day(1)),
        ],
        customers=[
            make_customer(1, day(1)),
            make_customer(1, day(2), state="ZR"),
            make_customer(2, day(2), state="XD"),
        ],
    )
    rebuild_fact(
        warehouse,
        raw[ORDER_ITEMS],
        raw[ORDERS],
        build_full_dimensions(raw.until(day(1))),
        day(1),
    )

    assert values(
        repair_keys(warehouse.fact, build_full_dimensions(raw)), "order_id"
    ) == [2, 2, 2]
    assert to_multiset(warehouse.fact.read(), "order_id", "customer_state") == {
        (1, "QB"): 1,
        (2, "XD"): 3,
        (3, None): 1,
    }
    assert warehouse.fact.contents().read_files().count() == 5 + 3
    assert repair_keys(warehouse.fact, build_full_dimensions(raw)).isEmpty()
