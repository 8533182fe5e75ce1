from collections import Counter
from datetime import datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import to_multiset, make_customer, day, make_deliveries
from tillbook.history.snapshot import (
    OutOfOrderExtractError,
    Snapshot,
    rebuild_dimension,
)
from tillbook.model import CUSTOMERS, DEPARTMENTS
from tillbook.operators.scd2 import CLOSED, Scd2Config, build_history
from tillbook.operators.temporal import (
    get_versions_as_of,
    find_gaps_and_overlaps,
    get_history_at_run,
    merge_consecutive_versions,
)
from tillbook.session import create_local_df
from tillbook.warehouse import Warehouse

VERSION_COLUMNS = (
    "department_id",
    "department_name",
    "day(valid_from)",
    "day(valid_to)",
)


def make_extracts(spark, *rows):
    """Build a DataFrame of department extracts from (id, name, run day) tuples."""
    return make_deliveries(
        spark, departments=[(key, name, day(run)) for key, name, run in rows]
    )[DEPARTMENTS]


def reference_history(rows):
    versions, open_versions = [], {}
    for run in sorted({run for _, _, run in rows}):
        for key in {key for key, _, _ in rows} - {None}:
            names = {
                name
                for row_key, name, row_run in rows
                if (row_key, row_run) == (key, run)
            }
            if len(names) != 1 or (
                key in open_versions and open_versions[key][1] in names
            ):
                continue
            if key in open_versions:
                open_versions[key][3] = run
            open_versions[key] = [key, names.pop(), run, None]
            versions.append(open_versions[key])
    return Counter(map(tuple, versions))


@pytest.fixture
def snapshot(warehouse):
    return Snapshot.of(warehouse, DEPARTMENTS)


EXTRACT_ROW = st.tuples(
    st.none() | st.integers(1, 15),
    st.sampled_from(["a", "A", "", None]),
    st.integers(1, 3),
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(EXTRACT_ROW, min_size=40, max_size=80))
def test_incremental_and_single_pass_history_match_reference(spark, rows):
    snapshot = Snapshot.of(Warehouse.temporary(spark), DEPARTMENTS)
    snapshot.apply_all(make_extracts(spark, *rows))
    stored_df = snapshot.table.read()
    assert to_multiset(stored_df, *VERSION_COLUMNS) == reference_history(rows)
    assert to_multiset(stored_df) == to_multiset(
        build_history(make_extracts(spark, *rows), snapshot.tracking)
    )
    assert find_gaps_and_overlaps(stored_df, "department_id").isEmpty()


def test_history_matches_reference_for_all_three_extract_sequences(spark, snapshot):
    extract_cases = [[], ["a"], ["a", "a"], ["A"], [None], ["a", None]]
    sequences = enumerate(product(extract_cases, repeat=3))
    rows = [
        (key, name, run)
        for key, sequence in sequences
        for run, names in enumerate(sequence, 1)
        for name in names
    ]
    snapshot.apply_all(make_extracts(spark, *rows))
    assert to_multiset(snapshot.table.read(), *VERSION_COLUMNS) == reference_history(
        rows
    )

    resumed = Snapshot.of(Warehouse.temporary(spark), DEPARTMENTS)
    resumed.backfill(make_extracts(spark, *(row for row in rows if row[2] < 3)))
    resumed.apply_all(make_extracts(spark, *rows))
    assert to_multiset(resumed.table.read()) == to_multiset(snapshot.table.read())
    assert to_multiset(resumed.quarantine.read()) == to_multiset(
        snapshot.quarantine.read()
    )
    assert (
        resumed.quarantine.contents().partitions
        == snapshot.quarantine.contents().partitions
    )


def test_rejects_stale_extract_that_would_change_history(spark, snapshot):
    snapshot.apply_all(make_extracts(spark, (1, "a", 1), (1, "a", 3)))
    snapshot.apply(make_extracts(spark, (1, "a", 2)), day(2))
    for row in [(1, "b", 2), (2, "new", 2)]:
        with pytest.raises(OutOfOrderExtractError, match="insert_late_extract"):
            snapshot.apply(make_extracts(spark, row), day(2))
    assert to_multiset(snapshot.table.read(), *VERSION_COLUMNS) == Counter(
        [(1, "a", 1, None)]
    )


def test_withdraw_does_not_restore_previously_withdrawn_extract(spark, snapshot):
    rows = [
        (1, "a", 1),
        (1, "b", 2),
        (1, "c", 3),
        (1, "c", 4),
        (2, "only", 2),
        (3, "a", 2),
        (3, "a", 4),
    ]
    snapshot.backfill(make_extracts(spark, *rows))
    for run in (2, 3):
        snapshot.withdraw(make_extracts(spark, *rows), day(run))
    assert to_multiset(snapshot.table.read(), *VERSION_COLUMNS) == Counter(
        [(1, "a", 1, 4), (1, "c", 4, None), (3, "a", 4, None)]
    )


def test_apply_is_idempotent_and_does_not_rewrite_closed_versions(spark, snapshot):
    snapshot.apply_all(make_extracts(spark, (1, "a", 1), (2, "gone", 1), (1, None, 2)))
    closed_folders = snapshot.table.contents().only([CLOSED]).folders
    for _ in range(2):
        snapshot.apply(make_extracts(spark, (1, "a", 3)), day(3))
        assert to_multiset(snapshot.table.read(), *VERSION_COLUMNS) == Counter(
            [(1, "a", 1, 2), (1, None, 2, 3), (1, "a", 3, None), (2, "gone", 1, None)]
        )
    assert (
        closed_folders.items()
        < snapshot.table.contents().only([CLOSED]).folders.items()
    )


def test_rejects_change_at_or_before_open_version_start(spark, snapshot):
    snapshot.backfill(make_extracts(spark, (1, "a", 5)))
    for run in (4, 5):
        with pytest.raises(OutOfOrderExtractError):
            snapshot.apply(
                make_extracts(spark, (1, "b", run), (2, "new", run)), day(run)
            )
    assert to_multiset(snapshot.table.read(), *VERSION_COLUMNS) == Counter(
        [(1, "a", 5, None)]
    )


def test_apply_all_is_safe_to_retry_after_partial_load(spark, snapshot):
    rows = [(1, "a", 1), (1, "b", 2), (1, "c", 3)]
    snapshot.apply_all(make_extracts(spark, *rows[:2]))
    snapshot.apply_all(make_extracts(spark, *rows))
    snapshot.apply_all(make_extracts(spark, *rows))
    assert to_multiset(snapshot.table.read(), *VERSION_COLUMNS) == reference_history(
        rows
    )


def test_invalid_rows_are_quarantined_without_passwords(spark, warehouse):
    rows = [
        make_customer(1, day(1), updated_at=day(1), password="made-up-1"),
        make_customer(1, day(1), updated_at=day(1), password="made-up-2"),
        make_customer(1, day(1), state="ZR"),
        make_customer(2, day(1), updated_at=day(1)),
        make_customer(2, day(1), updated_at=day(1), state="ZR"),
        make_customer(None, day(1), updated_at=day(1)),
    ]
    snapshot = Snapshot.of(
        warehouse, CUSTOMERS, Scd2Config("customer_id", CUSTOMERS.tracked, "updated_at")
    )
    snapshot.apply_all(make_deliveries(spark, customers=rows)[CUSTOMERS])

    assert to_multiset(snapshot.table.read(), "customer_id", "customer_state") == {
        (1, "QB"): 1
    }
    quarantined_df = snapshot.quarantine.read()
    assert "customer_password" not in quarantined_df.columns
    assert to_multiset(quarantined_df, "customer_id", "reason") == {
        (1, "null_edit_time"): 1,
        (2, "disagreeing_rows"): 2,
        (None, "null_id"): 1,
    }


def test_late_extract_produces_same_history_as_in_order_load(spark, snapshot):
    on_time_rows = [
        (1, "a", 1),
        (1, "a", 3),
        (2, "a", 1),
        (2, "b", 3),
        (3, "a", 3),
        (4, "a", 1),
    ]
    late_rows = [(1, "b", 2), (2, "b", 2), (3, "a", 2), (4, "a", 2), (5, None, 2)]
    snapshot.backfill(make_extracts(spark, *on_time_rows))
    before_df, after_df = snapshot.insert_late_extract(
        make_extracts(spark, *on_time_rows, *late_rows), day(2)
    )
    assert to_multiset(snapshot.table.read(), *VERSION_COLUMNS) == reference_history(
        on_time_rows + late_rows
    )
    assert set(to_multiset(before_df, "department_id")) == {(1,), (2,), (3,)}
    assert set(to_multiset(after_df, "department_id")) == {(1,), (2,), (3,), (5,)}


def test_dimension_backdates_first_version_of_late_arriving_id(
    spark, warehouse, snapshot
):
    snapshot.backfill(make_extracts(spark, (1, "a", 1), (2, "a", 2), (2, "b", 3)))
    rebuild_dimension(warehouse, DEPARTMENTS)
    dimension_df = warehouse.dimension(DEPARTMENTS).read().filter("department_id = 2")
    assert to_multiset(dimension_df, "valid_from", "scd_updated_at") == Counter(
        [(datetime(1900, 1, 1), day(2)), (day(3), day(3))]
    )


def test_point_in_time_queries_and_version_merging(spark):
    extracts_df = make_extracts(spark, (1, "a", 1), (1, "A", 2), (1, "b", 3))
    history_df = build_history(
        extracts_df, Scd2Config("department_id", ("department_name",))
    )
    assert to_multiset(
        get_versions_as_of(history_df, day(2)), *VERSION_COLUMNS
    ) == Counter([(1, "A", 2, 3)])
    assert to_multiset(
        get_history_at_run(history_df, day(2)), *VERSION_COLUMNS
    ) == Counter([(1, "a", 1, 2), (1, "A", 2, None)])
    merged_df = merge_consecutive_versions(
        history_df.selectExpr("*", "lower(department_name) AS name"),
        "department_id",
        ["name"],
    )
    assert to_multiset(merged_df, *VERSION_COLUMNS, "previous.name") == Counter(
        [(1, "a", 1, 3, None), (1, "b", 3, None, "a")]
    )


def test_gaps_and_overlaps_are_reported_as_maximal_intervals(spark):
    intervals = [
        (1, 1, 9),
        (1, 2, 5),
        (1, 3, 6),
        (1, 12, None),
        (2, 1, 2),
        (2, 2, 4),
        (3, 1, None),
        (3, 1, None),
    ]
    versions_df = create_local_df(
        spark, intervals, "id bigint, valid_from int, valid_to int"
    )
    assert to_multiset(find_gaps_and_overlaps(versions_df, "id")) == Counter(
        [
            (1, 2, 6, "overlap", 3),
            (1, 9, 12, "gap", 0),
            (2, 4, None, "gap", 0),
            (3, 1, None, "overlap", 2),
        ]
    )
