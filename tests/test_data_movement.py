"""Query plan tests: wide rows are written without an extra shuffle, and hot product keys do not cause skew."""

import re
from collections import Counter
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr

from tests.support import (
    to_multiset,
    make_customer,
    day,
    make_deliveries,
    item,
    make_order,
    product,
    settings_of,
    values,
)
from tillbook.history.snapshot import Snapshot, backfill_dimensions, rebuild_dimension
from tillbook.mart import fact_loads, repair
from tillbook.mart.queries import QUARTERLY_SALES_SQL
from tillbook.mart.refresh import rebuild_calendar, refresh
from tillbook.mart.summary import update_daily_summary
from tillbook.model import CUSTOMERS, ENTITIES, ORDER_ITEMS, ORDERS, PRODUCTS
from tillbook.operators import key_filter, scd2
from tillbook.operators.checks import Relationship, Unique, run_rules
from tillbook.operators.merge import upsert
from tillbook.plans import popularity
from tillbook.plans.dimensions import build_full_dimensions
from tillbook.plans.fact import fact_rows, get_latest_headers
from tillbook.reports import queries as reports
from tillbook.reports.publishing import REPORTS
from tillbook.reports.sales import ORDER_YEAR, build_enriched_lines, sales_by
from tillbook.session import create_local_df, apply_join_settings
from tillbook.sources import table as tables
from tillbook.streaming.inbox import replay
from tillbook.streaming.live_warehouse import StreamingWarehouse
from tillbook.streaming.sales import LatestLineFact

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOOKUP_SHUFFLE_PATTERN = re.compile(r"hashpartitioning\((category|department)_id#")


@pytest.fixture
def inputs_of(capsys):
    """Return a function listing the input columns of each plan operator of a given type (shuffles by default).

    Auto-broadcast is disabled to simulate large tables. Shuffles for category and department joins are ignored
    because those tables stay small and are broadcast in practice.
    """

    def get_input_columns(df, operator="Exchange"):
        with settings_of(df.sparkSession, NO_BROADCAST_CONF):
            df.select("*").explain("formatted")
        nodes = re.findall(
            rf"\) {operator}\nInput \[\d+\]: (.*)\n(.*)", capsys.readouterr().out
        )
        return [
            set(re.findall(r"(\w+)#", columns))
            for columns, args in nodes
            if not LOOKUP_SHUFFLE_PATTERN.search(args)
        ]

    return get_input_columns


@pytest.fixture
def shuffles_whole_rows(monkeypatch, inputs_of):
    """Return a function that checks whether any fact write so far shuffles order lines with customer attributes."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    def has_wide_row_shuffle():
        fact_dfs = [df for df in written_dfs if "loaded_at" in df.columns]
        shuffles = [
            columns
            for df in fact_dfs
            for columns in inputs_of(df)
            if "quantity" in columns
        ]
        assert shuffles
        return any("customer_city" in columns for columns in shuffles)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return has_wide_row_shuffle


@pytest.fixture
def raw(spark):
    """Three sales over two runs. The second run changes customer 1's state and adds late-arriving customer 2."""
    return make_deliveries(
        spark,
        orders=[
            make_order(1, day(1), day(2)),
            make_order(2, day(1), day(2), customer=2),
            make_order(3, day(9), day(9)),
        ],
        order_items=[item(1, 1, day(2)), item(2, 2, day(2)), item(3, 3, day(9))],
        customers=[
            make_customer(1, day(2)),
            make_customer(1, day(9), state="ZR"),
            make_customer(2, day(9)),
        ],
        products=[product(1, day(2))],
        categories=[(1, 1, "Pots", day(2))],
        departments=[(1, "Kitchen", day(2))],
    )


def test_rebuild_does_not_shuffle_wide_rows(raw, warehouse, shuffles_whole_rows):
    fact_df = fact_loads.rebuild_fact(
        warehouse, raw[ORDER_ITEMS], raw[ORDERS], build_full_dimensions(raw), day(9)
    )
    assert values(fact_df, "customer_state") == ["QB", "QB", "ZR"]
    assert not shuffles_whole_rows()


def test_incremental_loads_do_not_shuffle_wide_rows(
    raw, warehouse, shuffles_whole_rows
):
    fact_loads.replay_fact_loads(raw, warehouse)
    assert values(warehouse.fact.read(), "customer_state") == [None, "QB", "ZR"]
    assert not shuffles_whole_rows()


def test_lookback_does_not_shuffle_new_or_existing_fact_rows(
    raw, warehouse, shuffles_whole_rows, inputs_of
):
    fact_loads.replay_fact_loads(raw, warehouse, lookback_days=7)
    assert values(warehouse.fact.read(), "customer_state") == ["QB", "QB", "ZR"]
    assert not shuffles_whole_rows()
    assert not any(
        "quantity" in columns for columns in inputs_of(warehouse.fact.read())
    )


def test_key_repair_does_not_shuffle_repaired_rows(raw, warehouse, shuffles_whole_rows):
    fact_loads.rebuild_fact(
        warehouse,
        raw[ORDER_ITEMS],
        raw[ORDERS],
        build_full_dimensions(raw.until(day(2))),
        day(9),
    )
    repaired_df = repair.repair_keys(warehouse.fact, build_full_dimensions(raw))
    assert to_multiset(repaired_df, "order_item_id", "customer_state") == Counter(
        [(2, "QB")]
    )
    assert not shuffles_whole_rows()


def test_streaming_warehouse_does_not_shuffle_wide_rows(
    raw, warehouse, shuffles_whole_rows
):
    replay(raw.until(day(2)), ENTITIES, StreamingWarehouse(warehouse))
    assert values(warehouse.fact.read(), "customer_state") == [None, "QB"]
    assert not shuffles_whole_rows()


def test_streaming_merge_does_not_shuffle_wide_rows(
    raw, warehouse, shuffles_whole_rows
):
    job = LatestLineFact(
        warehouse, get_latest_headers(raw[ORDERS]), build_full_dimensions(raw)
    )
    replay(raw, [ORDER_ITEMS], job, max_batches=1)
    assert values(warehouse.fact.read(), "customer_state") == ["QB", "QB", "ZR"]
    assert not shuffles_whole_rows()


def test_quarterly_sales_drops_small_dimension_keys_before_large_joins(
    raw, warehouse, inputs_of
):
    refresh(raw, warehouse, day(9), ["staging", "snapshots", "dimensions", "fact"])
    rebuild_calendar(warehouse)
    shuffles = inputs_of(warehouse.sql(QUARTERLY_SALES_SQL))
    after_customer_join = [
        columns for columns in shuffles if {"order_id", "customer_state"} <= columns
    ]
    assert after_customer_join and not any(
        columns & {"category_key", "department_key"} for columns in after_customer_join
    )


def test_read_excludes_replaced_rows_without_shuffling_table(
    spark, warehouse, inputs_of, monkeypatch
):
    table = warehouse.table("marts", "numbers")
    table.overwrite(spark.range(5000, numPartitions=2).selectExpr("id", "'old' AS age"))
    for step in (7, 64):
        upsert(
            table,
            spark.range(step - 1, 5000, step).selectExpr("id", "'new' AS age"),
            "id",
        )
    expected = Counter(
        (key, "new" if key % 7 == 6 or key % 64 == 63 else "old") for key in range(5000)
    )
    assert to_multiset(table.read()) == expected
    assert not any("age" in columns for columns in inputs_of(table.read()))

    monkeypatch.setattr(tables, "MAX_BROADCAST_MASKS", 1)
    assert to_multiset(table.read()) == expected
    assert not inputs_of(table.read(), "BroadcastExchange")


def test_compaction_merges_small_files_from_single_load(spark, warehouse):
    table = warehouse.table("marts", "numbers", partition_by="string(id % 2)")
    table.publish(
        table.stage(spark.range(40, numPartitions=4), split_by=table.partition_by)
    )
    with settings_of(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert table.compact() == ["0", "1"]
    assert len(table.read().inputFiles()) == 2
    assert values(table.read(), "id") == list(range(40))
    assert table.compact() == []


@pytest.mark.parametrize(
    "stored_run, current_run", [(day(9), day(2)), (day(2), day(9))]
)
def test_rematch_candidates_include_only_rows_with_unconfirmed_versions(
    raw, warehouse, monkeypatch, stored_run, current_run
):
    fact_loads.rebuild_fact(
        warehouse,
        raw[ORDER_ITEMS],
        raw[ORDERS],
        build_full_dimensions(raw.until(stored_run)),
        day(9),
    )
    fact_contents = warehouse.fact.contents()
    dimensions = backfill_dimensions(raw.until(current_run), warehouse)
    candidate_ids = set(
        values(
            repair.find_rematch_candidates(fact_contents, dimensions), "order_item_id"
        )
    )
    # Lines 1 and 3 are checked as a group when they reference the same dimension version.
    assert candidate_ids == ({2, 3} if stored_run == day(9) else {1, 2, 3})

    monkeypatch.setattr(repair, "MAX_BROADCAST_PERIODS", 1)
    assert repair.find_rematch_candidates(fact_contents, dimensions).count() == 3


def test_dimension_attributes_are_combined_only_in_final_join(spark, inputs_of):
    raw = make_deliveries(
        spark,
        orders=[
            make_order(1, order_date, day(2))
            for order_date in (day(1), day(1), day(9), None)
        ],
        order_items=[item(1, 1, day(2))],
        customers=[make_customer(1, day(2)), make_customer(1, day(9), state="ZR")],
        products=[product(1, day(2))],
    )
    attributes = {CUSTOMERS: ["customer_state"], PRODUCTS: ["product_name"]}
    lines_df = build_enriched_lines(
        raw[ORDER_ITEMS],
        raw[ORDERS],
        build_full_dimensions(raw, attributes),
        attributes,
    )
    assert to_multiset(
        lines_df, "order_date", "customer_state", "product_name"
    ) == Counter(
        {
            (day(1), "QB", "Kettle 1"): 2,
            (day(9), "ZR", "Kettle 1"): 1,
            (None, None, None): 1,
        }
    )
    assert not any(
        {"customer_key", "product_key"} <= columns for columns in inputs_of(lines_df)
    )


def test_sales_by_product_shuffles_between_join_and_order_count(
    spark, messy_shop, inputs_of
):
    shuffles = inputs_of(reports.sales_by_product(spark, messy_shop))
    assert any({"order_id", "product_name"} <= columns for columns in shuffles)


def test_rollup_expands_products_instead_of_order_lines(spark, messy_shop, inputs_of):
    (expand_columns,) = inputs_of(
        reports.sales_hierarchy_rollup(spark, messy_shop), "Expand"
    )
    assert "order_id" not in expand_columns


def test_join_settings_configure_aqe_skew_thresholds(spark):
    conf = apply_join_settings(spark.newSession()).conf
    assert (
        conf.get("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes") == "64m"
    )
    assert float(conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor")) == 2


@pytest.fixture
def busy_shop(spark):
    """Skewed sales: products 1 to 3 in decreasing frequency, plus unknown product 9. The second run changes two prices."""
    product_ids = [1] * 12 + [2] * 2 + [3, 9, None]
    orders = [
        make_order(1, day(1), day(2)),
        make_order(2, None, day(2)),
        make_order(3, day(8), day(9)),
        make_order(4, day(9), day(9)),
    ]
    return make_deliveries(
        spark,
        orders=orders,
        order_items=[
            item(100 * order_id + i, order_id, run, product=product_id)
            for order_id, *_, run in orders
            for i, product_id in enumerate(product_ids)
        ],
        customers=[make_customer(1, day(2)), make_customer(1, day(9), state="ZR")],
        products=[
            *(product(n, day(2)) for n in (1, 2, 3)),
            *(product(n, day(9), price="12.00") for n in (1, 3)),
        ],
        categories=[(1, 1, "Pots", day(2))],
        departments=[(1, "Kitchen", day(2))],
    )


@pytest.mark.parametrize("room, expected", [(3, [1, 2]), (2, [1]), (1, None)])
def test_popular_products_respect_broadcast_limit_and_preserve_results(
    busy_shop, monkeypatch, room, expected
):
    monkeypatch.setattr(popularity, "MAX_BROADCAST_VERSIONS", room)
    items_df = busy_shop[ORDER_ITEMS]
    orders_df = busy_shop[ORDERS]
    dimensions = build_full_dimensions(busy_shop)
    with popularity.popular_products(items_df, dimensions[PRODUCTS]) as popular_df:
        assert (popular_df and values(popular_df, "product_id")) == expected
        actual = to_multiset(
            fact_rows(items_df, orders_df, dimensions, day(9), popular_df)
        )
    assert actual == to_multiset(fact_rows(items_df, orders_df, dimensions, day(9)))


def test_lookback_broadcasts_popular_products(
    busy_shop, warehouse, inputs_of, monkeypatch
):
    broadcasts = []

    def spy_upsert(table, delta, key, **kwargs):
        broadcasts.append(set().union(*inputs_of(delta, "BroadcastExchange")))
        return upsert(table, delta, key, **kwargs)

    monkeypatch.setattr(fact_loads, "upsert", spy_upsert)
    fact_loads.replay_fact_loads(busy_shop, warehouse, lookback_days=7)
    assert ["product_key" in columns for columns in broadcasts] == [True, True]
    rebuilt_df = fact_rows(
        busy_shop[ORDER_ITEMS],
        busy_shop[ORDERS],
        build_full_dimensions(busy_shop),
        day(9),
    )
    assert to_multiset(warehouse.fact.read().drop("loaded_at")) == to_multiset(
        rebuilt_df.drop("loaded_at")
    )


def test_published_reports_do_not_shuffle_per_order_aggregates(
    busy_shop, warehouse, inputs_of
):
    fact_loads.rebuild_fact(
        warehouse,
        busy_shop[ORDER_ITEMS],
        busy_shop[ORDERS],
        build_full_dimensions(busy_shop),
        day(9),
    )
    for name in (
        "sales_by_state",
        "sales_by_category",
        "customer_segments_history",
        "revenue_trend",
    ):
        assert not any(
            "order_id" in columns for columns in inputs_of(REPORTS[name](warehouse))
        )


def test_rescan_matches_single_scan_distinct_counts(spark):
    fact_df = spark.range(-200, 200, numPartitions=3).selectExpr(
        "IF(id % 7 = 0, NULL, id div 2) AS order_id",
        "nullif(id % 9, 0) * 1000000000000000000 AS customer_id",
        "nullif(id % 7, 1) AS shop",
        "IF(id < 0, NULL, DATE '2024-01-01') AS order_date_key",
        "nullif(id % 7, 2) AS quantity",
        *(
            f"decimal(id) AS {name}_amount"
            for name in ("gross_sales", "net_sales", "discount")
        ),
    )
    single_scan_df, rescan_df = (
        sales_by(fact_df, ORDER_YEAR, "shop", rescan=rescan, buyers="customer_id")
        for rescan in (False, True)
    )
    assert (rescan_df.dtypes, to_multiset(rescan_df)) == (
        single_scan_df.dtypes,
        to_multiset(single_scan_df),
    )


def test_drift_is_exact_to_the_cent_without_shuffling_decimal_sums(
    raw, warehouse, inputs_of
):
    stored_df = fact_loads.rebuild_fact(
        warehouse, raw[ORDER_ITEMS], raw[ORDERS], build_full_dimensions(raw), day(9)
    )
    net_sales_expr = "CAST(CASE order_item_id WHEN 1 THEN -99999999.99 WHEN 3 THEN 10 END AS DECIMAL(10,2))"
    drift_df = repair.detect_drift(
        stored_df, stored_df.withColumn("net_sales_amount", expr(net_sales_expr))
    )
    assert to_multiset(
        drift_df, "order_item_id", "reason", "string(net_difference)"
    ) == Counter([(1, "values", "-100000009.99"), (2, "values", "-10.00")])
    # Spark includes an isEmpty flag in the partial aggregation buffer of a decimal sum.
    assert not any("isEmpty" in columns for columns in inputs_of(drift_df))


@pytest.fixture
def shuffles_of_writes(monkeypatch, inputs_of):
    """Record each Parquet write's output columns and the input columns of each of its shuffles."""
    writes = []
    original_parquet = DataFrameWriter.parquet
    explain_lock = Lock()

    def spy_parquet(writer, *args, **kwargs):
        with explain_lock:
            writes.append((writer._df.columns, inputs_of(writer._df)))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return writes


@pytest.mark.parametrize("max_masks", [0, 100])
def test_dimension_rebuild_shuffles_attributes_only_above_broadcast_limit(
    raw, warehouse, shuffles_of_writes, monkeypatch, max_masks
):
    monkeypatch.setattr(key_filter, "MAX_BROADCAST_MASKS", max_masks)
    Snapshot.of(warehouse, CUSTOMERS).backfill(raw[CUSTOMERS])
    rebuild_dimension(warehouse, CUSTOMERS)
    assert to_multiset(warehouse.dimension(CUSTOMERS).read()) == to_multiset(
        build_full_dimensions(raw)[CUSTOMERS]
    )
    _, shuffles = shuffles_of_writes[-1]
    assert any("customer_city" in columns for columns in shuffles) == (max_masks == 0)


def test_rules_bucket_adjacent_ids_without_collisions(spark, inputs_of):
    ids = [-(2**63), -(2**63), -9, -8, -1, -1, 0, 7, 8, 8, 8, 2**63 - 1]
    codes = ["ab", "AB", "0a", "a", "61", "61", "", "", "é", "c3a9", None, "00"]
    tables = {
        "child": create_local_df(spark, zip(ids, codes), "id bigint, code string"),
        "parent": create_local_df(
            spark, [(-8, "a"), (1, "ab"), (8, "é")], "id bigint, code string"
        ),
    }
    unique_rules = [Unique("child", name) for name in ("id", "code")]
    report_df = run_rules(
        tables,
        [
            *unique_rules,
            *(Relationship("child", name, "parent", name) for name in ("id", "code")),
        ],
    )
    assert to_multiset(report_df, "column_name", "rule", "failures") == Counter(
        [
            ("id", "unique", 3),
            ("code", "unique", 2),
            ("id", "relationships", 8),
            ("code", "relationships", 8),
        ]
    )
    assert not any("number" in columns for columns in inputs_of(report_df))


def test_streaming_merge_ranks_only_lines_with_duplicate_keys(
    spark, raw, warehouse, monkeypatch
):
    first_batch = [
        item(1, 1, day(2)),
        item(-2, 1, day(2)),
        item(-2, 2, day(2)),
        item(3, 1, day(2)),
        item(3, 99, day(2)),
    ]
    second_batch = [
        item(1, 3, day(9)),
        item(4, 3, day(9)),
        item(5, None, day(9)),
        item(None, 3, day(9)),
    ]
    ranked_ids = []
    original_rank = LatestLineFact._beating_stored_rows

    def spy_rank(job, items):
        ranked_ids.append(values(items, "order_item_id"))
        return original_rank(job, items)

    monkeypatch.setattr(LatestLineFact, "_beating_stored_rows", spy_rank)
    job = LatestLineFact(
        warehouse, get_latest_headers(raw[ORDERS]), backfill_dimensions(raw, warehouse)
    )
    replay(
        make_deliveries(spark, order_items=first_batch + second_batch),
        [ORDER_ITEMS],
        job,
    )
    assert ranked_ids == [[-2, -2, 3], [1]]
    assert to_multiset(job.table.read(), "order_item_id", "order_id") == Counter(
        [(1, 3), (-2, 2), (3, 1), (4, 3)]
    )
    assert to_multiset(
        warehouse.quarantine("fact_sales").read(), "order_item_id", "reason"
    ) == Counter([(3, "unknown_order"), (5, "unknown_order"), (None, "null_id")])


def test_daily_summary_does_not_shuffle_per_order_aggregates(
    raw, warehouse, shuffles_of_writes
):
    fact_df = fact_loads.rebuild_fact(
        warehouse, raw[ORDER_ITEMS], raw[ORDERS], build_full_dimensions(raw), day(9)
    )
    summary = warehouse.table("marts", "daily_sales")
    update_daily_summary(summary, warehouse.fact)
    assert to_multiset(summary.read()) == to_multiset(
        sales_by(fact_df, "order_date_key", "department_id")
    )
    _, shuffles = shuffles_of_writes[-1]
    assert shuffles and not any("order_id" in columns for columns in shuffles)


def test_candidate_count_does_not_shuffle_per_order_rows(
    spark, warehouse, shuffles_of_writes
):
    raw = make_deliveries(
        spark,
        orders=[
            make_order(order_id, day(1), day(2)) for order_id in (-1, 0, 7, 7, 8, None)
        ],
        order_items=[
            item(item_id, order_id, day(2))
            for item_id, order_id in enumerate((-1, 1, 7, 7, 7, 8, None))
        ],
    )
    load = fact_loads.load_fact(
        warehouse, raw[ORDER_ITEMS], raw[ORDERS], build_full_dimensions(raw), day(2)
    )
    fact_loads.log_load(warehouse, load, raw)
    assert to_multiset(
        fact_loads.read_load_log(warehouse), "candidate_count", "taken_count"
    ) == Counter([(8, 8)])
    _, shuffles = shuffles_of_writes[-1]
    assert shuffles and not any(
        columns & {"order_id", "order_item_order_id"} for columns in shuffles
    )


def test_backfill_compares_only_extract_rows_with_duplicate_ids(
    spark, warehouse, monkeypatch
):
    first_batch = [
        make_customer(1, day(2)),
        make_customer(2, day(2)),
        make_customer(2, day(2)),
        make_customer(None, day(2)),
    ]
    second_batch = [
        make_customer(1, day(9), state="ZR"),
        make_customer(1, day(9), state="XV"),
        make_customer(2, day(9), state="ZR"),
    ]
    compared_rows = []
    original_state_ranges = scd2._state_ranges

    def spy_state_ranges(extracts, tracking):
        compared_rows.append(to_multiset(extracts, "customer_id", "run_ts"))
        return original_state_ranges(extracts, tracking)

    monkeypatch.setattr(scd2, "_state_ranges", spy_state_ranges)
    stored_df = backfill_dimensions(
        make_deliveries(spark, customers=first_batch + second_batch),
        warehouse,
        [CUSTOMERS],
    )[CUSTOMERS]
    assert compared_rows == [{(2, day(2)): 2, (1, day(9)): 2}]
    assert to_multiset(
        stored_df, "customer_id", "customer_state", "valid_to"
    ) == Counter([(1, "QB", None), (2, "QB", day(9)), (2, "ZR", None)])
