"""Test that physical plans use the join strategies and optimizations needed for large inputs."""

import re

import pytest

from tests.support import day, settings_of
from tillbook.model import CATALOGUE, MASTERS, ORDER_ITEMS, ORDERS
from tillbook.operators.checks import NotNull, Unique, run_rules
from tillbook.operators.merge import build_incremental_filter
from tillbook.operators.scd2 import Scd2Config, build_history
from tillbook.operators.temporal import point_in_time_join
from tillbook.plans.fact import build_sales_lines
from tillbook.reports.queries import revenue_trend, top_products_by_category
from tillbook.sources.deliveries import read_deliveries

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with settings_of(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_fact_uses_only_equi_joins_without_forced_broadcast(spark, messy_shop, plan_of):
    with settings_of(spark, NO_BROADCAST_CONF):
        plan = plan_of(build_sales_lines(read_deliveries(spark, messy_shop), *MASTERS))
    assert plan.count("SortMergeJoin") == 5
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_high_water_mark_filter_is_pushed_down_to_orders_scan(
    spark, messy_shop, plan_of
):
    sales_df = build_sales_lines(read_deliveries(spark, messy_shop), *CATALOGUE)
    plan = plan_of(
        sales_df.filter(build_incremental_filter("order_date", day(8), lookback_days=7))
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(order_date,2024-01-01T00:00\)", plan
    )


def test_report_prunes_unused_tables_and_columns(spark, messy_shop, plan_of):
    plan = plan_of(revenue_trend(spark, messy_shop))
    assert plan.count("FileScan") == 2
    assert not re.search("order_status|order_customer_id|order_item_product_id", plan)


def test_top_products_applies_group_limit_before_shuffle(spark, messy_shop, plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan_of(top_products_by_category(spark, messy_shop)),
    )


def test_rules_share_one_scan_per_table(spark, messy_shop, plan_of):
    raw = read_deliveries(spark, messy_shop)
    tables = {entity.name: raw[entity] for entity in (ORDERS, ORDER_ITEMS)}
    rules = [
        cls(name, column)
        for name in tables
        for column in tables[name].columns
        for cls in (Unique, NotNull)
    ]
    assert plan_of(run_rules(tables, rules)).count("FileScan") == 2


def test_point_in_time_join_splits_skewed_key_without_broadcast(spark, plan_of):
    ts_literal = "TIMESTAMP_NTZ '2024-01-01'"
    events_df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key",
        f"{ts_literal} AS at",
        "md5(string(id)) AS payload",
    )
    extracts_df = spark.range(1000).selectExpr(
        "id AS key", "-id AS price", f"{ts_literal} AS run_ts"
    )
    skew_join_conf = {
        **NO_BROADCAST_CONF,
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings_of(spark, skew_join_conf):
        joined_df = point_in_time_join(
            events_df,
            build_history(extracts_df, Scd2Config("key", ("price",))),
            "key",
            "at",
            ["price"],
        )
        assert all(row.price == -row.key for row in joined_df.collect())
        assert "skew=true" in plan_of(joined_df)
