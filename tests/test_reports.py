"""Test report options and edge cases not covered by the SQL comparison tests."""

from collections import Counter
from datetime import date, datetime

import pytest

from tests.support import (
    to_multiset,
    make_customer,
    day,
    make_deliveries,
    item,
    make_order,
    product,
)
from tillbook.model import CATEGORIES, CUSTOMERS, ORDERS, PRODUCTS
from tillbook.plans.dimensions import calendar
from tillbook.plans.fact import build_sales_lines
from tillbook.reports.customers import build_segment_history
from tillbook.reports.products import build_hierarchy_rollup, rank_top_products
from tillbook.reports.sales import daily_revenue, compute_sales_trend


@pytest.fixture
def fact(spark):
    sales = [
        (day(5, 1), "10.00"),
        (day(5, 3), "10.00"),
        (day(5, 8), "7.00"),
        (None, "99.00"),
    ]
    raw = make_deliveries(
        spark,
        orders=[
            make_order(i, order_date, day(1)) for i, (order_date, _) in enumerate(sales)
        ],
        order_items=[
            item(i, i, day(1), product=i, subtotal=net)
            for i, (_, net) in enumerate(sales)
        ],
        customers=[make_customer(1, day(1))],
        products=[product(i, day(1)) for i in range(len(sales))],
    )
    return build_sales_lines(raw, CUSTOMERS, PRODUCTS, CATEGORIES)


def test_quarterly_trend_skips_quarters_without_sales(fact):
    assert to_multiset(
        compute_sales_trend(fact, "quarter"),
        "order_quarter",
        "net",
        "net_change",
        "running_net",
    ) == Counter(
        [
            (date(2024, 1, 1), 20, None, 20),
            (date(2024, 7, 1), 7, -13, 27),
            (None, 99, None, None),
        ]
    )
    with pytest.raises(ValueError, match="fortnight"):
        compute_sales_trend(fact, "fortnight")


def test_top_n_limit_does_not_affect_category_total(fact):
    assert to_multiset(
        rank_top_products(fact, how_many=1), "sales_rank", "product_id", "category_net"
    ) == {(1, 0, 27): 1}


def test_segment_history_supports_custom_segment_column(fact):
    segments_df = build_segment_history(fact, "customer_city")
    assert to_multiset(segments_df, "order_year", "segment", "line_count") == Counter(
        [(2024, "Oakmere", 3), (None, None, 1)]
    )


def test_rollup_returns_grand_total_for_empty_input(fact):
    assert to_multiset(
        build_hierarchy_rollup(fact.filter("quantity < 0")),
        "grain",
        "line_count",
        "net",
    ) == {("total", 0, None): 1}


def test_year_over_year_comparison_uses_same_weekday(spark):
    orders = [
        make_order(1, datetime(2023, 1, 6), day(9)),
        make_order(2, day(5), day(9)),
    ]
    raw = make_deliveries(spark, orders=orders, order_items=[item(1, 1, day(9))])
    yoy_df = daily_revenue(build_sales_lines(raw), calendar(raw[ORDERS])).filter(
        "net_year_before IS NOT NULL"
    )
    assert to_multiset(yoy_df, "order_date_key", "net", "net_year_before") == {
        (date(2024, 1, 5), 0, 10): 1
    }
