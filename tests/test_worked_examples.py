"""Test reports and audits against hand-computed results for a small retail dataset.

There are three runs, on 10 January, 10 February and 10 March 2024.

- Product 1 costs 10, then 12, then 10 again, and moves from category 1 to 2 and back. Product 2 never changes.
- Category 1 is in department 1 until the third run moves it to 2. Category 2 is always in department 2.
- Customer 1 changes address in the second run. Customer 2 first appears in that run, with customer 1's email.
- Order 3 arrives one run late, order 4 is duplicated, order 5 has a null date, and line 7 has no matching order.
"""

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
from tillbook.catalog import all_queries
from tillbook.model import ENTITIES

JAN, FEB, MAR = (day(10, month) for month in (1, 2, 3))
ALWAYS = datetime(1900, 1, 1)

SHOP = {
    "orders": [
        make_order(1, day(5), JAN),
        make_order(2, day(8), JAN, customer=2),
        make_order(3, day(6), FEB),
        make_order(4, day(12, 2), MAR),
        make_order(4, day(12, 2), MAR),
        make_order(5, None, MAR),
        make_order(6, day(1, 3), MAR, customer=3),
    ],
    "order_items": [
        item(1, 1, JAN, subtotal="1.00"),
        item(2, 2, JAN, product=2, subtotal="2.00"),
        item(3, 3, FEB, quantity=3, subtotal="4.00"),
        item(4, 4, MAR, subtotal="8.00"),
        item(5, 5, MAR, subtotal="32.00"),
        item(1, 6, MAR, product=9, subtotal="64.00"),
        item(7, 99, MAR, subtotal="128.00"),
    ],
    "customers": [
        make_customer(1, JAN),
        make_customer(1, FEB, state="ZR"),
        (2, *make_customer(1, FEB, state="XD")[1:]),
    ],
    "products": [
        product(1, JAN),
        product(1, FEB, category=2, price="12.00"),
        product(1, MAR),
        product(2, JAN),
    ],
    "categories": [(1, 1, "Pots", JAN), (2, 2, "Gifts", JAN), (1, 2, "Pots", MAR)],
    "departments": [(1, "Kitchen", JAN), (2, "Seasonal", JAN)],
}

# Maps each query name to (columns to compare, expected rows).
EXPECTED = {
    "product_category_movement": (
        "*",
        [(1, FEB, "Kettle 1", 1, 2), (1, MAR, "Kettle 1", 2, 1)],
    ),
    "product_hierarchy_history": (
        "product_id valid_from valid_to category_name department_name",
        [
            (1, ALWAYS, FEB, "Pots", "Kitchen"),
            (1, FEB, MAR, "Gifts", "Seasonal"),
            (1, MAR, None, "Pots", "Seasonal"),
            (2, ALWAYS, MAR, "Pots", "Kitchen"),
            (2, MAR, None, "Pots", "Seasonal"),
        ],
    ),
    "history_churn": (
        "*",
        [
            ("snap_customers", JAN, 1, 0, 1, None),
            ("snap_customers", FEB, 1, 1, 2, 1.0),
            ("snap_products", JAN, 2, 0, 2, None),
            ("snap_products", FEB, 0, 1, 2, 0.5),
            ("snap_products", MAR, 0, 1, 2, 0.5),
            ("snap_categories", JAN, 2, 0, 2, None),
            ("snap_categories", MAR, 0, 1, 2, 0.5),
            ("snap_departments", JAN, 2, 0, 2, None),
        ],
    ),
    "customer_cohorts": (
        "*",
        [
            (date(2024, 1, 1), 0, 2, 2, 7, 1.0),
            (date(2024, 1, 1), 1, 2, 1, 16, 0.5),
            (date(2024, 3, 1), 0, 1, 1, 64, 1.0),
        ],
    ),
    "sales_restatement": (
        "*",
        [
            (1, 2, 3, 3, 5, 50, 7, 43),
            (2, 2, 2, 1, 2, 20, 16, 4),
            (None, 2, 1, 1, 1, 10, 32, -22),
        ]
        + [(None, None, 1, 1, 1, 10, 64, -54)],
    ),
    "price_period_sales": (
        "*",
        [
            (1, ALWAYS, FEB, 10, None, 2, 4, 5),
            (1, FEB, MAR, 12, 10, 2, 2, 16),
            (1, MAR, None, 10, 12, 0, 0, 0),
            (2, ALWAYS, None, 10, None, 1, 1, 2),
        ],
    ),
    "sales_by_household": (
        "household_id buying_accounts order_count net",
        [(1, 2, 5, 55), (3, 1, 1, 64)],
    ),
    "fact_load_log": (
        "*",
        [
            (JAN, None, 2, 2, 0, 2, day(8)),
            (FEB, day(8), 3, 0, 0, 2, day(8)),
            (MAR, day(8), 7, 3, 1, 4, day(1, 3)),
        ],
    ),
    "fact_drift": (
        "*",
        [
            (1, "row_count", 1, 2, 1),
            (2, "values", 1, 1, 0),
            (3, "missing", 0, 1, 4),
            (5, "missing", 0, 1, 32),
        ],
    ),
    "dq_sales_reconciliation": (
        "*",
        [
            (JAN, 2, 0, 0, 2, 3, 0, 0, 3),
            (FEB, 1, 0, 0, 1, 4, 0, 0, 4),
            (MAR, 4, 1, 1, 4, 232, 128, 8, 112),
        ],
    ),
    "late_arrival_profile": (
        "*",
        [
            (JAN, "on_time", None, 2, 2, day(5)),
            (FEB, "within_7_days", day(8), 1, 1, day(6)),
            (MAR, "on_time", day(8), 3, 2, day(12, 2)),
            (MAR, "undated", day(8), 1, 1, None),
        ],
    ),
    "dq_unmatched_sales": (
        "column_name cause line_count net",
        [
            ("customer_key", "undated", 1, 32),
            ("customer_key", "no_version", 1, 64),
            ("product_key", "undated", 1, 32),
            ("product_key", "no_version", 1, 64),
        ],
    ),
    "extract_withdrawal": (
        "order_item_id customer_state current_product_price category_name department_name net_sales_amount",
        [
            (2, None, 10, "Pots", "Kitchen", 2),
            (4, "QB", 10, "Pots", "Kitchen", 8),
            (4, "QB", 10, "Pots", "Kitchen", 8),
        ],
    ),
}


@pytest.fixture(scope="module")
def run_query(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("small_shop")
    raw = make_deliveries(spark, **SHOP)
    for entity in ENTITIES:
        raw[entity].coalesce(1).write.parquet(f"{data_dir}/{entity.raw_name}.parquet")
    return lambda name: all_queries()[name](spark, str(data_dir))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(run_query, name):
    columns, expected_rows = EXPECTED[name]
    assert to_multiset(run_query(name), *columns.split()) == Counter(expected_rows)


def test_daily_revenue_calendar_fills_gaps_and_computes_rolling_sums(run_query):
    metrics_by_date = {
        row[0]: row[1:] for row in run_query("daily_revenue_calendar").collect()
    }
    assert (min(metrics_by_date), max(metrics_by_date), len(metrics_by_date)) == (
        date(2024, 1, 5),
        date(2024, 3, 1),
        57,
    )
    assert metrics_by_date[date(2024, 1, 8)] == (1, 2, 7, 7, None)
    assert metrics_by_date[date(2024, 1, 12)] == (0, 0, 6, 7, None)
    assert metrics_by_date[date(2024, 2, 1)] == (0, 0, 0, 0, None)
    assert metrics_by_date[date(2024, 2, 12)] == (1, 16, 16, 16, None)
