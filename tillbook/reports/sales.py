"""Sales aggregations by any order-time attribute of the fact table, and over time.

Window functions here run after aggregation, on one row per month or day, so their input is bounded by the date range.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, expr

from tillbook.functions.measures import SALES_TOTALS, safe_divide, sum_or_zero
from tillbook.functions.times import truncate_to_month
from tillbook.model import CUSTOMERS, PRODUCTS, Master
from tillbook.operators.key_filter import build_key_bitmasks
from tillbook.operators.relational import aggregate, union_all
from tillbook.plans.dimensions import Dimensions
from tillbook.plans.fact import (
    attach_versions,
    with_sort_merge_hints,
    select_order_headers,
    order_lines,
)

ORDER_MONTH = f"{truncate_to_month('order_date_key')} AS order_month"
ORDER_YEAR = "year(order_date_key) AS order_year"
GRAINS = ("week", "month", "quarter", "year")


def sales_by(
    fact: DataFrame, *group_by: str, rescan: bool = False, **distinct_counts: str
) -> DataFrame:
    """Aggregate line count, order count, quantity, gross, net and discount by the given columns or SQL expressions.

    ``distinct_counts`` maps output column names to the id columns whose distinct values are counted. Use ``rescan``
    for large groups in a persisted fact table: ids are counted with bitmasks in a separate scan, which avoids
    shuffling partial sums with every id.
    """
    measures = {
        **{name: f"count(DISTINCT {key})" for name, key in distinct_counts.items()},
        **SALES_TOTALS,
    }
    if not rescan:
        return aggregate(fact, group_by, **measures)
    distinct_counts["order_count"] = "order_id"
    additive_totals = aggregate(
        fact,
        group_by,
        **{
            name: expression
            for name, expression in measures.items()
            if name not in distinct_counts
        },
    )
    partial_counts = (
        build_key_bitmasks(fact, key, group_by).withColumn(name, bit_count("mask"))
        for name, key in distinct_counts.items()
    )
    merge_exprs = {
        name: f"coalesce(sum({name}), 0)" if name in distinct_counts else f"max({name})"
        for name in measures
    }
    return aggregate(
        union_all([additive_totals, *partial_counts]),
        [f"`{name}`" for name in additive_totals.columns[: len(group_by)]],
        **merge_exprs,
    )


def attach_attributes(
    fact: DataFrame, dimension: DataFrame, master: Master, *attributes: str
) -> DataFrame:
    """Join the dimension on its surrogate key to add order-time attributes that are not in the fact table."""
    return fact.join(
        dimension.select(master.surrogate_key, *attributes),
        master.surrogate_key,
        "left",
    )


def build_enriched_lines(
    items: DataFrame,
    orders: DataFrame,
    dimensions: Dimensions,
    attributes: Mapping[Master, Sequence[str]],
) -> DataFrame:
    """Return order lines enriched with customer and product ``attributes``, looked up by surrogate key.

    Customers are joined to the order headers, and products to each line for each distinct date of its order. The two
    results are joined last, so neither side's text columns are carried through the other's joins.
    """
    dimensions = with_sort_merge_hints(dimensions)

    def join_dimension(df: DataFrame, master: Master) -> DataFrame:
        with_surrogate_key = attach_versions(df, dimensions, [master]).select(
            *df.columns, master.surrogate_key
        )
        return attach_attributes(
            with_surrogate_key, dimensions[master], master, *attributes[master]
        )

    dated_lines = order_lines(
        items, orders.dropDuplicates(["order_id", "order_date"]), {}
    )
    lines = join_dimension(dated_lines.drop("order_status", "customer_id"), PRODUCTS)
    headers = join_dimension(
        select_order_headers(orders), CUSTOMERS
    ).withColumnsRenamed({"order_id": "header_id", "order_date": "at"})
    return lines.join(headers, expr("order_id = header_id AND order_date <=> at")).drop(
        "header_id", "at"
    )


def compute_status_shares(fact: DataFrame) -> DataFrame:
    """Aggregate sales by month and order status, with each status's share of monthly net sales."""
    share_expr = safe_divide("net", "sum(net) OVER (PARTITION BY order_month)")
    return sales_by(fact, ORDER_MONTH, "order_status").selectExpr(
        "*", f"{share_expr} AS net_share"
    )


def compute_sales_trend(
    fact: DataFrame, grain: str = "month", rescan: bool = False
) -> DataFrame:
    """Compute sales per ``order_<grain>`` period, the change from the previous period with sales, and running net.

    Lines with a null order date are grouped in a separate row that is excluded from the change and running total.
    """
    if grain not in GRAINS:
        raise ValueError(f"Unknown grain {grain!r}; choose from {GRAINS}.")
    period_column = f"order_{grain}"
    period_window = (
        f"OVER (PARTITION BY {period_column} IS NULL ORDER BY {period_column})"
    )
    return sales_by(
        fact, f"trunc(order_date_key, '{grain}') AS {period_column}", rescan=rescan
    ).selectExpr(
        "*",
        f"net - lag(net) {period_window} AS net_change",
        f"IF({period_column} IS NULL, NULL, sum(coalesce(net, 0)) {period_window}) AS running_net",
    )


def daily_revenue(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute net sales per calendar day, with rolling seven-day, month-to-date and same-weekday prior-year metrics."""
    daily_sales = aggregate(
        fact,
        ["order_date_key"],
        order_count=SALES_TOTALS["order_count"],
        net=sum_or_zero("net_sales_amount"),
    )
    gap_filled_sales = calendar.join(daily_sales, "order_date_key", "left").selectExpr(
        "order_date_key",
        "coalesce(order_count, 0) AS order_count",
        "coalesce(net, 0) AS net",
    )
    return gap_filled_sales.selectExpr(
        "*",
        "sum(net) OVER (ORDER BY order_date_key ROWS 6 PRECEDING) AS net_7_days",
        f"sum(net) OVER (PARTITION BY {truncate_to_month('order_date_key')} ORDER BY order_date_key) AS net_month_to_date",
        "lag(net, 364) OVER (ORDER BY order_date_key) AS net_year_before",
    )
