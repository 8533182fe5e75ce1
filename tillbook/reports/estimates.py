"""Approximate dashboard metrics using mergeable sketches, so tasks shuffle bounded-size summaries instead of rows."""

from pyspark.sql import DataFrame

from tillbook.functions.measures import total
from tillbook.operators.relational import aggregate
from tillbook.reports.sales import ORDER_MONTH

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Pre-merge sketches in this many groups so that no single task has to merge a sketch from every other task.
MERGE_GROUPS = 256


def estimate_distinct_buyers(fact: DataFrame) -> DataFrame:
    """Estimate distinct buyers per department and month, and per department over all months (null month)."""
    monthly_sketches = aggregate(
        fact.filter("customer_id IS NOT NULL AND department_id IS NOT NULL"),
        ["department_id", ORDER_MONTH],
        line_count="count(*)",
        buyers=f"hll_sketch_agg(customer_id, {HLL_PRECISION})",
    )
    with_all_time = monthly_sketches.selectExpr(
        "department_id",
        "explode(array(order_month, NULL)) AS order_month",
        "line_count",
        "buyers",
    )
    return aggregate(
        with_all_time,
        ["department_id", "order_month"],
        line_count="sum(line_count)",
        buyer_estimate="hll_sketch_estimate(hll_union_agg(buyers))",
    )


def estimate_order_value_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value for each month."""
    valid_lines = fact.filter("order_date IS NOT NULL AND net_sales_amount IS NOT NULL")
    monthly_quantiles = aggregate(
        aggregate(
            valid_lines,
            [ORDER_MONTH, "order_id"],
            order_value=total("net_sales_amount"),
        ),
        ["order_month"],
        order_count="count(*)",
        quantiles=f"percentile_approx(order_value, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
    )
    return monthly_quantiles.selectExpr(
        "order_month",
        "order_count",
        "quantiles[0] AS p50",
        "quantiles[1] AS p90",
        "quantiles[2] AS p99",
    )


def estimate_best_sellers(items: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every product whose share of order lines exceeds ``min_share``, and none below half that share.

    A frequent-items sketch that tracks m products overcounts by at most 3.5 / m of all lines. With
    m = 16 / ``min_share``, the error is below 0.25 * ``min_share``, so a threshold of 0.75 * ``min_share`` is safe.
    """
    max_items_tracked = int(16 / min_share)
    top_k = int(2 / min_share)
    lines = items.filter("order_item_product_id IS NOT NULL").selectExpr(
        "order_item_product_id AS product_id",
        f"spark_partition_id() % {MERGE_GROUPS} AS merge_group",
    )
    partial_sketches = aggregate(
        lines,
        ["merge_group"],
        sketch=f"approx_top_k_accumulate(product_id, {max_items_tracked})",
        line_count="count(*)",
    )
    # Group by a constant so that a task with an empty partition does not try to combine zero sketches.
    merged_sketch = aggregate(
        partial_sketches,
        ["'all' AS scope"],
        sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
        total_lines="sum(line_count)",
    )
    top_k_expr = (
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (product_id, line_estimate)"
    )
    return merged_sketch.selectExpr(top_k_expr, "total_lines").filter(
        f"line_estimate > {0.75 * min_share} * total_lines"
    )
