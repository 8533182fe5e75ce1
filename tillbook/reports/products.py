"""Reports on the product hierarchy and catalogue prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillbook.functions.measures import SALES_TOTALS, safe_divide, total
from tillbook.model import CATEGORIES, PRODUCTS
from tillbook.operators.cooccurrence import find_frequent_pairs
from tillbook.operators.relational import aggregate, join_summary, union_all
from tillbook.operators.temporal import (
    get_current_versions,
    merge_consecutive_versions,
    point_in_time_join,
)
from tillbook.plans.dimensions import Dimensions
from tillbook.reports.sales import ORDER_YEAR, sales_by
from tillbook.session import materialize


def aggregate_product_sales(lines: DataFrame) -> DataFrame:
    """Aggregate sales by product id and name, for order lines coming directly from the product join.

    That join is skewed: a best seller's lines land in one task, which would need all its order ids to count them.
    Repartitioning by order and product lets each task compute a partial count, so only subtotals are merged.
    """
    return sales_by(
        lines.repartition("order_id", "product_id"), "product_id", "product_name"
    )


def build_hierarchy_rollup(fact: DataFrame) -> DataFrame:
    """Roll up sales by order-time product, category and department, plus a grand total; ``grain`` gives the level.

    Each order is counted only on its first line in each group. This makes order counts additive like the other
    measures, so the rollup runs over one row per product instead of four copies of every line.
    """
    levels = ["department_id", "category_id", "product_id"]
    grains = ["total", "department", "category", "product"]
    order_window = f"OVER (PARTITION BY order_id ORDER BY {', '.join(levels)})"
    boundary_exprs = [
        f"row_number() {order_window} = 1",
        *(f"NOT {level} <=> lag({level}) {order_window}" for level in levels),
    ]
    first_line_flags = (
        f"{' OR '.join(boundary_exprs[:depth])} AS opens_{name}"
        for depth, name in enumerate(grains, 1)
    )
    additive_measures = {
        name: expression
        for name, expression in SALES_TOTALS.items()
        if name != "order_count"
    }
    order_count_measures = {
        f"{name}_orders": f"count(order_id) FILTER (WHERE opens_{name})"
        for name in grains
    }
    product_sales = aggregate(
        fact.selectExpr("*", *first_line_flags),
        levels,
        **additive_measures,
        **order_count_measures,
    )

    # A rollup over empty input has no grand total row, so add a zero-count placeholder to guarantee one.
    placeholder_row = fact.sparkSession.sql(
        "SELECT 0L AS line_count, 0L AS total_orders"
    )
    grain_expr = """
        CASE WHEN grouping(department_id) = 1 THEN 'total'
             WHEN grouping(category_id) = 1 THEN 'department'
             WHEN grouping(product_id) = 1 THEN 'category'
             ELSE 'product' END"""
    sum_exprs = {
        name: f"CAST(sum({name}) AS {data_type})"
        for name, data_type in product_sales.dtypes
        if name not in levels
    }
    agg_columns = [
        expr(f"{expression} AS {name}")
        for name, expression in {"grain": grain_expr, **sum_exprs}.items()
    ]
    rolled_up = (
        union_all([product_sales, placeholder_row])
        .rollup(*levels)
        .agg(*agg_columns)
        .filter("line_count > 0 OR grain = 'total'")
    )
    order_count_cases = " ".join(f"WHEN '{name}' THEN {name}_orders" for name in grains)
    with_order_count = rolled_up.withColumn(
        "order_count", expr(f"CASE grain {order_count_cases} END")
    )
    return with_order_count.select("grain", *levels, *SALES_TOTALS)


def restate_department_sales(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Aggregate sales by the product's department at order time and its current department."""
    current_categories = get_current_versions(dimensions[CATEGORIES]).selectExpr(
        "category_id", "department_id AS department_id_now"
    )
    current_products = get_current_versions(dimensions[PRODUCTS]).select(
        "product_id", "category_id"
    )
    current_hierarchy = join_summary(
        current_products, current_categories, ["category_id"]
    ).drop("category_id")
    restated = join_summary(fact, current_hierarchy, ["product_id"], "left")
    return sales_by(
        restated, "department_id AS department_id_then", "department_id_now"
    )


def rank_top_products(fact: DataFrame, how_many: int = 10) -> DataFrame:
    """Return the top products by net sales per year and order-time category, breaking ties by lowest product id.

    The category total is ranked in the same window as its products and sorts first. This lets Spark keep only each
    task's top rows before the shuffle, so a very large category is never sent to a single task in full.
    """
    category_keys = ["order_year", "category_id"]
    valid_lines = fact.filter(
        "category_id IS NOT NULL AND net_sales_amount IS NOT NULL"
    ).selectExpr("*", ORDER_YEAR)
    product_sales = aggregate(
        valid_lines,
        [*category_keys, "product_id"],
        line_count="count(*)",
        net="sum(net_sales_amount)",
    )
    totals = product_sales.groupingSets(
        [category_keys, [*category_keys, "product_id"]], *category_keys, "product_id"
    ).agg(
        expr("grouping(product_id) AS is_category"),
        expr("sum(line_count) AS line_count"),
        expr(f"{total('net')} AS net"),
    )
    rank_window = "OVER (PARTITION BY order_year, category_id ORDER BY is_category DESC, net DESC, product_id)"
    top_ranked = totals.selectExpr("*", f"row_number() {rank_window} AS place").filter(
        f"place <= {how_many + 1}"
    )
    return top_ranked.selectExpr(
        *category_keys,
        "place - 1 AS sales_rank",
        "product_id",
        "line_count",
        "net",
        f"first(net) {rank_window} AS category_net",
    ).filter("sales_rank > 0")


def price_period_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return each period in which a product's catalogue price was unchanged, with the sales for that period."""
    periods = merge_consecutive_versions(
        products, "product_id", ["product_price"]
    ).selectExpr(
        "product_id",
        "valid_from",
        "valid_to",
        "product_price",
        "previous.product_price AS previous_price",
    )
    periods = materialize(periods)
    period_sales = aggregate(
        point_in_time_join(lines, periods, "product_id", "order_date", ["valid_from"]),
        ["product_id", "valid_from"],
        **{name: SALES_TOTALS[name] for name in ("line_count", "quantity", "net")},
    )
    return periods.join(period_sales, ["product_id", "valid_from"], "left").fillna(
        0, ["line_count", "quantity", "net"]
    )


def find_frequent_product_pairs(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    baskets = items.selectExpr(
        "order_item_order_id AS basket", "order_item_product_id AS item"
    ).dropna()
    basket_items = materialize(baskets.distinct())
    pairs = find_frequent_pairs(basket_items, min_orders)
    return pairs.withColumn(
        "all_orders", basket_items.selectExpr("count(DISTINCT basket)").scalar()
    ).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "shared AS pair_orders",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
        f"{safe_divide('double(shared) * all_orders', 'double(baskets_a) * baskets_b')} AS lift",
    )
