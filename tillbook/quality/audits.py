"""Audits beyond the declared rules: they explain lost, doubled or mispriced sales."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillbook.functions.measures import SALES_TOTALS, sum_or_zero
from tillbook.model import CATALOGUE, CUSTOMERS, FOREIGN_KEYS, PRODUCTS, Entity, Master
from tillbook.operators.checks import find_orphans
from tillbook.operators.relational import aggregate, join_summary, union_all
from tillbook.plans.dimensions import Dimensions, get_scd2_config
from tillbook.plans.fact import order_lines
from tillbook.session import materialize


def check_source_integrity(staged: Mapping[Entity, DataFrame]) -> DataFrame:
    """For each natural-key relationship, how many child rows name no parent or one that does not exist."""

    def check(child: Entity, column: str, parent: Entity) -> DataFrame:
        named = aggregate(staged[child], [f"{column} AS id"], copies="count(*)")
        existing = (
            staged[parent].selectExpr(f"{parent.key} AS id", "true AS found").distinct()
        )
        is_orphan = "id IS NOT NULL AND found IS NULL"
        return named.join(existing, "id", "left").selectExpr(
            f"'{child.name}_{parent.name}' AS relationship",
            "coalesce(sum(copies), 0) AS child_rows",
            "coalesce(sum(copies) FILTER (WHERE id IS NULL), 0) AS null_references",
            f"coalesce(sum(copies) FILTER (WHERE {is_orphan}), 0) AS orphans",
            f"count_if({is_orphan}) AS missing_ids",
        )

    return union_all(check(*foreign_key) for foreign_key in FOREIGN_KEYS)


def find_orphan_keys(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """The fact's surrogate keys that their dimension lacks, with the number of rows that hold each.

    All key columns are checked in one pass over the fact.
    """

    def labelled(master: Master) -> str:
        return f"struct('{master.surrogate_key}' AS column_name, {master.surrogate_key} AS key_value)"

    used = fact.selectExpr(
        f"explode(array({', '.join(map(labelled, dimensions))})) AS key"
    )
    known = union_all(
        versions.selectExpr(f"{labelled(master)} AS key")
        for master, versions in dimensions.items()
    )
    return find_orphans(
        used.filter("key.key_value IS NOT NULL"), "key", known, "key"
    ).select("key.*", "row_count")


def summarize_unmatched_sales(fact: DataFrame) -> DataFrame:
    """Why fact rows lack a surrogate key, and the sales at stake, by key and root cause.

    Down the catalogue only the first missing key is blamed: an unknown product has no category to find.
    """

    def cause(master: Master, reached: str = "true") -> str:
        return f"""
            '{master.surrogate_key}',
            CASE WHEN {master.surrogate_key} IS NOT NULL OR NOT ({reached}) THEN NULL
                 WHEN order_date IS NULL THEN 'undated'
                 WHEN {master.key} IS NULL THEN 'null_id'
                 ELSE 'no_version' END"""

    causes = [cause(CUSTOMERS), cause(PRODUCTS)]
    causes += (
        cause(parent, f"{child.surrogate_key} IS NOT NULL")
        for child, parent in pairwise(CATALOGUE)
    )
    blamed = fact.selectExpr(
        "*", f"stack({len(causes)}, {', '.join(causes)}) AS (column_name, cause)"
    )
    return aggregate(
        blamed.filter("cause IS NOT NULL"), ["column_name", "cause"], **SALES_TOTALS
    )


def find_rejected_extract_rows(extracts: DataFrame, master: Master) -> DataFrame:
    """The rows, without secrets, that history capture sets aside: null ids and ids whose rows disagree."""
    state = get_scd2_config(master).state
    verdicts = aggregate(
        extracts, [master.key, "run_ts"], disagree=f"min({state}) != max({state})"
    )
    rows = extracts.select(master.key, *master.tracked, "run_ts")
    judged = join_summary(
        rows, verdicts.filter("disagree"), [master.key, "run_ts"], "left"
    )
    return judged.filter(f"disagree OR {master.key} IS NULL").select(*rows.columns)


def summarize_extract_rejects(offending: DataFrame, master: Master) -> DataFrame:
    """Sum up offending rows by extract and id."""
    variants = aggregate(offending, offending.columns, copies="count(*)")
    rejects = aggregate(
        variants,
        ["run_ts", f"{master.key} AS id_value"],
        reason=f"IF({master.key} IS NULL, 'null_id', 'disagreeing_rows')",
        row_count="sum(copies)",
        variant_count="count(*)",
    )
    return rejects.selectExpr(f"'{master.raw_name}' AS table_name", "*")


def reconcile_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per delivery of lines, the rows and net that the fact drops for lack of an order or gains from repeats.

    The fact's side is counted from its own join, so that raw - dropped + extra = fact is a real check.
    """
    delivered = aggregate(
        items,
        ["run_ts", "order_item_order_id AS order_id"],
        line_count="count(*)",
        net="sum(order_item_subtotal)",
    )
    headers = aggregate(orders, ["order_id"], headers="count(*)")
    weights = {
        "raw": "1",
        "dropped": "IF(headers IS NULL, 1, 0)",
        "extra": "coalesce(headers - 1, 0)",
    }
    expected = aggregate(
        delivered.join(headers, "order_id", "left"),
        ["run_ts"],
        **{
            f"{kind}_rows": f"sum(line_count * {weight})"
            for kind, weight in weights.items()
        },
        **{
            f"{kind}_net": sum_or_zero(f"net * {weight}")
            for kind, weight in weights.items()
        },
    )
    fact = order_lines(items, orders, {})
    built = aggregate(
        fact, ["run_ts"], fact_rows="count(*)", fact_net=sum_or_zero("net_sales_amount")
    )
    return expected.join(built, "run_ts", "left").selectExpr(
        "run_ts",
        *(f"{kind}_rows" for kind in weights),
        "coalesce(fact_rows, 0) AS fact_rows",
        *(f"{kind}_net" for kind in weights),
        "coalesce(fact_net, 0) AS fact_net",
    )


def find_price_mismatches(fact: DataFrame) -> DataFrame:
    """The product versions that were sold at another price than the catalogue's at the time."""
    differs = "unit_price != current_product_price"
    versions = aggregate(
        fact.filter("unit_price IS NOT NULL AND current_product_price IS NOT NULL"),
        ["product_id", "product_key", "current_product_price"],
        compared_lines="count(*)",
        mismatched_lines=f"count_if({differs})",
        first_order_date=f"min(order_date) FILTER (WHERE {differs})",
        last_order_date=f"max(order_date) FILTER (WHERE {differs})",
        amount_difference=sum_or_zero(
            "quantity * (unit_price - current_product_price)"
        ),
    )
    return versions.filter("mismatched_lines > 0")


def measure_arrival_lateness(orders: DataFrame) -> DataFrame:
    """Per delivery, how far its orders lie behind the latest order date of the deliveries before it."""
    earlier_runs = (
        "OVER (ORDER BY run_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    latest_per_run = aggregate(orders, ["run_ts"], latest="max(order_date)")
    # One row per run. Stored, its size is known, so the orders are not shuffled by their few run times.
    marks = materialize(
        latest_per_run.selectExpr("run_ts", f"max(latest) {earlier_runs} AS mark")
    )
    lateness = """
        CASE WHEN order_date IS NULL THEN 'undated'
             WHEN mark IS NULL OR order_date > mark THEN 'on_time'
             WHEN order_date >= mark - INTERVAL 7 DAYS THEN 'within_7_days'
             WHEN order_date >= mark - INTERVAL 30 DAYS THEN 'within_30_days'
             ELSE 'older' END"""
    return aggregate(
        orders.join(marks, "run_ts").withColumn("lateness", expr(lateness)),
        ["run_ts", "lateness", "mark"],
        row_count="count(*)",
        order_count="count(DISTINCT order_id)",
        earliest_order_date="min(order_date)",
    )
