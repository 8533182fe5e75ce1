"""Reports that group customers by order-time attribute, cohort, value or household."""

from pyspark.sql import DataFrame

from tillbook.functions.measures import SALES_TOTALS, safe_divide, sum_or_zero
from tillbook.functions.text import normalize_text
from tillbook.history.changes import ADDRESS_PARTS
from tillbook.operators.components import connected_components, link_by_shared_values
from tillbook.operators.ranking import with_quantile_scores
from tillbook.operators.relational import aggregate, join_summary
from tillbook.reports.sales import ORDER_MONTH, ORDER_YEAR, sales_by
from tillbook.session import materialize


def filter_attributable_sales(fact: DataFrame) -> DataFrame:
    """Return the order lines with a non-null customer id and order date."""
    return fact.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")


def build_segment_history(
    fact: DataFrame, segment_column: str, rescan: bool = False
) -> DataFrame:
    """Aggregate buyers and sales by year and segment. A customer is counted in every segment they ordered from."""
    group_by = [ORDER_YEAR, f"{segment_column} AS segment"]
    return sales_by(fact, *group_by, rescan=rescan, buyer_count="customer_id")


def compute_cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute retention and net sales by cohort (month of first purchase) and month offset."""
    customer_months = aggregate(
        filter_attributable_sales(fact),
        ["customer_id", ORDER_MONTH],
        net="sum(net_sales_amount)",
    ).selectExpr(
        "*", "min(order_month) OVER (PARTITION BY customer_id) AS cohort_month"
    )
    cohort_activity = aggregate(
        customer_months,
        [
            "cohort_month",
            "int(months_between(order_month, cohort_month)) AS month_offset",
        ],
        buyer_count="count(*)",
        net=sum_or_zero("net"),
    )
    cohort_size_expr = (
        "first(buyer_count) OVER (PARTITION BY cohort_month ORDER BY month_offset)"
    )
    return cohort_activity.selectExpr(
        "cohort_month",
        "month_offset",
        f"{cohort_size_expr} AS cohort_size",
        "buyer_count",
        "net",
        f"{safe_divide('buyer_count', cohort_size_expr)} AS retention",
    )


def compute_rfm_scores(fact: DataFrame) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value (RFM) from 1 to 5, by quintile across all buyers."""
    buyer_metrics = aggregate(
        filter_attributable_sales(fact),
        ["customer_id"],
        last_order_date="max(order_date)",
        order_count=SALES_TOTALS["order_count"],
        net=sum_or_zero("net_sales_amount"),
    )
    score_columns = {
        "recency_score": "last_order_date",
        "frequency_score": "order_count",
        "spend_score": "net",
    }
    return with_quantile_scores(materialize(buyer_metrics), score_columns, levels=5)


def find_linked_accounts(customers: DataFrame) -> DataFrame:
    """Group the accounts that ever shared an email or a full address, directly or transitively.

    ``group_id`` is the smallest customer id in the group. Matching ignores surrounding spaces and ASCII case.
    """
    accounts = customers.filter("customer_id IS NOT NULL")
    email_expr = f"array(IF(contains(customer_email, '@'), {normalize_text('customer_email')}, NULL))"
    address_expr = f"array({', '.join(normalize_text(f'customer_{part}') for part in ADDRESS_PARTS)})"
    contacts = accounts.selectExpr(
        "customer_id AS node", f"explode(array({email_expr}, {address_expr})) AS value"
    )
    complete_contacts = contacts.filter(
        "forall(value, part -> part IS NOT NULL)"
    ).distinct()

    components = connected_components(link_by_shared_values(complete_contacts)).toDF(
        "customer_id", "group_id"
    )
    member_counts = aggregate(components, ["group_id"], others="count(*)")
    account_groups = (
        accounts.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .selectExpr("customer_id", "coalesce(group_id, customer_id) AS group_id")
    )
    return join_summary(account_groups, member_counts, ["group_id"], "left").selectExpr(
        "customer_id", "group_id", "coalesce(others, 0) + 1 AS group_size"
    )


def aggregate_household_sales(fact: DataFrame, account_groups: DataFrame) -> DataFrame:
    """Aggregate sales by ``find_linked_accounts`` group. A buyer absent from all extracts is their own household."""
    lines = join_summary(
        fact, account_groups.filter("group_id != customer_id"), ["customer_id"], "left"
    )
    return aggregate(
        lines,
        ["coalesce(group_id, customer_id) AS household_id"],
        buying_accounts="count(DISTINCT customer_id)",
        **SALES_TOTALS,
    )
