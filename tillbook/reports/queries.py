"""Reports over a data directory. Each builds only the part of the fact table that it needs."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.times import utc_now
from tillbook.history.snapshot import backfill_dimensions
from tillbook.mart.refresh import refresh
from tillbook.model import (
    CATALOGUE,
    CATEGORIES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Master,
)
from tillbook.plans.dimensions import Dimensions, calendar, build_full_dimensions
from tillbook.plans.fact import order_lines, build_sales_lines
from tillbook.plans.staging import stage_entity
from tillbook.reports import customers, estimates, products, sales
from tillbook.reports.publishing import publish_reports
from tillbook.session import create_scratch_folder
from tillbook.sources.deliveries import read_deliveries
from tillbook.warehouse import Warehouse


def sales_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by department, using the product hierarchy at order time."""
    return sales.sales_by(
        _load_sales_lines(spark, data_dir, *CATALOGUE),
        "department_id",
        "department_name",
    )


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by the product's category at order time."""
    return sales.sales_by(
        _load_sales_lines(spark, data_dir, PRODUCTS, CATEGORIES),
        "category_id",
        "category_name",
    )


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product, using the product's name at order time."""
    return products.aggregate_product_sales(
        _load_sales_lines(spark, data_dir, PRODUCTS)
    )


def sales_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer, using the customer's name at order time."""
    return sales.sales_by(
        _load_sales_lines(spark, data_dir, CUSTOMERS),
        "customer_id",
        "customer_fname",
        "customer_lname",
    )


def sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by the customer's state and city at order time."""
    return sales.sales_by(
        _load_sales_lines(spark, data_dir, CUSTOMERS), "customer_state", "customer_city"
    )


def sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by the customer's state at order time."""
    return sales.sales_by(
        _load_sales_lines(spark, data_dir, CUSTOMERS), "customer_state"
    )


def warehouse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every warehouse refresh, then publish the ten standard reports and return their control totals."""
    raw = read_deliveries(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for run_time in raw.run_times() or [utc_now()]:
        refresh(raw, warehouse, run_time)
    return publish_reports(
        spark, warehouse.root.path, create_scratch_folder(spark, "reports").path
    )


def sales_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly sales by order status, such as cancelled, suspected fraud or pending."""
    return sales.compute_status_shares(_load_sales_lines(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, its change from the previous month with sales, and its running total."""
    return sales.compute_sales_trend(_load_sales_lines(spark, data_dir))


def daily_revenue_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue over a date spine, with rolling seven-day, month-to-date and prior-year metrics."""
    raw = read_deliveries(spark, data_dir)
    return sales.daily_revenue(build_sales_lines(raw), calendar(raw[ORDERS]))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order lines with customer and product attributes not in the fact table, joining on surrogate keys."""
    attributes_by_master = {
        CUSTOMERS: ("customer_email", "customer_street"),
        PRODUCTS: ("product_description", "product_image"),
    }
    raw = read_deliveries(spark, data_dir)
    dimensions = backfill_dimensions(
        raw, Warehouse.temporary(spark), attributes_by_master
    )
    lines = sales.build_enriched_lines(
        stage_entity(raw, ORDER_ITEMS),
        stage_entity(raw, ORDERS),
        dimensions,
        attributes_by_master,
    )
    dimension_columns = (
        name
        for master, attributes in attributes_by_master.items()
        for name in (master.surrogate_key, *attributes)
    )
    return lines.select(
        "order_item_id",
        "order_id",
        "order_date",
        *dimension_columns,
        "net_sales_amount"
    )


def sales_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales over the order-time product hierarchy: grand total, department, category and product."""
    return products.build_hierarchy_rollup(
        _load_sales_lines(spark, data_dir, PRODUCTS, CATEGORIES)
    )


def sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how sales shift between departments when restated from the order-time hierarchy to the current one."""
    return products.restate_department_sales(
        *_load_lines_and_dimensions(spark, data_dir, PRODUCTS, CATEGORIES)
    )


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per year and order-time category."""
    return products.rank_top_products(_load_sales_lines(spark, data_dir, PRODUCTS))


def price_period_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product and catalogue price period, to assess the impact of price changes."""
    raw = read_deliveries(spark, data_dir)
    return products.price_period_sales(
        build_sales_lines(raw), build_full_dimensions(raw, [PRODUCTS])[PRODUCTS]
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product pairs that are frequently ordered together, with their lift."""
    return products.find_frequent_product_pairs(
        read_deliveries(spark, data_dir)[ORDER_ITEMS]
    )


def customer_segments_history(
    spark: SparkSession, data_dir: str, segment_column: str = "customer_state"
) -> DataFrame:
    """Aggregate buyers and sales by year and the customer's segment at order time."""
    return customers.build_segment_history(
        _load_sales_lines(spark, data_dir, CUSTOMERS), segment_column
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers by the month of their first purchase and track each cohort's retention and revenue."""
    return customers.compute_cohort_retention(_load_sales_lines(spark, data_dir))


def customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment all buyers into quintiles by recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(_load_sales_lines(spark, data_dir))


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the customer accounts that ever shared an email or address, directly or transitively."""
    return customers.find_linked_accounts(read_deliveries(spark, data_dir)[CUSTOMERS])


def sales_by_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by group of linked accounts, with the number of accounts that made a purchase."""
    return customers.aggregate_household_sales(
        _load_sales_lines(spark, data_dir), linked_customer_accounts(spark, data_dir)
    )


def approx_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per department and month, and over all time."""
    return estimates.estimate_distinct_buyers(
        _load_sales_lines(spark, data_dir, PRODUCTS, CATEGORIES)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value in each month."""
    return estimates.estimate_order_value_quantiles(_load_sales_lines(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent products in the order lines, with estimated line counts."""
    return estimates.estimate_best_sellers(
        read_deliveries(spark, data_dir)[ORDER_ITEMS]
    )


def _load_sales_lines(
    spark: SparkSession, data_dir: str, *masters: Master
) -> DataFrame:
    return build_sales_lines(read_deliveries(spark, data_dir), *masters)


def _load_lines_and_dimensions(
    spark: SparkSession, data_dir: str, *masters: Master
) -> tuple[DataFrame, Dimensions]:
    """Return order lines and persisted dimensions, so a report can join the dimensions again without recomputation."""
    raw = read_deliveries(spark, data_dir)
    dimensions = backfill_dimensions(raw, Warehouse.temporary(spark), masters)
    return (
        order_lines(
            stage_entity(raw, ORDER_ITEMS), stage_entity(raw, ORDERS), dimensions
        ),
        dimensions,
    )
