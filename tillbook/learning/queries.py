"""Machine learning jobs over a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.learning.forecast import forecast_revenue
from tillbook.learning.fraud import build_order_profiles, score_orders
from tillbook.model import CATEGORIES, ORDER_ITEMS, ORDERS, PRODUCTS
from tillbook.plans.fact import build_sales_lines
from tillbook.sources.deliveries import read_deliveries


def fraud_order_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Train a fraud model on the orders before ``cutoff``, and score the remaining orders."""
    raw_tables = read_deliveries(spark, data_dir)
    return score_orders(
        build_order_profiles(raw_tables[ORDERS], raw_tables[ORDER_ITEMS]), cutoff
    )


def revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Forecast four weeks of daily revenue per department starting at ``cutoff``, alongside the actuals."""
    return forecast_revenue(
        build_sales_lines(read_deliveries(spark, data_dir), PRODUCTS, CATEGORIES),
        cutoff,
    )
