"""SCD2 dimensions: every version of a master entity, with a surrogate key for facts to reference."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tillbook.functions.keys import dimension_key
from tillbook.model import CATEGORIES, DEPARTMENTS, MASTERS, PRODUCTS, Master
from tillbook.operators.scd2 import Scd2Config, build_history
from tillbook.operators.temporal import backdate_first_version, overlay_versions
from tillbook.sources.deliveries import Deliveries

Dimensions = Mapping[Master, DataFrame]


def get_scd2_config(master: Master) -> Scd2Config:
    """Return the entity's SCD2 config, which detects changes by comparing all tracked attributes."""
    return Scd2Config(master.key, master.tracked)


def build_full_history(raw: Deliveries, master: Master) -> DataFrame:
    """Build the entity's SCD2 history from all delivered extracts."""
    return build_history(raw[master], get_scd2_config(master))


def build_dimension(
    history: DataFrame, master: Master, is_first: str | None = None
) -> DataFrame:
    """Backdate each natural key's first version, then derive surrogate keys from the key and ``valid_from``."""
    attributes = [
        f"{name} AS {master.dimension_renames.get(name, name)}"
        for name in master.tracked
    ]
    return backdate_first_version(history, master.key, is_first=is_first).selectExpr(
        f"{dimension_key(master.key)} AS {master.surrogate_key}",
        master.key,
        *attributes,
        "valid_from",
        "valid_to",
        "scd_id",
        "scd_updated_at",
    )


def build_full_dimensions(
    raw: Deliveries, masters: Iterable[Master] = MASTERS
) -> Dimensions:
    """Build the dimensions from all delivered extracts."""
    return {
        master: build_dimension(build_full_history(raw, master), master)
        for master in masters
    }


def calendar(orders: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per day from the first order date through the last."""
    bounds = orders.selectExpr(
        "CAST(min(order_date) AS DATE) AS first_day",
        "CAST(max(order_date) AS DATE) AS last_day",
    )
    days = bounds.selectExpr(
        "explode(sequence(unix_date(first_day), unix_date(last_day))) AS day_number"
    )
    return days.selectExpr(
        "date_from_unix_date(day_number) AS order_date_key"
    ).selectExpr(
        "order_date_key",
        "year(order_date_key) AS calendar_year",
        "quarter(order_date_key) AS calendar_quarter",
        "month(order_date_key) AS calendar_month",
        "day(order_date_key) AS day_of_month",
        "weekday(order_date_key) + 1 AS iso_weekday",
    )


def build_hierarchy_timeline(dimensions: Dimensions) -> DataFrame:
    """Build a timeline per product, with a new interval for each product, category or department version change."""
    timeline = overlay_versions(
        dimensions[PRODUCTS],
        dimensions[CATEGORIES],
        "category_id",
        ["category_key", "category_name", "department_id"],
    )
    timeline = overlay_versions(
        timeline,
        dimensions[DEPARTMENTS],
        "department_id",
        ["department_key", "department_name"],
    )
    return timeline.select(
        "product_id",
        "valid_from",
        "valid_to",
        "product_key",
        "category_key",
        "department_key",
        "category_id",
        "category_name",
        "department_id",
        "department_name",
    )
