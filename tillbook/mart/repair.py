"""Detect and repair stored fact rows that differ from a full rebuild."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from tillbook.functions.keys import fingerprint, split_int64
from tillbook.functions.measures import TOTAL_AMOUNT_TYPE
from tillbook.functions.times import BEGINNING_OF_TIME, UNDATED, timestamp, valid_at
from tillbook.model import Master
from tillbook.operators.relational import aggregate, union_all
from tillbook.plans.dimensions import Dimensions
from tillbook.plans.fact import (
    FACT_COLUMNS,
    FACT_KEY,
    COLUMNS_BY_DIMENSION,
    SURROGATE_KEYS,
    VERSION_COLUMNS,
    attach_versions,
)
from tillbook.session import materialize
from tillbook.sources.table import ROW_LOCATION_COLUMNS, Manifest, Table

HAS_NULL_SURROGATE_KEY = " OR ".join(f"{key} IS NULL" for key in SURROGATE_KEYS)
VERSION_STRUCT = f"struct({', '.join(VERSION_COLUMNS)})"
HAS_CHANGED = f"before != {VERSION_STRUCT}"
NON_VERSION_COLUMNS = tuple(
    name for name in FACT_COLUMNS if name not in VERSION_COLUMNS
)

# Each (id, period) row takes about 60 bytes.
MAX_BROADCAST_PERIODS = 2_000_000


class RematchResult(NamedTuple):
    """Unpublished fact manifests, split into rows with updated dimension versions and the remaining rows."""

    changed: Manifest
    rest: Manifest


def repair_keys(fact: Table, dimensions: Dimensions) -> DataFrame:
    """Backfill surrogate keys for late-arriving customer or catalogue records and return the repaired rows."""
    has_resolved_key = " OR ".join(
        f"(before.{key} IS NULL AND {key} IS NOT NULL)" for key in SURROGATE_KEYS
    )
    candidates = fact.contents().read_with_places().filter(HAS_NULL_SURROGATE_KEY)
    changed, unchanged = rematch(fact, candidates, dimensions, has_resolved_key)
    fact.publish(unchanged + changed)
    return changed.read()


def follow_new_versions(
    fact: Table, dimensions: Dimensions, since: datetime | None
) -> Manifest:
    """Return an unpublished fact manifest that reflects any dimension versions created at or after ``since``."""
    manifest = fact.contents()
    if since is None or not manifest.folders:
        return manifest
    changed, unchanged = rematch(
        fact, find_affected_rows(manifest, dimensions, since), dimensions
    )
    return unchanged + changed


def find_affected_rows(
    manifest: Manifest, dimensions: Dimensions, since: datetime
) -> DataFrame:
    """Return fact rows, with row locations, that dimension versions created at or after ``since`` could affect.

    These are rows dated at or after ``since``, plus older rows for new ids, because first versions are backdated.
    Older month partitions are read only if there are new ids.
    """
    dated_manifest = manifest.without([UNDATED])
    start = timestamp(since)
    recent_manifest = dated_manifest.only(
        month for month in dated_manifest.partitions if month >= since.isoformat()[:7]
    )
    recent_df = recent_manifest.read_with_places().filter(f"order_date >= {start}")
    if not (first_versions := _get_new_first_versions(dimensions, since)):
        return recent_df
    has_null_key = " OR ".join(
        f"{master.surrogate_key} IS NULL" for master in first_versions
    )
    older_df = dated_manifest.read_with_places().filter(
        f"order_date < {start} AND ({has_null_key})"
    )
    for master, versions in first_versions.items():
        older_df = older_df.join(
            versions.selectExpr(master.key, f"true AS new_in_{master.name}"),
            master.key,
            "left",
        )
    backfill_df = older_df.filter(
        " OR ".join(f"new_in_{master.name}" for master in first_versions)
    )
    return recent_df.union(backfill_df.select(*recent_df.columns))


def find_rematch_candidates(manifest: Manifest, dimensions: Dimensions) -> DataFrame:
    """Return a superset of the fact rows whose dimension versions are stale, with their row locations.

    Each id's mismatched date range is broadcast to avoid shuffling full rows. If there are too many ranges
    to broadcast, all rows are returned.
    """
    fact_df = manifest.read_with_places()
    periods = materialize(
        union_all(
            _find_mismatched_periods(fact_df, *dimension)
            for dimension in dimensions.items()
        )
    )
    if periods.count() > MAX_BROADCAST_PERIODS:
        return fact_df
    joined_df = fact_df
    for master in dimensions:
        dim_periods = periods.filter(f"master = '{master.name}'").selectExpr(
            f"id AS {master.key}", f"period AS {master.name}"
        )
        joined_df = joined_df.join(broadcast(dim_periods), master.key, "left")
    is_candidate = " OR ".join(
        f"""order_date BETWEEN {master.name}.first_sale AND {master.name}.last_sale
            OR (({master.key} IS NULL OR order_date IS NULL) AND NOT {_all_null_condition(master)})"""
        for master in dimensions
    )
    return joined_df.filter(is_candidate).select(*fact_df.columns)


def rematch(
    fact: Table,
    candidates: DataFrame,
    dimensions: Dimensions,
    update_condition: str = HAS_CHANGED,
) -> RematchResult:
    """Repeat the dimension lookups for ``candidates`` and update the rows that satisfy ``update_condition``.

    ``candidates`` are stored fact rows with their row locations. ``update_condition`` can reference the stored
    versions through the ``before`` struct. Only changed rows are written.
    """
    matched_df = attach_versions(
        candidates.selectExpr(
            *NON_VERSION_COLUMNS, *ROW_LOCATION_COLUMNS, f"{VERSION_STRUCT} AS before"
        ),
        dimensions,
    )
    unchanged = fact.contents()
    changed = fact.stage_in_place(
        matched_df.filter(update_condition).select(*FACT_COLUMNS, *ROW_LOCATION_COLUMNS)
    )
    if changed.folders:
        unchanged = fact.stage_removal(
            unchanged, changed.read().select(*ROW_LOCATION_COLUMNS)
        ).rest
    return RematchResult(changed.select(FACT_COLUMNS), unchanged)


def detect_drift(stored_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Return order items whose rows differ between two fact tables, ignoring row order and load time.

    Items with equal row counts are compared by the sum of their 64-bit row hashes, which avoids shuffling
    full rows from both tables. All sums use integers, which take half the space of wide decimals.
    """
    row_hash = fingerprint(name for name in FACT_COLUMNS if name != "loaded_at")
    combined_df = union_all(
        df.selectExpr(
            FACT_KEY,
            "bigint(net_sales_amount * 100) AS cents",
            f"{row_hash} AS content",
            f"{sign} AS side",
        )
        for df, sign in [(stored_df, -1), (rebuilt_df, 1)]
    )
    has_hash_mismatch = " OR ".join(
        f"sum(side * {half}) != 0" for half in split_int64("content")
    )
    item_diffs = aggregate(
        combined_df,
        [FACT_KEY],
        reason=f"""
            CASE WHEN count_if(side < 0) = 0 THEN 'missing'
                 WHEN count_if(side < 0) != count_if(side > 0) THEN 'row_count'
                 WHEN {has_hash_mismatch} THEN 'values' END""",
        stored_rows="count_if(side < 0)",
        rebuilt_rows="count_if(side > 0)",
        net_difference=f"CAST(coalesce(sum(side * cents), 0) * 0.01 AS {TOTAL_AMOUNT_TYPE})",
    )
    return item_diffs.filter("reason IS NOT NULL")


def _find_mismatched_periods(
    fact: DataFrame, master: Master, versions: DataFrame
) -> DataFrame:
    """Return, for each id, the ``period`` spanning its dated fact rows that do not match the dimension.

    Rows with the same dimension values are checked as a group, using their minimum and maximum order dates.
    A group matches if one version with exactly those values is valid for the whole range, or if its values are
    all null and no version overlaps the range.
    """
    key = master.key
    dim_columns = COLUMNS_BY_DIMENSION[master]
    dim_struct = f"struct({', '.join(dim_columns)})"
    joinable_df = fact.filter(f"{key} IS NOT NULL AND order_date IS NOT NULL")
    fact_ranges = aggregate(
        joinable_df,
        [key, *dim_columns],
        first_sale="min(order_date)",
        last_sale="max(order_date)",
    )
    dim_ranges = versions.withColumnRenamed(
        "product_price", "current_product_price"
    ).selectExpr(
        f"{key} AS version_of", "valid_from", "valid_to", f"{dim_struct} AS offered"
    )
    overlaps = expr(
        f"{key} = version_of AND valid_from <= last_sale AND (valid_to IS NULL OR first_sale < valid_to)"
    )
    is_match = f"offered = {dim_struct} AND {valid_at('first_sale')} AND {valid_at('last_sale')}"
    mismatched_df = fact_ranges.join(dim_ranges, overlaps, "left").filter(
        f"NOT IF(version_of IS NULL, {_all_null_condition(master)}, {is_match})"
    )
    period_expr = "struct(min(first_sale) AS first_sale, max(last_sale) AS last_sale)"
    return aggregate(mismatched_df, [f"{key} AS id"], period=period_expr).withColumn(
        "master", lit(master.name)
    )


def _all_null_condition(master: Master) -> str:
    return (
        f"({' AND '.join(f'{name} IS NULL' for name in COLUMNS_BY_DIMENSION[master])})"
    )


def _get_new_first_versions(
    dimensions: Dimensions, since: datetime
) -> dict[Master, DataFrame]:
    """Return the first versions created at or after ``since`` by dimension, omitting dimensions with none."""
    is_new = f"valid_from = {timestamp(BEGINNING_OF_TIME)} AND scd_updated_at >= {timestamp(since)}"
    first_versions = {
        master: versions.filter(is_new) for master, versions in dimensions.items()
    }
    names_df = union_all(
        versions.selectExpr(f"'{master.name}' AS name")
        for master, versions in first_versions.items()
    )
    non_empty_names = {row.name for row in names_df.distinct().collect()}
    return {
        master: versions
        for master, versions in first_versions.items()
        if master.name in non_empty_names
    }
