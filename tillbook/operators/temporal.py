"""Temporal queries over versioned tables with half-open ``[valid_from, valid_to)`` intervals.

A key has at most one version per warehouse run, which bounds the size of every window and range join here.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillbook.functions.times import BEGINNING_OF_TIME, timestamp, valid_at
from tillbook.operators.relational import aggregate, prepare_for_skew_join


def get_current_versions(versions: DataFrame) -> DataFrame:
    """Return the current (open) versions."""
    return versions.filter("valid_to IS NULL")


def get_versions_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions valid at ``as_of``, with ``valid_from`` inclusive and ``valid_to`` exclusive."""
    return versions.filter(valid_at(timestamp(as_of)))


def get_history_at_run(versions: DataFrame, run_time: datetime) -> DataFrame:
    """Reconstruct the history after the run at ``run_time``, dropping later versions and reopening predecessors."""
    run_ts_expr = timestamp(run_time)
    return versions.filter(f"scd_updated_at <= {run_ts_expr}").withColumn(
        "valid_to", expr(f"IF(valid_to <= {run_ts_expr}, valid_to, NULL)")
    )


def backdate_first_version(
    versions: DataFrame,
    key: str,
    start: datetime = BEGINNING_OF_TIME,
    is_first: str | None = None,
) -> DataFrame:
    """Backdate each key's first version to ``start``, so that events predating its first extract still match.

    If ``is_first`` names a column that already flags those versions, no shuffle is needed.
    """
    is_first = is_first or f"row_number() {_version_window_clause(key)} = 1"
    return versions.withColumn(
        "valid_from", expr(f"IF({is_first}, {timestamp(start)}, valid_from)")
    )


def point_in_time_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Left join events on ``key`` to the version valid at ``time_column``, adding that version's ``columns``.

    This is an equi-join with the interval as a residual filter. Spark broadcasts the versions if they
    are small enough; otherwise it shuffles by key and splits skewed partitions.
    """
    join_condition = expr(
        f"{key} = version_of AND {valid_at(time_column, 'version_from', 'version_to')}"
    )
    joined = events.join(
        _prepare_versions_for_join(versions, key, columns), join_condition, "left"
    )
    return joined.drop("version_of", "version_from", "version_to")


def overlay_versions(
    periods: DataFrame, versions: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Split each period at the version boundaries of its ``key``, adding each version's ``columns``.

    The versions of a matched key must cover all time, as in a backdated dimension. A period with an
    unmatched key is not split and gets nulls.
    """
    overlap_condition = expr(f"""{key} = version_of
            AND (valid_to IS NULL OR version_from < valid_to)
            AND (version_to IS NULL OR valid_from < version_to)""")
    intersection_bounds = {
        "valid_from": expr("greatest(valid_from, version_from)"),
        "valid_to": expr("least(valid_to, version_to)"),
    }
    joined = periods.join(
        _prepare_versions_for_join(versions, key, columns), overlap_condition, "left"
    )
    return joined.withColumns(intersection_bounds).drop(
        "version_of", "version_from", "version_to"
    )


def merge_consecutive_versions(
    versions: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Merge consecutive versions with equal values in ``tracked_columns``.

    Each period takes the columns of its first version and the ``valid_to`` of its last. The ``previous`` struct
    holds the preceding period's tracked values, and is null for a key's first period.
    """
    state_expr = f"struct({', '.join(tracked_columns)})"
    return (
        versions.selectExpr(
            "*",
            f"lag({state_expr}) {_version_window_clause(key)} AS previous",
            f"max_by(valid_to, valid_from) OVER (PARTITION BY {key}) AS last_end",
        )
        .filter(f"NOT previous <=> {state_expr}")
        .withColumn(
            "valid_to",
            expr(f"coalesce(lead(valid_from) {_version_window_clause(key)}, last_end)"),
        )
        .drop("last_end")
    )


def get_changed_versions(
    versions: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return the versions in which a tracked column changed, with the prior values in the ``previous`` struct."""
    return (
        merge_consecutive_versions(versions, key, tracked_columns)
        .drop("valid_to")
        .filter("previous IS NOT NULL")
    )


def find_gaps_and_overlaps(versions: DataFrame, key: str) -> DataFrame:
    """Find maximal intervals with no version (gap) or several (overlap), from each key's first ``valid_from`` onward.

    Uses a sweep line to avoid a self-join: starts and ends are netted per timestamp, then summed in time order.
    """
    window = f"OVER (PARTITION BY {key} ORDER BY moment)"
    boundaries = versions.selectExpr(
        key, "stack(2, valid_from, 1, valid_to, -1) AS (moment, step)"
    )
    intervals = (
        aggregate(
            boundaries.filter("moment IS NOT NULL"), [key, "moment"], step="sum(step)"
        )
        .selectExpr(
            key,
            "moment",
            f"lead(moment) {window} AS next_moment",
            f"sum(step) {window} AS holding",
        )
        .selectExpr(
            "*",
            "CASE WHEN holding > 1 THEN 'overlap' WHEN holding < 1 THEN 'gap' END AS defect",
        )
        .selectExpr("*", f"IF(defect <=> lag(defect) {window}, NULL, moment) AS turn")
        .selectExpr("*", f"max(turn) {window} AS defect_from")
    )
    return aggregate(
        intervals.filter("defect IS NOT NULL"),
        [key, "defect_from"],
        defect_to="max_by(next_moment, moment)",
        defect="max(defect)",
        max_versions="max(holding)",
    )


def _version_window_clause(key: str) -> str:
    return f"OVER (PARTITION BY {key} ORDER BY valid_from)"


def _prepare_versions_for_join(
    versions: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    return prepare_for_skew_join(versions, key).selectExpr(
        f"{key} AS version_of",
        "valid_from AS version_from",
        "valid_to AS version_to",
        *columns,
    )
