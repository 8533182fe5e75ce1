"""SCD Type 2 history: one row per key and version, valid over ``[valid_from, valid_to)``.

Within an extract, identical rows are deduplicated, and a key with conflicting rows is treated as absent.
Versions of absent keys stay open. Values are compared with exact, null-safe equality.

An extract may contain any number of duplicates of a key, so its rows are reduced by aggregation: they are
consistent if the min equals the max. Window functions only process one row per key and extract.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillbook.functions.keys import version_id
from tillbook.functions.times import timestamp
from tillbook.operators.relational import aggregate, union_all

# Values of the ``outcome`` column returned by ``build_next_versions``.
OPEN = "open"
CLOSED = "closed"
REJECTED = "rejected"
OUT_OF_ORDER = "out_of_order"


@dataclass(frozen=True)
class Scd2Config:
    """The key, tracked attributes and change detection strategy of an SCD2 table.

    By default, a new version starts at the run time when an attribute changes. With ``updated_at``, it
    starts at that column's timestamp when the timestamp is later than the open version's ``valid_from``.
    """

    key: str
    attributes: tuple[str, ...]
    updated_at: str | None = None

    @property
    def source_columns(self) -> list[str]:
        return [self.key, *self.attributes, *filter(None, [self.updated_at])]

    @property
    def history_columns(self) -> list[str]:
        return [
            self.key,
            *self.attributes,
            "scd_id",
            "scd_updated_at",
            "valid_from",
            "valid_to",
        ]

    @property
    def state(self) -> str:
        """SQL expression that packs the tracked attributes into one comparable struct."""
        return f"struct({', '.join(self.attributes)})"

    @property
    def row_defect(self) -> str:
        """SQL expression for the row-level rejection reason, which is null for a valid row."""
        null_time_clause = (
            f"WHEN {self.updated_at} IS NULL THEN 'null_edit_time'"
            if self.updated_at
            else ""
        )
        return f"CASE WHEN {self.key} IS NULL THEN 'null_id' {null_time_clause} END"


def get_consistent_states(
    extracts: DataFrame, tracking: Scd2Config, duplicate_flag: str | None = None
) -> DataFrame:
    """Return one ``state`` per key and extract (``run_ts``), excluding those with conflicting rows.

    If ``duplicate_flag`` names a column that flags keys duplicated within an extract, only flagged rows are shuffled.
    """
    if duplicate_flag is None:
        return (
            _state_ranges(extracts, tracking)
            .filter("state = greatest_state")
            .drop("greatest_state")
        )
    unique_rows = extracts.filter(
        f"{tracking.key} IS NOT NULL AND NOT {duplicate_flag}"
    )
    states = unique_rows.selectExpr(
        tracking.key, "run_ts", f"{tracking.state} AS state"
    )
    return union_all(
        [states, get_consistent_states(extracts.filter(duplicate_flag), tracking)]
    )


def find_conflicting_keys(extracts: DataFrame, tracking: Scd2Config) -> DataFrame:
    """Return each combination of key and extract (``run_ts``) that has conflicting rows."""
    return (
        _state_ranges(extracts, tracking)
        .filter("state != greatest_state")
        .select(tracking.key, "run_ts")
    )


def _state_ranges(extracts: DataFrame, tracking: Scd2Config) -> DataFrame:
    return aggregate(
        extracts.filter(f"{tracking.key} IS NOT NULL"),
        [tracking.key, "run_ts"],
        state=f"min({tracking.state})",
        greatest_state=f"max({tracking.state})",
    )


def build_history(
    extracts: DataFrame, tracking: Scd2Config, duplicate_flag: str | None = None
) -> DataFrame:
    """Build the SCD2 history in a single pass, equivalent to applying the extracts sequentially."""
    if tracking.updated_at:
        raise ValueError("History by edit time has to be built extract by extract.")
    window_clause = f"OVER (PARTITION BY {tracking.key} ORDER BY run_ts)"
    versions = (
        get_consistent_states(extracts, tracking, duplicate_flag)
        .selectExpr("*", f"state <=> lag(state) {window_clause} AS unchanged")
        .filter("NOT unchanged")
        .selectExpr(
            tracking.key,
            "state",
            "run_ts AS scd_updated_at",
            "run_ts AS valid_from",
            f"lead(run_ts) {window_clause} AS valid_to",
        )
    )
    return _select_history_columns(versions, tracking)


def detect_changes(
    open_versions: DataFrame | None,
    extract: DataFrame,
    tracking: Scd2Config,
    run_time: datetime,
) -> DataFrame:
    """Compare an extract with the open versions in a single shuffle.

    Returns each key's existing version (``held``), incoming version (``sent``) and ``merge_action``:
    absent, rejected, insert, update or unchanged.
    """

    def version_expr(run_ts: str, valid_from: str) -> str:
        return f"struct({tracking.state} AS state, {run_ts} AS scd_updated_at, {valid_from} AS valid_from)"

    run_ts_expr = timestamp(run_time)
    incoming = extract.filter(f"{tracking.row_defect} IS NULL").selectExpr(
        tracking.key,
        f"{version_expr(run_ts_expr, tracking.updated_at or run_ts_expr)} AS sent",
    )
    if open_versions is None:
        existing = incoming.limit(0).withColumnRenamed("sent", "held")
    else:
        existing = open_versions.selectExpr(
            tracking.key, f"{version_expr('scd_updated_at', 'valid_from')} AS held"
        )
    combined = aggregate(
        union_all([incoming, existing]),
        [tracking.key],
        held="max(held)",
        sent="min(sent)",
        rival="max(sent)",
    )
    change_condition = (
        "sent.valid_from > held.valid_from"
        if tracking.updated_at
        else "sent.state != held.state"
    )
    action_expr = f"""
        CASE WHEN sent IS NULL THEN 'absent'
             WHEN sent != rival THEN 'rejected'
             WHEN held IS NULL THEN 'insert'
             WHEN {change_condition} THEN 'update'
             ELSE 'unchanged' END"""
    return combined.selectExpr(
        tracking.key, "held", "sent", f"{action_expr} AS merge_action"
    )


def build_next_versions(changes: DataFrame, tracking: Scd2Config) -> DataFrame:
    """Build the history rows that replace the open versions, each with an ``outcome``.

    Besides open and closed versions, the result has one rejected row for each key with conflicting rows,
    and one out-of-order row for each version whose ``valid_to`` would be at or before its ``valid_from``.
    """
    existing_outcome_expr = f"""
        CASE WHEN held IS NULL THEN NULL
             WHEN merge_action != 'update' THEN '{OPEN}'
             WHEN sent.valid_from > held.valid_from THEN '{CLOSED}'
             ELSE '{OUT_OF_ORDER}' END"""
    incoming_outcome_expr = f"""
        CASE WHEN merge_action IN ('insert', 'update') THEN '{OPEN}'
             WHEN merge_action = 'rejected' THEN '{REJECTED}' END"""
    unpivot_expr = f"""
        inline(array(
            struct(held AS version, IF(merge_action = 'update', sent.valid_from, NULL) AS valid_to,
                   {existing_outcome_expr} AS outcome),
            struct(sent AS version, NULL AS valid_to, {incoming_outcome_expr} AS outcome)
        ))"""
    versions = (
        changes.selectExpr(tracking.key, unpivot_expr)
        .filter("outcome IS NOT NULL")
        .select(tracking.key, "version.*", "valid_to", "outcome")
    )
    return _select_history_columns(versions, tracking, "outcome")


def changed_attributes_expr(tracking: Scd2Config) -> str:
    """Return a SQL expression for the comma-separated names of attributes changed by a ``detect_changes`` update."""
    names = ", ".join(
        f"IF(held.state.{name} <=> sent.state.{name}, NULL, '{name}')"
        for name in tracking.attributes
    )
    return f"IF(merge_action = 'update', concat_ws(',', {names}), NULL)"


def get_rejected_rows(
    extracts: DataFrame, rejected_keys: DataFrame, tracking: Scd2Config
) -> DataFrame:
    """Return the extract rows excluded from history, each with a ``reason``, given the rejected keys per ``run_ts``."""
    conflicts = rejected_keys.selectExpr(
        tracking.key, "run_ts", "'disagreeing_rows' AS reason"
    )
    return (
        extracts.select(*tracking.source_columns, "run_ts")
        .join(conflicts, [tracking.key, "run_ts"], "left")
        .select(*tracking.source_columns, "reason", "run_ts")
        .withColumn("reason", expr(f"coalesce({tracking.row_defect}, reason)"))
        .filter("reason IS NOT NULL")
    )


def _select_history_columns(
    versions: DataFrame, tracking: Scd2Config, *extra: str
) -> DataFrame:
    return versions.selectExpr(
        tracking.key,
        "state.*",
        f"{version_id(tracking.key)} AS scd_id",
        "scd_updated_at",
        "valid_from",
        "valid_to",
        *extra,
    )
