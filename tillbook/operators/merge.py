"""Incremental table updates, each committed atomically."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from tillbook.functions.times import BEGINNING_OF_TIME, UNDATED, timestamp
from tillbook.operators.key_filter import filter_by_keys
from tillbook.operators.relational import aggregate, join_summary, union_all
from tillbook.sources.table import ROW_LOCATION_COLUMNS, Manifest, DeleteResult, Table


@dataclass(frozen=True)
class MergeResult:
    """Result of an upsert: the written rows, the retained rows, and the keys and count of the replaced rows."""

    delta: DataFrame
    kept: Manifest
    replaced_keys: DataFrame
    replaced_count: int

    def labelled_rows(self) -> DataFrame:
        """Return the merged table with a ``merge_action`` of replaced, inserted or kept. Only the delta is joined."""
        (key,) = self.replaced_keys.columns
        replaced = self.replaced_keys.selectExpr(key, "'replaced' AS merge_action")
        delta = join_summary(self.delta, replaced, [key], "left").fillna(
            "inserted", "merge_action"
        )
        retained = self.kept.read().selectExpr("*", "'kept' AS merge_action")
        return union_all([delta, retained]).select(*self.delta.columns, "merge_action")


def upsert(table: Table, delta: DataFrame, key: str, **notes: Any) -> MergeResult:
    """Upsert ``delta`` into the table, replacing all existing rows with a matching key.

    Duplicates within the delta are preserved, and null keys never match. The delta is computed and written once,
    with a list of the rows it replaces. Only the keys of existing rows are read, and no existing row is rewritten.
    The delta is written without repartitioning; ``Table.compact`` compacts the resulting files.
    """
    existing = table.contents()
    staged = table.stage_in_place(delta)
    staged_rows = staged.read()
    delete_result = DeleteResult(existing, staged_rows.select(key).limit(0), 0)
    if existing.folders and staged.folders:
        matches = filter_by_keys(
            existing.read_with_places().select(key, *ROW_LOCATION_COLUMNS),
            staged_rows,
            key,
        )
        delete_result = table.stage_removal(existing, matches)
    table.publish(delete_result.rest + staged, **notes)
    return MergeResult(
        staged_rows,
        delete_result.rest,
        delete_result.rows.distinct(),
        delete_result.count,
    )


def get_high_water_mark(table: Table, column: str) -> datetime:
    """Return the maximum timestamp in ``column``, or ``BEGINNING_OF_TIME`` if there is none.

    The table must be partitioned by that column's month. Only the latest partition is read, unless merges emptied it.
    """
    manifest = table.contents().without([UNDATED])
    maxima = (
        manifest.only([month]).read().selectExpr(f"max({column})").first()[0]
        for month in manifest.partitions[::-1]
    )
    return next(filter(None, maxima), BEGINNING_OF_TIME)


def build_incremental_filter(
    column: str, high_water_mark: datetime, lookback_days: int | None = None
) -> str:
    """Build a SQL predicate for times strictly after the high-water mark, or from ``lookback_days`` before it onward."""
    if lookback_days is None:
        return f"{column} > {timestamp(high_water_mark)}"
    return f"{column} >= {timestamp(high_water_mark)} - INTERVAL {lookback_days:d} DAYS"


def accumulate_totals(
    totals: Table, increments: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Add a batch's partial sums to the totals table. Idempotent: already applied batches are skipped."""
    existing = totals.contents()
    if existing.notes.get("batch_id", -1) >= batch_id:
        return
    sum_exprs = {
        name: f"CAST(sum({name}) AS {dtype})"
        for name, dtype in increments.dtypes
        if name not in keys
    }
    if existing.folders:
        increments = aggregate(
            union_all([increments, existing.read()]), keys, **sum_exprs
        )
    totals.overwrite(increments, batch_id=batch_id)
