"""Maintain SCD2 history tables from successive full extracts, and build dimension tables from them."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillbook.functions.times import (
    BEGINNING_OF_TIME,
    run_label,
    run_label_expr,
    timestamp,
)
from tillbook.model import MASTERS, Master
from tillbook.operators import scd2
from tillbook.operators.key_counts import find_duplicate_keys
from tillbook.operators.key_filter import key_marker
from tillbook.operators.relational import aggregate, union_all
from tillbook.operators.scd2 import CLOSED, OPEN, OUT_OF_ORDER, REJECTED, Scd2Config
from tillbook.operators.temporal import get_versions_as_of
from tillbook.plans.dimensions import Dimensions, build_dimension, get_scd2_config
from tillbook.session import map_in_parallel, materialize, run_in_parallel
from tillbook.sources.deliveries import Deliveries, filter_by_delivery, run_times
from tillbook.sources.table import Manifest, Table
from tillbook.warehouse import Warehouse

VERSION_STATE_EXPR = f"IF(valid_to IS NULL, '{OPEN}', '{CLOSED}')"


class OutOfOrderExtractError(ValueError):
    """Raised when an extract would change history written by a later extract or another from the same run."""


@dataclass(frozen=True)
class Snapshot:
    """An SCD2 history table with open and closed versions in separate partitions.

    A run reads and rewrites only the open versions and appends those it closes. Its cost therefore scales
    with the number of keys rather than the length of the history, and closed versions are never rewritten.
    """

    tracking: Scd2Config
    table: Table
    quarantine: Table

    @classmethod
    def of(
        cls, warehouse: Warehouse, master: Master, config: Scd2Config | None = None
    ) -> Snapshot:
        quarantine = warehouse.quarantine(master.snapshot_name)
        return cls(
            config or get_scd2_config(master), warehouse.snapshot(master), quarantine
        )

    def apply(self, extract_df: DataFrame, run_time: datetime) -> DataFrame:
        """Merge one full extract into the history and return the per-key comparison (see ``scd2.detect_changes``).

        Invalid rows are quarantined. Reapplying the latest extract is a no-op, and an older extract
        that would change the history raises ``OutOfOrderExtractError``.
        """
        manifest = self.table.contents()
        label = run_label(run_time)
        latest_label = max(label, manifest.notes.get("last_run", ""))
        open_versions_df = manifest.only([OPEN]).read() if manifest.folders else None
        comparison_df = scd2.detect_changes(
            open_versions_df, extract_df, self.tracking, run_time
        )
        staged = self.table.stage(
            scd2.build_next_versions(comparison_df, self.tracking), split_by="outcome"
        )
        changes_df = comparison_df.filter("merge_action IN ('insert', 'update')")
        if OUT_OF_ORDER in staged.partitions or (
            label < latest_label and not changes_df.isEmpty()
        ):
            raise OutOfOrderExtractError(
                f"The extract of {run_time} is not newer than what it would change in {self.table.folder.path}. "
                "Use insert_late_extract for an extract that was missed."
            )
        timestamped_df = extract_df.withColumn("run_ts", expr(timestamp(run_time)))
        self.quarantine.put(label, self._set_aside(timestamped_df, staged))
        staged_versions = staged.only([OPEN, CLOSED]).select(
            self.tracking.history_columns
        )
        self.table.publish(
            manifest.without([OPEN]) + staged_versions, last_run=latest_label
        )
        return comparison_df

    def apply_all(self, extracts_df: DataFrame) -> list[datetime]:
        """Apply one extract per ``run_ts`` in ``extracts_df``, oldest first, and return the run times.

        If a previous attempt was interrupted, resume after the last extract it applied.
        """
        extract_times = run_times(extracts_df)
        labels = [run_label(run_time) for run_time in extract_times]
        latest_label = self.table.contents().notes.get("last_run")
        resume_index = labels.index(latest_label) + 1 if latest_label in labels else 0
        for run_time in extract_times[resume_index:]:
            self.apply(filter_by_delivery(extracts_df, run_time), run_time)
        if not extract_times and not self.table.exists():
            # There is nothing to apply yet, but readers need an empty table to exist.
            self.apply(extracts_df, BEGINNING_OF_TIME)
        return extract_times

    def backfill(self, extracts_df: DataFrame) -> None:
        """Overwrite the history and quarantine tables in a single pass, equivalent to applying each extract in order."""
        history_df = scd2.build_history(extracts_df, self.tracking).withColumn(
            "outcome", expr(VERSION_STATE_EXPR)
        )
        rejected_keys_df = scd2.find_conflicting_keys(
            extracts_df, self.tracking
        ).selectExpr(
            self.tracking.key, "run_ts AS scd_updated_at", f"'{REJECTED}' AS outcome"
        )
        staged, extract_times = run_in_parallel(
            self.table.spark,
            partial(
                self.table.stage,
                union_all([history_df, rejected_keys_df]),
                split_by="outcome",
            ),
            partial(run_times, extracts_df),
        )
        self.quarantine.publish(
            self.quarantine.stage(
                self._set_aside(extracts_df, staged), run_label_expr("run_ts")
            )
        )
        staged_versions = staged.only([OPEN, CLOSED]).select(
            self.tracking.history_columns
        )
        self.table.publish(
            staged_versions,
            last_run=max(map(run_label, extract_times), default=""),
            withdrawn=[],
        )

    def insert_late_extract(
        self, extracts_df: DataFrame, late_run_time: datetime
    ) -> tuple[DataFrame, DataFrame]:
        """Repair the history when the extract for ``late_run_time`` arrives after newer ones.

        ``extracts_df`` must contain all extracts, including the late one. Only keys for which the late extract
        differs from the recorded history are rebuilt. Return their versions before and after the repair.
        """
        key = self.tracking.key
        manifest = self.table.contents()
        label = run_label(late_run_time)
        history_df = self.table.read()
        extract_df = filter_by_delivery(extracts_df, late_run_time)
        recorded_states_df = get_versions_as_of(history_df, late_run_time).selectExpr(
            key, f"{self.tracking.state} AS recorded"
        )
        late_states_df = scd2.get_consistent_states(extract_df, self.tracking)
        affected_keys_df = materialize(
            late_states_df.join(recorded_states_df, key, "left")
            .filter("NOT state <=> recorded")
            .select(key)
        )
        rolled_back_runs = sorted(set(manifest.notes.get("withdrawn", ())) - {label})
        staged = self._stage_rebuilt(affected_keys_df, extracts_df, rolled_back_runs)
        rejected_keys_df = scd2.find_conflicting_keys(extract_df, self.tracking)
        self.quarantine.put(
            label, scd2.get_rejected_rows(extract_df, rejected_keys_df, self.tracking)
        )
        self.table.publish(
            staged,
            last_run=max(label, manifest.notes.get("last_run", "")),
            withdrawn=rolled_back_runs,
        )
        return history_df.join(
            affected_keys_df, key, "left_semi"
        ), self.table.read().join(affected_keys_df, key, "left_semi")

    def withdraw(self, extracts_df: DataFrame, faulty_run_time: datetime) -> None:
        """Roll back a faulty run by rebuilding history without its extract or any previously rolled back.

        Only keys for which that extract opened a version are rebuilt. Its quarantined rows are kept for auditing.
        """
        manifest = self.table.contents()
        label = run_label(faulty_run_time)
        rolled_back_runs = sorted({*manifest.notes.get("withdrawn", ()), label})
        if rolled_back_runs != manifest.notes.get("withdrawn"):
            affected_keys_df = (
                self.table.read()
                .filter(f"scd_updated_at = {timestamp(faulty_run_time)}")
                .select(self.tracking.key)
            )
            self.table.publish(
                self._stage_rebuilt(affected_keys_df, extracts_df, rolled_back_runs),
                withdrawn=rolled_back_runs,
            )

    def _stage_rebuilt(
        self, keys_df: DataFrame, extracts_df: DataFrame, rolled_back_runs: list[str]
    ) -> Manifest:
        """Stage the full history, rebuilding the keys in ``keys_df`` from extracts that were not rolled back."""
        key = self.tracking.key
        valid_df = extracts_df.filter(
            ~expr(run_label_expr("run_ts")).isin(rolled_back_runs)
        )
        rebuilt_df = scd2.build_history(
            valid_df.join(keys_df, key, "left_semi"), self.tracking
        )
        return self.table.stage(
            self.table.read().join(keys_df, key, "left_anti").unionByName(rebuilt_df),
            VERSION_STATE_EXPR,
        )

    def _set_aside(self, extracts_df: DataFrame, staged: Manifest) -> DataFrame:
        rejected_keys_df = (
            staged.only([REJECTED]).read().withColumnRenamed("scd_updated_at", "run_ts")
        )
        return scd2.get_rejected_rows(extracts_df, rejected_keys_df, self.tracking)


def rebuild_dimension(warehouse: Warehouse, master: Master) -> None:
    """Rebuild the entity's dimension from its snapshot table. Only the key and ``valid_from`` are shuffled."""
    history_df = warehouse.snapshot(master).read()
    first_versions_df = aggregate(
        history_df, [master.key], valid_from="min(valid_from)"
    )
    with key_marker(
        first_versions_df, master.key, "is_first", by=["valid_from"]
    ) as flag_first_versions:
        warehouse.dimension(master).overwrite(
            build_dimension(flag_first_versions(history_df), master, "is_first")
        )


def backfill_dimensions(
    raw: Deliveries, warehouse: Warehouse, masters: Collection[Master] = MASTERS
) -> Dimensions:
    """Build and write the dimensions from all delivered extracts, and return the written tables."""

    def write_dimension(master: Master) -> DataFrame:
        duplicate_keys_df = find_duplicate_keys(raw[master], master.key, by=["run_ts"])
        with key_marker(
            duplicate_keys_df, master.key, "is_repeated", by=["run_ts"]
        ) as flag_duplicates:
            history_df = scd2.build_history(
                flag_duplicates(raw[master]), get_scd2_config(master), "is_repeated"
            )
            return (
                warehouse.dimension(master)
                .overwrite(build_dimension(history_df, master))
                .read()
            )

    return dict(
        zip(masters, map_in_parallel(warehouse.spark, write_dimension, masters))
    )
