"""Append landed files to raw tables. Each file is loaded once, and each line is either parsed or quarantined."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from tillbook.functions.times import timestamp
from tillbook.model import Entity
from tillbook.operators.relational import aggregate, union_all
from tillbook.session import map_in_parallel, create_local_df, run_in_parallel
from tillbook.sources.archive import CHUNK_MARKER, LandingZone
from tillbook.sources.deliveries import Deliveries
from tillbook.sources.folder import Folder
from tillbook.sources.formats import ERROR_COLUMNS, CsvFormat, LineFormat
from tillbook.sources.lines import read_lines, drop_first_lines
from tillbook.sources.table import Table
from tillbook.warehouse import Warehouse

# The source's export format: comma-delimited with a header line, no quoting and any number of fields.
STANDARD_CSV = CsvFormat(skip_header=True)


@dataclass(frozen=True)
class RawLoader:
    """Loads one entity's files into its raw table, adding ``file_name`` and ``run_ts`` to each row.

    A file is identified by its folder and name. See ``sources.lines`` for details on ``volume_mark``.
    """

    warehouse: Warehouse
    entity: Entity
    line_format: LineFormat = STANDARD_CSV
    volume_mark: str | None = None

    @property
    def table(self) -> Table:
        return self.warehouse.raw(self.entity)

    @property
    def quarantine(self) -> Table:
        return self.warehouse.quarantine(self.entity.raw_name)

    @property
    def _ledger(self) -> Table:
        return self.warehouse.audit(f"{self.entity.raw_name}_files")

    def loaded_files(self) -> DataFrame:
        """Return every file loaded so far, with its ``folder``, ``rows_loaded`` and ``rows_rejected``."""
        return self._ledger.contents().only(self._finished_loads()).read()

    def loaded_from(
        self, folder: Folder, apart_from_load: str | None = None
    ) -> DataFrame:
        """Return each ``file_name`` ingested from ``folder`` by a completed load other than ``apart_from_load``."""
        audit_manifest = self._ledger.contents().only(
            set(self._finished_loads()) - {apart_from_load}
        )
        if not audit_manifest.folders:
            return self._named([])
        # Entries written with the older audit table schema have no folder and match every folder.
        audit_df = union_all(
            [
                audit_manifest.read(),
                create_local_df(self.warehouse.spark, [], "folder string"),
            ]
        )
        return audit_df.filter(isnull("folder") | (col("folder") == folder.uri)).select(
            "file_name"
        )

    def load(
        self, folder: Folder, file_names: Collection[str], run_time: datetime
    ) -> DataFrame:
        """Load the given files, skipping any already loaded, and return the status and row counts of each."""
        skipped_files = self._already_loaded(folder, file_names)
        new_files = sorted(set(file_names) - skipped_files)
        lines_df = self.data_lines(
            read_lines(
                folder, new_files, self.line_format.line_ending, self.volume_mark
            )
        )
        file_counts_df = self.append(
            lines_df,
            folder,
            f"load-{len(self._finished_loads()) + 1}",
            run_time,
            new_files,
        )
        status_dfs = [
            file_counts_df.selectExpr(
                "file_name", "'LOADED' AS load_status", "rows_loaded", "rows_rejected"
            ),
            self._named(skipped_files).selectExpr(
                "file_name",
                "'SKIPPED' AS load_status",
                "0L AS rows_loaded",
                "0L AS rows_rejected",
            ),
        ]
        return union_all(status_dfs)

    def data_lines(self, lines_df: DataFrame) -> DataFrame:
        """Drop headers and empty lines. ``lines_df`` must come directly from the reader."""
        return (
            drop_first_lines(lines_df) if self.line_format.skip_header else lines_df
        ).filter("line_text != ''")

    def append(
        self,
        lines_df: DataFrame,
        folder: Folder,
        load_name: str,
        run_time: datetime,
        file_names: Collection[str] = (),
    ) -> DataFrame:
        """Parse and write the data lines of files in ``folder``, and return the row counts per file.

        The files are read and parsed once, without a shuffle. The raw table is published last and is the
        load's only commit point; a retry with the same ``load_name`` overwrites the earlier attempt's output.
        """
        staged = self.table.stage(
            self._parse(lines_df, run_time),
            split_by="IF(reason IS NULL, 'typed', 'rejected')",
        )
        outcomes_df = union_all(
            [
                staged.read().selectExpr("file_name", "reason IS NULL AS typed"),
                self._named(file_names),
            ]
        )
        file_counts_df = aggregate(
            outcomes_df,
            ["file_name"],
            rows_loaded="count_if(typed)",
            rows_rejected="count_if(NOT typed)",
        ).withColumn("folder", lit(folder.uri))
        staged_rejected = staged.only(["rejected"]).select(
            ["file_name", "line_text", *ERROR_COLUMNS, "run_ts"]
        )
        audit_entries, _ = run_in_parallel(
            self.warehouse.spark,
            partial(self._ledger.put, load_name, file_counts_df),
            partial(self.quarantine.put, load_name, staged_rejected.read()),
        )

        staged_valid = staged.only(["typed"]).select(
            [*self.entity.columns, "file_name", "run_ts"]
        )
        self.table.publish(
            self.table.contents().without([load_name])
            + staged_valid.as_partition(load_name),
            loads=sorted({*self._finished_loads(), load_name}),
        )
        return audit_entries.read()

    def check_row_count(self) -> None:
        """Raise if the raw table's row count differs from the total ``rows_loaded`` in the audit table."""
        expected_count = (
            self.loaded_files().selectExpr("coalesce(sum(rows_loaded), 0)").first()[0]
        )
        actual_count = self.table.read().count()
        if actual_count != expected_count:
            raise RuntimeError(
                f"{self.entity.raw_name} holds {actual_count} rows, but {expected_count} were loaded."
            )

    def _parse(self, lines_df: DataFrame, run_time: datetime) -> DataFrame:
        return self.line_format.parse(lines_df, self.entity.columns).selectExpr(
            *self.entity.columns,
            "file_name",
            f"{timestamp(run_time)} AS run_ts",
            "IF(reason IS NULL, NULL, line_text) AS line_text",
            *ERROR_COLUMNS,
        )

    def _finished_loads(self) -> list[str]:
        return self.table.contents().notes.get("loads", [])

    def _already_loaded(self, folder: Folder, file_names: Collection[str]) -> set[str]:
        if not self._finished_loads():
            return set()
        loaded_files_df = self._named(file_names).join(
            self.loaded_from(folder), "file_name", "left_semi"
        )
        return {row.file_name for row in loaded_files_df.collect()}

    def _named(self, file_names: Collection[str]) -> DataFrame:
        return create_local_df(
            self.warehouse.spark, [(name,) for name in file_names], "file_name string"
        )


def load_landing(
    landing_zone: LandingZone,
    warehouse: Warehouse,
    entities: Iterable[Entity],
    run_time: datetime,
    line_format: LineFormat = STANDARD_CSV,
) -> list[RawLoader]:
    """Load all landed files for the given entities in parallel and return their loaders."""

    def load_entity(entity: Entity) -> RawLoader:
        loader = RawLoader(warehouse, entity, line_format, CHUNK_MARKER)
        loader.load(landing_zone.folder(entity), landing_zone.names(entity), run_time)
        return loader

    return map_in_parallel(warehouse.spark, load_entity, entities)


def read_loaded_deliveries(warehouse: Warehouse) -> Deliveries:
    """Return the warehouse's raw tables as the input for a refresh."""
    return Deliveries(warehouse.spark, lambda entity: warehouse.raw(entity).read())
