"""Versioned Parquet tables with atomic commits, so that readers never see a partial write.

Overwriting a Parquet folder deletes it first, so a failure loses the table. Here every write goes to a
new folder and is committed by a small versioned manifest that lists the table's folders. Unchanged
folders are referenced again rather than copied. A table supports only one writer at a time.

Row-level deletes are merge-on-read. Row locations are written to position delete files, which readers apply
with an anti-join until ``compact`` rewrites the affected partitions. Packing the positions into bitmasks lets
even large deletes be broadcast, so that reads do not shuffle the table.
"""

from __future__ import annotations

import json
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from tillbook.operators.relational import aggregate, union_all
from tillbook.sources.folder import Folder

VERSIONS_DIR = "_versions"
WRITE_PREFIX = "write-"
PARTITION_COLUMN = "part"
DEFAULT_PARTITION = "all"
# Hexadecimal keys make up most of the warehouse's data, and Snappy cannot compress them.
COMPRESSION = "zstd"

# A row's physical location. It distinguishes duplicate rows and stays valid when the table is moved.
RELATIVE_FILE_PATH = f"substring_index(_metadata.file_path, '/{WRITE_PREFIX}', -1)"
ROW_LOCATION_COLUMNS = {
    "place_folder": f"'{WRITE_PREFIX}' || regexp_extract({RELATIVE_FILE_PATH}, '^(.*)/')",
    "place_file": f"xxhash64({RELATIVE_FILE_PATH})",
    "place_row": "_metadata.row_index",
}

# Each bitmask covers 1,024 consecutive rows of a file and takes about 180 bytes.
MASK_WORDS = 16
MASK_NO = f"place_row div {64 * MASK_WORDS}"
WORD_NO = f"int(place_row div 64 % {MASK_WORDS})"
ROW_BIT = "shiftleft(1L, int(place_row % 64))"
MAX_BROADCAST_MASKS = 500_000


@dataclass(frozen=True)
class Manifest:
    """Fully written Parquet folders under ``root``, each mapped to its partition.

    ``removals`` maps each folder with deleted rows to its position delete folders, and
    ``mask_counts`` gives the number of bitmasks needed for each delete folder.
    """

    root: Folder
    schema: StructType
    folders: Mapping[str, str]
    notes: Mapping[str, Any] = field(default_factory=dict)
    removals: Mapping[str, Sequence[str]] = field(default_factory=dict)
    mask_counts: Mapping[str, int] = field(default_factory=dict)

    @property
    def partitions(self) -> list[str]:
        return sorted(set(self.folders.values()))

    @property
    def removal_lists(self) -> list[str]:
        return sorted(set().union(*self.removals.values()))

    def only(self, partitions: Iterable[str]) -> Manifest:
        selected = set(partitions)
        folders = {
            path: name for path, name in self.folders.items() if name in selected
        }
        removals = {
            path: delete_folders
            for path, delete_folders in self.removals.items()
            if path in folders
        }
        return replace(self, folders=folders, removals=removals)

    def without(self, partitions: Iterable[str]) -> Manifest:
        return self.only(set(self.partitions) - set(partitions))

    def sources(self) -> dict[str, list[str]]:
        """Return each partition's data and delete folders. If these are unchanged, so are the partition's rows."""
        manifests = {name: self.only([name]) for name in self.partitions}
        return {
            name: sorted([*manifest.folders, *manifest.removal_lists])
            for name, manifest in manifests.items()
        }

    def as_partition(self, name: str) -> Manifest:
        return replace(self, folders=dict.fromkeys(self.folders, name))

    def select(self, columns: Iterable[str]) -> Manifest:
        return replace(self, schema=StructType([self.schema[name] for name in columns]))

    def __add__(self, newer: Manifest) -> Manifest:
        return replace(
            newer,
            folders={**self.folders, **newer.folders},
            removals={**self.removals, **newer.removals},
            mask_counts={**self.mask_counts, **newer.mask_counts},
        )

    def read(self) -> DataFrame:
        """Read the current rows, with deletes applied."""
        return (
            self.read_with_places().drop(*ROW_LOCATION_COLUMNS)
            if self.removals
            else self.read_files()
        )

    def read_with_places(self) -> DataFrame:
        """Read the current rows with ``ROW_LOCATION_COLUMNS``. Only folders with deletes are anti-joined."""

        def scan_with_locations(folders: Iterable[str]) -> DataFrame:
            return self._scan(folders).selectExpr(
                "*",
                *(f"{expr} AS {name}" for name, expr in ROW_LOCATION_COLUMNS.items()),
            )

        if not self.folders:
            return self.read_files().selectExpr(
                "*", "'' AS place_folder", "0L AS place_file", "0L AS place_row"
            )
        folders_without_deletes = [
            path for path in self.folders if path not in self.removals
        ]
        if not self.removals:
            return scan_with_locations(folders_without_deletes)
        remaining_df = self._without_removed(scan_with_locations(self.removals)).select(
            *self.schema.names, *ROW_LOCATION_COLUMNS
        )
        return (
            scan_with_locations(folders_without_deletes).union(remaining_df)
            if folders_without_deletes
            else remaining_df
        )

    def read_files(self) -> DataFrame:
        """Read all rows in the data files, without applying deletes."""
        if not self.folders:
            return self.root.spark.createDataFrame([], self.schema).limit(0)
        return self._scan(self.folders)

    def _without_removed(self, df: DataFrame) -> DataFrame:
        deletes_df = self._scan(
            self.removal_lists, "place_file bigint, place_row bigint"
        )
        if (
            sum(self.mask_counts.get(name, math.inf) for name in self.removal_lists)
            > MAX_BROADCAST_MASKS
        ):
            return df.join(deletes_df, deletes_df.columns, "left_anti")
        word_exprs = ", ".join(
            f"bit_or(IF({WORD_NO} = {index}, {ROW_BIT}, 0L))"
            for index in range(MASK_WORDS)
        )
        masks_df = aggregate(
            deletes_df,
            ["place_file AS mask_file", f"{MASK_NO} AS mask_no"],
            mask=f"array({word_exprs})",
        )
        is_deleted = F.expr(
            f"place_file = mask_file AND {MASK_NO} = mask_no AND (mask[{WORD_NO}] & {ROW_BIT}) != 0"
        )
        return df.join(broadcast(masks_df), is_deleted, "left_anti")

    def _scan(self, folders: Iterable[str], schema: str | None = None) -> DataFrame:
        return self.root.spark.read.schema(schema or self.schema).parquet(
            *map(self.root.path_of, folders)
        )


@dataclass(frozen=True)
class DeleteResult:
    """A staged delete: the manifest to publish (``rest``), the deleted ``rows`` and their ``count``."""

    rest: Manifest
    rows: DataFrame
    count: int


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table. ``partition_by`` is a SQL expression for each row's partition value."""

    folder: Folder
    partition_by: str | None = None

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    @property
    def _pointers(self) -> Folder:
        return self.folder / VERSIONS_DIR

    def exists(self) -> bool:
        return bool(self._pointers.names())

    def contents(self) -> Manifest:
        """Return the latest published manifest, or one with no folders or columns before the first write."""
        versions = self._pointers.names()
        if not versions:
            return Manifest(self.folder, StructType(), {})
        metadata = json.loads(self._pointers.read_text(versions[-1]))
        schema = StructType.fromJson(metadata["schema"])
        removals = metadata.get("removals", {})
        mask_counts = metadata.get("mask_counts", {})
        return Manifest(
            self.folder,
            schema,
            metadata["folders"],
            metadata["notes"],
            removals,
            mask_counts,
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        manifest = self.contents()
        if not manifest.schema.fields:
            raise FileNotFoundError(f"No table has been written to {self.folder.path}.")
        return manifest.read()

    def stage(self, rows: DataFrame, split_by: str | None = None) -> Manifest:
        """Write rows that stay invisible to readers until they are published.

        Rows are first rebalanced by table partition, to produce well-sized files and split skewed
        partitions across tasks. With ``split_by``, a SQL expression, each task instead partitions
        its own output by that expression, without a shuffle.
        """
        name = WRITE_PREFIX + uuid.uuid4().hex
        target = self.folder / name
        partition_expr = split_by or self.partition_by
        if partition_expr is None:
            rows.write.parquet(target.path, compression=COMPRESSION)
            return Manifest(self.folder, rows.schema, {name: DEFAULT_PARTITION})
        output_df = rows.withColumn(PARTITION_COLUMN, F.expr(partition_expr))
        if split_by is None:
            output_df = output_df.hint("rebalance", PARTITION_COLUMN)
        output_df.write.partitionBy(PARTITION_COLUMN).parquet(
            target.path, compression=COMPRESSION
        )
        folders = {
            f"{name}/{entry}": entry.removeprefix(f"{PARTITION_COLUMN}=")
            for entry in target.names()
        }
        return Manifest(self.folder, rows.schema, folders)

    def stage_in_place(self, rows: DataFrame) -> Manifest:
        """Like ``stage``, for rows too wide to reshuffle: each task writes one file per table partition it holds."""
        return self.stage(rows, self.partition_by)

    def stage_removal(self, manifest: Manifest, rows: DataFrame) -> DeleteResult:
        """Stage position deletes for ``rows`` from ``manifest.read_with_places()``. No data file is modified."""
        staged_deletes = Table(self.folder).stage(rows.hint("rebalance"))
        delete_stats = aggregate(
            staged_deletes.read(),
            ["place_folder"],
            n_rows="count(*)",
            n_masks=f"count(DISTINCT place_file, {MASK_NO})",
        ).collect()
        removals = {
            path: [*manifest.removals.get(path, ()), *staged_deletes.folders]
            for path, _, _ in delete_stats
        }
        mask_counts = dict.fromkeys(
            staged_deletes.folders, sum(stats.n_masks for stats in delete_stats)
        )
        new_manifest = manifest + replace(
            manifest, removals=removals, mask_counts=mask_counts
        )
        return DeleteResult(
            new_manifest,
            staged_deletes.read().drop(*ROW_LOCATION_COLUMNS),
            sum(stats.n_rows for stats in delete_stats),
        )

    def publish(self, manifest: Manifest, **notes: Any) -> None:
        """Atomically commit ``manifest`` as the next version, along with ``notes`` such as the last run applied."""
        versions = self._pointers.names()
        next_version = int(versions[-1].removesuffix(".json")) + 1 if versions else 1
        previous_notes = (
            json.loads(self._pointers.read_text(versions[-1]))["notes"]
            if versions
            else {}
        )
        delete_folders = manifest.removal_lists
        metadata = {
            "schema": manifest.schema.jsonValue(),
            "folders": dict(manifest.folders),
            "removals": dict(manifest.removals),
            "mask_counts": {
                name: count
                for name, count in manifest.mask_counts.items()
                if name in delete_folders
            },
            "notes": {**previous_notes, **notes},
        }
        self._pointers.write_text(f"{next_version:010d}.json", json.dumps(metadata))

    def overwrite(self, rows: DataFrame, **notes: Any) -> Manifest:
        """Replace all rows and return the new manifest. ``rows`` may be derived from this table."""
        staged = self.stage(rows)
        self.publish(staged, **notes)
        return staged

    def put(self, partition: str, rows: DataFrame) -> Manifest:
        """Add or overwrite the named partition and return its manifest. Retries are idempotent."""
        staged = self.stage(rows).as_partition(partition)
        self.publish(self.contents().without([partition]) + staged)
        return staged

    def compact(self) -> list[str]:
        """Rewrite partitions that loads have fragmented or that have deletes, and return their names.

        Afterwards the data files contain only current rows, and the old files appear in ``superseded_paths``.
        Each partition is scanned separately, so a task merges small files from a single partition without a shuffle.
        """
        if self.partition_by is None:
            raise ValueError(
                f"{self.folder.path} has no partitioning by which to regroup its rows."
            )
        manifest = self.contents()
        multi_folder_partitions = {
            name
            for name, n_folders in Counter(manifest.folders.values()).items()
            if n_folders > 1
        }
        compacted_folders = set(manifest.notes.get("compacted", ()))
        new_folders = (
            path for path in manifest.folders if path not in compacted_folders
        )
        multi_file_partitions = {
            manifest.folders[path]
            for path in new_folders
            if len((self.folder / path).names()) > 1
        }
        partitions_to_compact = sorted(
            multi_folder_partitions
            | multi_file_partitions
            | {manifest.folders[path] for path in manifest.removals}
        )
        if partitions_to_compact:
            rows = union_all(
                manifest.only([name]).read() for name in partitions_to_compact
            )
            new_manifest = manifest.without(
                partitions_to_compact
            ) + self.stage_in_place(rows)
            self.publish(new_manifest, compacted=sorted(new_manifest.folders))
        return partitions_to_compact

    def superseded_paths(self) -> list[str]:
        """Return unreferenced folders and old manifest files, for a retention job to delete between runs."""
        manifest = self.contents()
        referenced = {*manifest.folders, *manifest.removal_lists}
        referenced_write_dirs = {path.partition("/")[0] for path in referenced}
        unreferenced = [
            f"{VERSIONS_DIR}/{version}" for version in self._pointers.names()[:-1]
        ]
        for write_dir in self.folder.names():
            if write_dir not in referenced_write_dirs:
                unreferenced.append(write_dir)
            elif write_dir not in referenced:
                unreferenced.extend(
                    {
                        f"{write_dir}/{entry}"
                        for entry in (self.folder / write_dir).names()
                    }
                    - referenced
                )
        return [self.folder.path_of(path) for path in sorted(unreferenced)]
