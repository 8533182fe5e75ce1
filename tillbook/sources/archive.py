"""Read Parquet archives of landed files (one row per line) and restore them as text files."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, url_decode

from tillbook.model import CATALOGUE, ENTITIES, Entity
from tillbook.operators.relational import aggregate, union_all
from tillbook.session import map_in_parallel, create_local_df, create_scratch_folder
from tillbook.sources.folder import Folder

ARCHIVE_SCHEMA = "file_name string, line_no bigint, table_name string, line_text string, landed_at timestamp_ntz"
LINES_PER_CHUNK = 1_000_000
# Cannot collide with a restored file name, because ``encode_file_name`` percent-encodes dots.
CHUNK_MARKER = ".continued-"


@dataclass(frozen=True)
class LandedFile:
    table_name: str
    name: str
    landed_at: datetime


@dataclass(frozen=True)
class LandingZone:
    """Landed files on disk, in one folder per target table."""

    root: Folder
    files: tuple[LandedFile, ...]

    def folder(self, entity: Entity) -> Folder:
        return self.root / entity.name

    def arrivals(self, entity: Entity) -> list[list[str]]:
        """Return the entity's file names grouped by landing time, earliest first."""
        names_by_time: dict[datetime, list[str]] = {}
        for file in self.files:
            if file.table_name == entity.name:
                names_by_time.setdefault(file.landed_at, []).append(file.name)
        return [names_by_time[landed_at] for landed_at in sorted(names_by_time)]

    def names(self, entity: Entity) -> list[str]:
        return [name for batch in self.arrivals(entity) for name in batch]


def csv_lines(
    spark: SparkSession, data_dir: str, entities: Iterable[Entity] = ENTITIES
) -> DataFrame:
    """Read the archived CSV lines for the given entities."""
    return _read_archive(spark, f"{data_dir}/csv_lines.parquet", entities)


def json_lines(
    spark: SparkSession, data_dir: str, entities: Iterable[Entity] = CATALOGUE
) -> DataFrame:
    """Read the archived JSON lines for the given entities."""
    return _read_archive(spark, f"{data_dir}/json_lines.parquet", entities)


def _read_archive(
    spark: SparkSession, path: str, entities: Iterable[Entity]
) -> DataFrame:
    lines_df = spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    return lines_df.filter(col("table_name").isin([entity.name for entity in entities]))


def restore_files(
    lines_df: DataFrame, lines_per_volume: int = LINES_PER_CHUNK
) -> LandingZone:
    """Restore archived lines as text files in shared scratch storage.

    Executors write the text; the driver collects only the file listing, to rename the output. Large files
    are written in chunks, so that no task sorts more than ``lines_per_volume`` lines of a file.
    """
    spark = lines_df.sparkSession
    root = create_scratch_folder(spark, "landing")
    file_id_expr = "md5(concat(table_name, '/', file_name))"
    chunk_index_expr = f"(line_no - 1) div {lines_per_volume}"
    listing = aggregate(
        lines_df,
        ["table_name", "file_name"],
        file_id=file_id_expr,
        landed_at="min(landed_at)",
        has_first_line="bool_or(line_no = 1)",
        volumes=f"array_union(array(0L), collect_set({chunk_index_expr}))",
    ).collect()

    # Insert an empty placeholder where line 1 is missing, so that skipping the header does not drop a data row.
    placeholder_rows = [
        (file.table_name, file.file_name, 1, "")
        for file in listing
        if not file.has_first_line
    ]
    placeholder_df = create_local_df(
        spark,
        placeholder_rows,
        "table_name string, file_name string, line_no bigint, line_text string",
    )
    staging_folder = root / "unnamed"
    (
        union_all([lines_df, placeholder_df])
        .selectExpr(
            f"concat({file_id_expr}, '-', {chunk_index_expr}) AS volume",
            "line_no",
            "line_text",
        )
        .repartition("volume")
        .sortWithinPartitions("volume", "line_no")
        .drop("line_no")
        .write.partitionBy("volume")
        .option("maxRecordsPerFile", 0)
        .text(staging_folder.path, compression="none")
    )

    def move_to_landing_zone(file: Row) -> LandedFile:
        folder = root / file.table_name
        name = encode_file_name(file.file_name)
        folder.create()
        for index in file.volumes:
            chunk_folder = staging_folder / f"volume={file.file_id}-{index}"
            (part_file,) = chunk_folder.names()
            chunk_folder.move(
                part_file,
                folder.path_of(f"{name}{CHUNK_MARKER}{index:05d}" if index else name),
            )
        return LandedFile(file.table_name, name, file.landed_at)

    return LandingZone(
        root, tuple(map_in_parallel(spark, move_to_landing_zone, listing))
    )


def encode_file_name(file_name: str) -> str:
    """Percent-encode characters that would make Spark treat the name as a path, hidden file or compressed file."""
    stem = file_name.removesuffix(".csv")
    escaped = quote(stem, safe="").replace(".", "%2E") + file_name[len(stem) :]
    return (
        f"%{ord(escaped[0]):X}{escaped[1:]}"
        if escaped.startswith(("_", "."))
        else escaped
    )


def with_archived_names(df: DataFrame) -> DataFrame:
    """Decode the ``file_name`` of rows read from restored files back to the original name in the archive."""
    return df.withColumn("file_name", url_decode("file_name"))
