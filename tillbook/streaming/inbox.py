"""Stream deliveries from watched folders, and replay stored deliveries through them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.times import timestamp
from tillbook.model import Entity
from tillbook.operators.relational import union_all
from tillbook.session import map_in_parallel, create_scratch_folder
from tillbook.sources.deliveries import Deliveries
from tillbook.sources.folder import Folder
from tillbook.sources.lines import ANY_FILE_AGE
from tillbook.sources.table import Table

BatchJob = Callable[[DataFrame, int], None]

OWNER_FILE = "_stream"


class StreamOwnershipError(RuntimeError):
    """A table is fed by a stream with another checkpoint, whose batch numbers stand for other rows."""


@dataclass(frozen=True)
class Inbox:
    """A streaming source with one folder per entity. Each delivery is a Parquet subfolder, moved in atomically."""

    root: Folder
    entities: Sequence[Entity]

    def stream(self) -> DataFrame:
        """Union all entity streams, each read with its fixed schema. Use ``rows_of`` to extract one entity."""
        return union_all(map(self._stream_of, self.entities))

    def _stream_of(self, entity: Entity) -> DataFrame:
        folder = self.root / entity.name
        folder.create()
        reader = self.root.spark.readStream.schema(entity.raw_schema).options(
            recursiveFileLookup=True, **ANY_FILE_AGE
        )
        return reader.parquet(folder.path).selectExpr("*", f"'{entity.name}' AS entity")


def rows_of(batch_df: DataFrame, entity: Entity) -> DataFrame:
    """Return one entity's rows from a micro-batch of an inbox stream."""
    return batch_df.filter(f"entity = '{entity.name}'").selectExpr(
        *entity.columns, "run_ts"
    )


def process_available_batches(
    stream_df: DataFrame, job: BatchJob, checkpoint: Folder
) -> None:
    """Resume from ``checkpoint``, process all available data, and stop."""
    writer = stream_df.writeStream.foreachBatch(job).option(
        "checkpointLocation", checkpoint.path
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    raw: Deliveries,
    entities: Sequence[Entity],
    job: BatchJob,
    max_batches: int | None = None,
) -> None:
    """Replay stored deliveries through ``job`` as micro-batches, oldest first.

    With ``max_batches``, consecutive deliveries are grouped into at most that many batches. The stream
    stops between batches, so every batch after the first restarts from the checkpoint.
    """
    root = create_scratch_folder(raw.spark, "replay")
    inbox = Inbox(root / "inbox", entities)
    staging_folder = root / "waiting"
    batch_filters = _build_arrival_filters(raw.run_times(entities), max_batches)

    def stage_batch(entity_batch: tuple[Entity, int]) -> None:
        entity, index = entity_batch
        raw[entity].filter(batch_filters[index]).write.parquet(
            staging_folder.path_of(f"{entity.name}-{index}")
        )

    map_in_parallel(
        raw.spark,
        stage_batch,
        [(entity, index) for entity in entities for index in range(len(batch_filters))],
    )
    stream_df = inbox.stream()
    for index in range(len(batch_filters)):
        for entity in entities:
            staging_folder.move(
                f"{entity.name}-{index}",
                (inbox.root / entity.name).path_of(f"delivery-{index}"),
            )
        process_available_batches(stream_df, job, root / "progress")


def _build_arrival_filters(
    run_times: Sequence[datetime], max_batches: int | None
) -> list[str]:
    """Build SQL predicates that split the runs into consecutive batches, or one empty batch if there are no runs."""
    n_batches = min(max_batches or len(run_times), len(run_times))
    groups = (
        run_times[
            len(run_times) * i // n_batches : len(run_times) * (i + 1) // n_batches
        ]
        for i in range(n_batches)
    )
    return [
        f"run_ts BETWEEN {timestamp(group[0])} AND {timestamp(group[-1])}"
        for group in groups
    ] or ["false"]


def get_batch_partition_name(batch_id: int) -> str:
    """Return the partition name for a micro-batch, so that a retry overwrites only that batch's output."""
    return f"batch-{batch_id:06d}"


def get_stream_id(spark: SparkSession) -> str:
    """Return the ID of the streaming query running on this thread. Spark persists it in the checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


def claim_table_ownership(*tables: Table) -> None:
    """Mark tables that track batch IDs as owned by the current stream, or raise if another stream owns any."""
    stream_id = get_stream_id(tables[0].spark)
    unclaimed = [table for table in tables if not table.folder.holds(OWNER_FILE)]
    for table in tables:
        if table not in unclaimed and table.folder.read_text(OWNER_FILE) != stream_id:
            raise StreamOwnershipError(
                f"{table.folder.path} belongs to a stream with another checkpoint; resume that one."
            )
    for table in unclaimed:
        table.folder.write_text(OWNER_FILE, stream_id)
