"""Streaming ingestion of files as they land, replacing manually maintained file lists."""

from pyspark.sql import DataFrame

from tillbook.functions.times import utc_now
from tillbook.ingest.loader import RawLoader
from tillbook.sources.folder import Folder
from tillbook.sources.lines import stream_lines
from tillbook.streaming.inbox import (
    get_batch_partition_name,
    process_available_batches,
    get_stream_id,
)


def load_new_files(loader: RawLoader, folder: Folder, checkpoint: Folder) -> None:
    """Load every file in ``folder`` that is not yet in the loader's table, exactly once.

    Files are deduplicated against the loader's load history; the checkpoint only avoids rereading old files. So
    multiple watched folders and explicit file loads can write to one table, and a lost checkpoint can be replaced.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_name = (
            f"stream-{get_stream_id(folder.spark)}-{get_batch_partition_name(batch_id)}"
        )
        new_lines_df = loader.data_lines(batch_df).join(
            loader.loaded_from(folder, apart_from_load=load_name),
            "file_name",
            "left_anti",
        )
        loader.append(new_lines_df, folder, load_name, utc_now())

    process_available_batches(
        stream_lines(folder, loader.line_format.line_ending, loader.volume_mark),
        load_batch,
        checkpoint,
    )
