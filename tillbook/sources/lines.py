"""Read landed text files as ``(file_name, line_text)`` rows, in batch or streaming mode.

Files are read as plain text because Spark's CSV reader drops blank lines before it picks the header
and does not report why a line failed to parse. Large files are split across tasks as usual.

A very large file may land in chunks (``name``, ``name<marker>00001`` and so on), so that it can also be written
in parallel. Readers given the chunk marker treat the chunks as one file; otherwise each is a separate file.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tillbook.functions.text import literal
from tillbook.sources.folder import Folder

# By default, a file stream silently skips files last modified more than a week before the newest file.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


def list_file_chunks(
    folder: Folder, file_names: Collection[str], chunk_marker: str | None
) -> list[str]:
    """Return ``file_names`` plus their additional chunks in ``folder``. Without a marker, the folder is not listed."""
    requested = set(file_names)
    chunk_names = (
        (
            name
            for name in folder.names()
            if name.partition(chunk_marker)[0] in requested
        )
        if chunk_marker
        else ()
    )
    return sorted(requested.union(chunk_names))


def read_lines(
    folder: Folder,
    file_names: Collection[str],
    line_ending: str,
    chunk_marker: str | None,
) -> DataFrame:
    """Read the lines of the given files, all of which must exist. No other file in the folder is opened."""
    chunk_names = list_file_chunks(folder, file_names, chunk_marker)
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder.path_of(name))
        for name in chunk_names
    ]
    try:
        return _with_file_metadata(
            folder.spark.read.text(paths, lineSep=line_ending), chunk_marker
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(error.getMessageParameters()["path"]) from error


def stream_lines(
    folder: Folder, line_ending: str, chunk_marker: str | None
) -> DataFrame:
    """Stream the lines of every file that lands in the folder."""
    text_df = folder.spark.readStream.options(**ANY_FILE_AGE).text(
        folder.path, lineSep=line_ending
    )
    return _with_file_metadata(text_df, chunk_marker)


def drop_first_lines(lines_df: DataFrame) -> DataFrame:
    """Drop the first line of every file, regardless of content. ``lines_df`` must come directly from the reader.

    That line is the first row of the file's first split. Finding it in SQL would need a window function
    and a full shuffle; comparing adjacent rows in Arrow batches finds it during the scan.
    """

    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key = ""
        for batch in filter(len, batches):
            file_keys = pc.if_else(batch["in_first_split"], batch["file_name"], "")
            previous_keys = pa.concat_arrays(
                [pa.array([last_key], file_keys.type), file_keys[:-1]]
            )
            last_key = file_keys[-1].as_py()
            yield batch.filter(
                pc.or_(pc.equal(file_keys, ""), pc.equal(file_keys, previous_keys))
            )

    return lines_df.mapInArrow(drop_headers, lines_df.schema)


def _with_file_metadata(text_df: DataFrame, chunk_marker: str | None) -> DataFrame:
    # Spark reports URI-encoded file names, in which a plus sign is literal and must not decode to a space.
    chunk_name = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    file_name = chunk_name
    in_first_split = "_metadata.file_block_start = 0"
    if chunk_marker:
        file_name = f"substring_index({chunk_name}, {literal(chunk_marker)}, 1)"
        in_first_split += f" AND NOT contains({chunk_name}, {literal(chunk_marker)})"
    return text_df.selectExpr(
        f"{file_name} AS file_name",
        "value AS line_text",
        f"{in_first_split} AS in_first_split",
    )
