"""Spark session utilities: join configuration, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.sources.folder import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8

JOIN_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Treat a partition as skewed once it exceeds a normal task size. Spark's defaults (256 MB and five times the
    # median) allow partitions that decompress to more than a task can sort in memory.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def apply_join_settings(spark: SparkSession) -> SparkSession:
    """Apply the join settings that the jobs rely on, without overriding any the user has set."""
    for key, value in JOIN_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create a temporary folder accessible to all executors. It is deleted when the application exits."""
    folder = _get_unique_folder(spark, _get_checkpoint_root(spark), prefix)
    folder.create_temporary()
    return folder


def _get_unique_folder(spark: SparkSession, parent: str, prefix: str) -> Folder:
    return Folder(spark, parent) / f"{prefix}-{uuid.uuid4().hex}"


def _get_checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    local_root = _get_unique_folder(spark, tempfile.gettempdir(), "tillbook")
    local_root.create_temporary()
    context.setCheckpointDir(local_root.path)
    return context.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed only once.

    The result survives executor loss, has truncated lineage, and has a known size, which
    Spark uses to decide whether to broadcast it in later joins.
    """
    return _materialize_to_folder(
        create_scratch_folder(rows.sparkSession, "step"), rows
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on exit so that they do not accumulate in long-running jobs."""
    folder = _get_unique_folder(
        rows.sparkSession, _get_checkpoint_root(rows.sparkSession), "step"
    )
    cleanup = folder.create_temporary()
    try:
        yield _materialize_to_folder(folder, rows)
    finally:
        cleanup()


def _materialize_to_folder(folder: Folder, rows: DataFrame) -> DataFrame:
    rows.write.parquet(folder.path_of("rows"))
    return folder.spark.read.schema(rows.schema).parquet(folder.path_of("rows"))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of known size from a small Python collection, such as rules or file names."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently. A failure is raised only after all jobs have finished."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item concurrently and return the results in input order."""
    return run_in_parallel(spark, *(partial(func, item) for item in items))
