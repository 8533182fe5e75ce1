"""The raw layer: source rows, each tagged with the ``run_ts`` of the run it was delivered for."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.times import timestamp, utc_now
from tillbook.model import ENTITIES, Entity
from tillbook.operators.relational import union_all
from tillbook.session import apply_join_settings


@dataclass(frozen=True)
class Deliveries:
    """Raw DataFrames indexed by entity, as in ``raw[ORDERS]``. Tables are loaded lazily."""

    spark: SparkSession
    rows_of: Callable[[Entity], DataFrame]

    def __getitem__(self, entity: Entity) -> DataFrame:
        return self.rows_of(entity)

    def until(self, run_time: datetime) -> Deliveries:
        """Return the deliveries up to and including ``run_time``."""
        return self._where(f"run_ts <= {timestamp(run_time)}")

    def before(self, run_time: datetime) -> Deliveries:
        return self._where(f"run_ts < {timestamp(run_time)}")

    def after(self, run_time: datetime) -> Deliveries:
        return self._where(f"run_ts > {timestamp(run_time)}")

    def run_times(self, entities: Iterable[Entity] = ENTITIES) -> list[datetime]:
        """Return the distinct run timestamps across the given entities, oldest first."""
        return run_times(
            union_all(self[entity].select("run_ts") for entity in entities)
        )

    def last_run(self, entities: Iterable[Entity] = ENTITIES) -> datetime:
        """Return the entities' latest run timestamp, or the current UTC time if they have no deliveries."""
        return max(self.run_times(entities), default=utc_now())

    def _where(self, condition: str) -> Deliveries:
        return Deliveries(self.spark, lambda entity: self[entity].filter(condition))


def read_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    """Lazily read a folder of ``raw_<entity>.parquet`` tables and feeds using their fixed schemas."""

    @cache
    def read_entity(entity: Entity) -> DataFrame:
        table_name = entity.raw_name if entity in ENTITIES else entity.name
        return spark.read.schema(entity.raw_schema).parquet(
            f"{data_dir}/{table_name}.parquet"
        )

    return Deliveries(apply_join_settings(spark), read_entity)


def run_times(rows: DataFrame) -> list[datetime]:
    """Return the distinct ``run_ts`` values, one per warehouse run, oldest first."""
    return sorted(row.run_ts for row in rows.select("run_ts").distinct().collect())


def filter_by_delivery(rows: DataFrame, run_time: datetime) -> DataFrame:
    """Return the rows delivered for ``run_time``. For master data, this is one full extract."""
    return rows.filter(f"run_ts = {timestamp(run_time)}")
