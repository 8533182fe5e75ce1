"""Staging layer: the current state of each source, unchanged except for dropping audit columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.model import Entity, Master
from tillbook.sources.deliveries import Deliveries


def get_latest_extract(extracts: DataFrame) -> DataFrame:
    """Return the rows with the latest ``run_ts``."""
    return extracts.filter(col("run_ts") == extracts.selectExpr("max(run_ts)").scalar())


def stage_entity(raw: Deliveries, entity: Entity) -> DataFrame:
    """Return all delivered rows of a transaction table, or the latest extract of a master table.

    Nothing is trimmed, filtered or deduplicated, so that data quality tests can detect source defects.
    """
    df = get_latest_extract(raw[entity]) if isinstance(entity, Master) else raw[entity]
    return df.select(*entity.columns)
