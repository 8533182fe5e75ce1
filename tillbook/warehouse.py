"""Warehouse storage layout: one directory per layer, with one subdirectory per table."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.times import month_label
from tillbook.model import ENTITIES, MASTERS, ORDERS, Entity, Master
from tillbook.plans.dimensions import Dimensions
from tillbook.plans.fact import FACT_NAME
from tillbook.session import map_in_parallel, create_scratch_folder, apply_join_settings
from tillbook.sources.folder import Folder
from tillbook.sources.table import Table

LAYERS = ("raw", "staging", "snapshots", "dimensions", "marts", "quarantine", "audit")
CALENDAR_NAME = "dim_dates"
ORDERS_VIEW = "orders_view"


@dataclass(frozen=True)
class Warehouse:
    """Provides access to the tables under a root directory. Getting a table handle does not read or create it."""

    root: Folder

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Warehouse:
        return cls(Folder(apply_join_settings(spark), path))

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space for the lifetime of the application."""
        return cls(create_scratch_folder(apply_join_settings(spark), "warehouse"))

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    def table(self, layer: str, name: str, partition_by: str | None = None) -> Table:
        return Table(self.root / layer / name, partition_by)

    def raw(self, entity: Entity) -> Table:
        return self.table("raw", entity.raw_name)

    def staging(self, entity: Entity) -> Table:
        return self.table("staging", entity.staging_name)

    def snapshot(self, master: Master) -> Table:
        return self.table("snapshots", master.snapshot_name)

    def dimension(self, master: Master) -> Table:
        return self.table("dimensions", master.dimension_name)

    @property
    def calendar(self) -> Table:
        return self.table("dimensions", CALENDAR_NAME)

    def by_order_month(self, name: str) -> Table:
        """Return a mart table of orders or order lines, partitioned by the month of ``order_date``."""
        return self.table("marts", name, partition_by=month_label("order_date"))

    @property
    def fact(self) -> Table:
        return self.by_order_month(FACT_NAME)

    def quarantine(self, target: str) -> Table:
        """Return the quarantine table for rows rejected from the table named ``target``."""
        return self.table("quarantine", target)

    def audit(self, name: str) -> Table:
        return self.table("audit", name)

    def read_dimensions(self) -> Dimensions:
        return {master: self.dimension(master).read() for master in MASTERS}

    def star_schema(self) -> dict[str, Table]:
        """Return the fifteen tables that a refresh writes and validates, keyed by name."""
        return {
            **{entity.staging_name: self.staging(entity) for entity in ENTITIES},
            **{master.snapshot_name: self.snapshot(master) for master in MASTERS},
            **{master.dimension_name: self.dimension(master) for master in MASTERS},
            FACT_NAME: self.fact,
        }

    def register_views(self, *names: str) -> list[str]:
        """Register temp views for the star schema, ``dim_dates`` and ``orders_view``, or only ``names`` if given.

        Views are not materialized and reflect each table at registration time, so register them again after a
        refresh. Returns the registered view names, skipping tables that have not been written.
        """
        orders = self.raw(ORDERS) if self.raw(ORDERS).exists() else self.staging(ORDERS)
        tables = {
            **self.star_schema(),
            CALENDAR_NAME: self.calendar,
            ORDERS_VIEW: orders,
        }

        def register_view(name: str) -> bool:
            if not tables[name].exists():
                self.spark.catalog.dropTempView(name)
                return False
            df = tables[name].read()
            (
                df.select(*ORDERS.columns) if name == ORDERS_VIEW else df
            ).createOrReplaceTempView(name)
            return True

        view_names = [name for name in tables if name in names or not names]
        return list(
            compress(view_names, map_in_parallel(self.spark, register_view, view_names))
        )

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query against the current table contents, using the view names from ``register_views``."""
        self.register_views(*re.findall(r"\w+", query.lower()))
        return self.spark.sql(query)

    def superseded_paths(self) -> list[str]:
        """Return the data directories no longer referenced by any table. Jobs never delete warehouse data."""
        tables = (
            self.table(layer, name)
            for layer in LAYERS
            for name in (self.root / layer).names()
        )
        return [path for table in tables for path in table.superseded_paths()]
