"""Streaming warehouse updates that stay consistent after every delivery, including late-arriving data."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from tillbook.functions.times import utc_now
from tillbook.history.snapshot import Snapshot, rebuild_dimension
from tillbook.mart.repair import follow_new_versions
from tillbook.model import ENTITIES, MASTERS, Master
from tillbook.plans.fact import attach_versions, to_fact_rows
from tillbook.session import run_in_parallel
from tillbook.streaming.inbox import (
    get_batch_partition_name,
    claim_table_ownership,
    rows_of,
)
from tillbook.streaming.sales import receive_pairs
from tillbook.warehouse import Warehouse


@dataclass(frozen=True)
class StreamingWarehouse:
    """Updates the fact table so that it matches a full rebuild after each batch of complete deliveries.

    There is no high-water mark. Late and undated orders are loaded, lines are buffered until their order
    arrives, and existing fact rows are rejoined when a new dimension version affects them.
    """

    warehouse: Warehouse

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.warehouse.spark
        fact = self.warehouse.fact
        claim_table_ownership(fact, *map(self.warehouse.raw, ENTITIES))
        if fact.contents().notes.get("batch_id", -1) >= batch_id:
            return
        # All six entities read from this batch, so cache it to scan the source files only once.
        batch.persist()
        try:
            joined_lines, *extract_times = run_in_parallel(
                spark,
                partial(receive_pairs, self.warehouse, batch, batch_id),
                *(
                    partial(self._capture, master, batch, batch_id)
                    for master in MASTERS
                ),
            )
        finally:
            batch.unpersist()

        dimensions = self.warehouse.read_dimensions()
        new_rows = to_fact_rows(attach_versions(joined_lines, dimensions), utc_now())
        existing_contents, new_contents = run_in_parallel(
            spark,
            partial(
                follow_new_versions,
                fact,
                dimensions,
                since=min(chain(*extract_times), default=None),
            ),
            partial(fact.stage_in_place, new_rows),
        )
        fact.publish(existing_contents + new_contents, batch_id=batch_id)

    def _capture(
        self, master: Master, batch: DataFrame, batch_id: int
    ) -> list[datetime]:
        """Update one entity's snapshot and dimension, and return the batch's extract timestamps."""
        extracts = (
            self.warehouse.raw(master)
            .put(get_batch_partition_name(batch_id), rows_of(batch, master))
            .read()
        )
        run_times = Snapshot.of(self.warehouse, master).apply_all(extracts)
        if run_times or not self.warehouse.dimension(master).exists():
            rebuild_dimension(self.warehouse, master)
        return run_times
