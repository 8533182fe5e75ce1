"""Roll back a faulty run's master data extracts from the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame

from tillbook.history.snapshot import Snapshot, rebuild_dimension
from tillbook.mart.repair import rematch, find_rematch_candidates
from tillbook.model import MASTERS, Master
from tillbook.quality.audits import find_orphan_keys
from tillbook.session import map_in_parallel
from tillbook.sources.deliveries import Deliveries
from tillbook.warehouse import Warehouse


def roll_back_run(
    raw: Deliveries, warehouse: Warehouse, faulty_run: datetime
) -> DataFrame:
    """Roll back a run's extracts from the snapshots, dimensions and fact table. Return the changed fact rows.

    ``raw`` must contain the other extracts. Orders, lines, measures and load times are preserved. Attributes can
    change while the key stays the same, so every fact row's values are checked, but only candidate rows are rematched
    and only changed rows are written. Each table is updated atomically. The rollback is idempotent: retry it after
    a failure; rerunning it after success changes no rows.

    A refresh stages the latest extract. If that is the faulty one, deliver a corrected extract before the next refresh.
    """

    def roll_back_master(master: Master) -> None:
        Snapshot.of(warehouse, master).withdraw(raw[master], faulty_run)
        rebuild_dimension(warehouse, master)

    map_in_parallel(warehouse.spark, roll_back_master, MASTERS)
    fact = warehouse.fact
    dimensions = warehouse.read_dimensions()
    changed, unchanged = rematch(
        fact, find_rematch_candidates(fact.contents(), dimensions), dimensions
    )
    if orphan := find_orphan_keys((unchanged + changed).read(), dimensions).first():
        raise RuntimeError(
            f"The corrected fact would hold a {orphan.column_name} that no dimension has."
        )
    if changed.folders:
        fact.publish(unchanged + changed)
    return changed.read()
