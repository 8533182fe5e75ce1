"""Relational helpers that preserve parallelism under data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def aggregate(rows: DataFrame, by: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by SQL expressions and compute SQL aggregates, each aliased to its keyword."""
    aggregates = [
        expr(f"{expression} AS {name}") for name, expression in measures.items()
    ]
    return rows.groupBy(*map(expr, by)).agg(*aggregates)


def prepare_for_skew_join(rows: DataFrame, *keys: str) -> DataFrame:
    """Prepare a DataFrame that was grouped or windowed by ``keys`` for a join whose other side may be skewed.

    Adaptive query execution (AQE) splits a skewed partition only if both join sides come directly from a shuffle.
    A side already partitioned by the join key is not shuffled, which silently disables that optimization.
    Recomputing the key hides the partitioning from the planner. It costs nothing if the side is broadcast.
    """
    return rows.withColumns({key: expr(f"greatest({key}, {key})") for key in keys})


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a per-key summary, allowing AQE to split skewed partitions of ``rows`` across tasks."""
    return rows.join(prepare_for_skew_join(summary, *keys), list(keys), how)


def get_max_row_per_key(
    rows: DataFrame, key: str, order_by: Sequence[str], **measures: str
) -> DataFrame:
    """Return the maximum row per key by the ``order_by`` columns (nulls sort lowest), plus any measures.

    Uses an aggregate instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    max_rows = aggregate(
        rows, [key], winner=f"max(struct({', '.join(order_by)}))", **measures
    )
    return max_rows.select(key, "winner.*", *measures)
