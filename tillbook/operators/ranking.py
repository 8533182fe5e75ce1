"""Exact ranking without moving an entire table or group into a single partition."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from tillbook.operators.relational import aggregate
from tillbook.session import map_in_parallel, materialize


def count_smaller_values(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct non-null ``value`` with the count of ``smaller`` rows and the non-null ``total``.

    The distinct values are range-partitioned. Each partition computes a running count, offset by the sizes
    of the preceding partitions, so the only global window runs over one row per partition.
    """
    counts = aggregate(
        df.filter(f"{column} IS NOT NULL"), [f"{column} AS value"], copies="count(*)"
    )
    partitioned = materialize(
        counts.repartitionByRange("value").withColumn("range_no", spark_partition_id())
    )
    offsets = aggregate(partitioned, ["range_no"], size="sum(copies)").selectExpr(
        "range_no",
        "sum(size) OVER (ORDER BY range_no) - size AS before",
        "sum(size) OVER () AS total",
    )
    local_rank_expr = "sum(copies) OVER (PARTITION BY range_no ORDER BY value) - copies"
    return partitioned.join(offsets, "range_no").selectExpr(
        "value", f"before + {local_rank_expr} AS smaller", "total"
    )


def with_quantile_scores(
    df: DataFrame, score_columns: Mapping[str, str], levels: int
) -> DataFrame:
    """Add a quantile score from 1 to ``levels`` for each entry of ``score_columns`` (score name to input column).

    With L of N rows strictly smaller, the score is ``1 + floor(levels * L / N)``, so ties share a
    score. Rows are compared against a small array of quantile boundaries and are not shuffled.
    ``df`` is read once per score and should be materialized.
    """
    boundary_levels = range(1, levels)

    def compute_boundaries(column: str) -> DataFrame:
        boundary_exprs = (
            f"min(IF({levels} * smaller >= {level} * total, value, NULL))"
            for level in boundary_levels
        )
        return count_smaller_values(df, column).selectExpr(
            f"array({', '.join(boundary_exprs)})"
        )

    scored = df
    all_boundaries = map_in_parallel(
        df.sparkSession, compute_boundaries, score_columns.values()
    )
    for (score_name, column), boundaries in zip(score_columns.items(), all_boundaries):
        scored = (
            scored.withColumn("level_starts", boundaries.scalar())
            .withColumn(
                score_name,
                expr(f"1 + size(filter(level_starts, start -> {column} >= start))"),
            )
            .drop("level_starts")
        )
    return scored
