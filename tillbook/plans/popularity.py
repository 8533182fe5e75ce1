"""Identify the few products on most order lines. Broadcasting them is cheaper than shuffling their lines."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import DataFrame

from tillbook.operators.relational import aggregate, union_all
from tillbook.session import materialized

# The columns used by the fact table take about 150 bytes per product version.
MAX_BROADCAST_VERSIONS = 500_000
MIN_LINES_PER_VERSION = 4


@contextmanager
def popular_products(
    items: DataFrame, versions: DataFrame
) -> Iterator[DataFrame | None]:
    """Yield the product IDs with the most ``items`` per version, up to the broadcast limit, or None if none qualify.

    The IDs remain readable until the context exits. They only affect the join strategy, never the join result.
    """
    product_refs = [
        items.selectExpr("order_item_product_id AS product_id", "1 AS line"),
        versions.selectExpr("product_id", "1 AS version"),
    ]
    counts = aggregate(
        union_all(product_refs),
        ["product_id"],
        n_lines="count(line)",
        n_versions="count(version)",
    )
    candidates = counts.filter(
        f"n_versions > 0 AND n_lines >= {MIN_LINES_PER_VERSION} * n_versions"
    )
    tier_expr = "int(4 * log2(n_lines / n_versions)) AS tier"
    with materialized(
        candidates.selectExpr("product_id", "n_versions", tier_expr)
    ) as ranked:
        tiers = sorted(
            aggregate(ranked, ["tier"], size="sum(n_versions)").collect(), reverse=True
        )
        cumulative_sizes = accumulate(row.size for row in tiers)
        broadcast_tiers = [
            row.tier
            for row, size in zip(tiers, cumulative_sizes)
            if size <= MAX_BROADCAST_VERSIONS
        ]
        yield (
            ranked.filter(f"tier >= {broadcast_tiers[-1]}").select("product_id")
            if broadcast_tiers
            else None
        )
