"""Exact co-occurrence counts for frequent item pairs, scalable to arbitrarily large baskets.

Pair generation is quadratic in basket size. Three optimizations keep it from dominating the
run time without changing the result:

* Support pruning: items in fewer than ``min_shared`` baskets cannot be in a frequent pair and are dropped first.
* Prefix filtering (Chaudhuri et al., 2006): each item defers its ``min_shared - 1`` largest baskets above the
  size threshold. All items use the same basket ordering, so a frequent pair still co-occurs in a basket that
  neither item defers. Deferred baskets are only probed for candidate pairs and are never exploded.
* Blocking: the remaining baskets are split into blocks, and each block pair is an independent, bounded unit of work.
"""

from pyspark.sql import DataFrame

from tillbook.operators.relational import (
    aggregate,
    join_summary,
    prepare_for_skew_join,
    union_all,
)
from tillbook.session import materialize

LARGE_BASKET_THRESHOLD = 1000
BLOCK_SIZE = 128


def find_frequent_pairs(
    basket_items: DataFrame,
    min_shared: int,
    size_threshold: int = LARGE_BASKET_THRESHOLD,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_shared`` baskets.

    ``basket_items`` must contain distinct, non-null ``(basket, item)`` rows and should be materialized. Each pair
    includes its co-occurrence count (``shared``) and each item's support count (``baskets_a``, ``baskets_b``).
    """
    support = materialize(
        aggregate(basket_items, ["item"], baskets="count(*)").filter(
            f"baskets >= {min_shared}"
        )
    )
    frequent_items = basket_items.join(support, "item", "left_semi")
    basket_sizes = aggregate(frequent_items, ["basket"], size="count(*)").filter(
        "size > 1"
    )
    items_with_size = materialize(
        join_summary(frequent_items, basket_sizes, ["basket"])
    )

    large_basket_items = items_with_size.filter(f"size > {size_threshold}")
    if large_basket_items.isEmpty():
        pairs = _count_pairs(items_with_size, block_size)
    else:
        size_rank_expr = (
            "row_number() OVER (PARTITION BY item ORDER BY size DESC, basket)"
        )
        ranked = large_basket_items.selectExpr(
            "basket", "item", f"{size_rank_expr} AS place"
        )
        deferred = materialize(ranked.filter(f"place < {min_shared}").drop("place"))
        candidates = materialize(
            _count_pairs(
                items_with_size.join(deferred, ["basket", "item"], "left_anti"),
                block_size,
            )
        )
        partial_counts = union_all(
            [
                candidates,
                _match_deferred_baskets(candidates, deferred, large_basket_items),
            ]
        )
        pairs = aggregate(partial_counts, ["item_a", "item_b"], shared="sum(shared)")

    return (
        pairs.filter(f"shared >= {min_shared}")
        .join(support.toDF("item_a", "baskets_a"), "item_a")
        .join(support.toDF("item_b", "baskets_b"), "item_b")
        .select("item_a", "item_b", "shared", "baskets_a", "baskets_b")
    )


def _count_pairs(items_with_size: DataFrame, block_size: int) -> DataFrame:
    """Count co-occurrences per item pair, generating about ``block_size`` squared pairs at a time."""
    block_expr = f"pmod(xxhash64(item), ceil(size / {block_size})) AS block"
    blocks = aggregate(
        items_with_size, ["basket", "size", block_expr], items="collect_list(item)"
    )
    intra_block = blocks.selectExpr(
        "items AS items_a", "items AS items_b", "true AS same_block"
    )

    split_basket_blocks = prepare_for_skew_join(
        blocks.filter(f"size > {block_size}").drop("size"), "basket"
    )
    cross_block = (
        split_basket_blocks.toDF("basket", "block_a", "items_a")
        .join(split_basket_blocks.toDF("basket", "block_b", "items_b"), "basket")
        .filter("block_a < block_b")
        # Use a fixed partition count: these rows are small but expensive to process.
        .repartition(
            _get_shuffle_partitions(items_with_size), "basket", "block_a", "block_b"
        )
        .selectExpr("items_a", "items_b", "false AS same_block")
    )
    pairs = (
        union_all([intra_block, cross_block])
        .selectExpr("explode(items_a) AS one", "items_b", "same_block")
        .selectExpr("one", "explode(items_b) AS other", "same_block")
        .filter("one < other OR NOT same_block")
    )
    return aggregate(
        pairs,
        ["least(one, other) AS item_a", "greatest(one, other) AS item_b"],
        shared="count(*)",
    )


def _match_deferred_baskets(
    pairs: DataFrame, deferred: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Return one row per pair for each basket that contains both items and was deferred by either."""
    deferred_by_item = aggregate(deferred, ["item"], baskets="collect_list(basket)")
    probe_expr = """
        inline(concat(
            transform(held_a, basket -> struct(basket AS basket, item_b AS item)),
            transform(array_except(held_b, held_a), basket -> struct(basket AS basket, item_a AS item))
        ))"""
    pairs = join_summary(pairs, deferred_by_item.toDF("item_a", "held_a"), ["item_a"])
    pairs = join_summary(pairs, deferred_by_item.toDF("item_b", "held_b"), ["item_b"])
    matches = pairs.selectExpr("item_a", "item_b", probe_expr).join(
        large_basket_items, ["basket", "item"], "left_semi"
    )
    return matches.selectExpr("item_a", "item_b", "1L AS shared")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
