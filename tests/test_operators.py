"""Test ranking, connected components, co-occurrence and key filters against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests.support import to_multiset, settings_of
from tillbook.operators import key_filter
from tillbook.operators.components import connected_components, link_by_shared_values
from tillbook.operators.cooccurrence import find_frequent_pairs
from tillbook.operators.ranking import with_quantile_scores
from tillbook.session import create_local_df


def test_quantile_scores_are_exact_across_range_partitions_and_ties(spark):
    rng = random.Random(1)
    amounts = [7] * 90 + [rng.randint(0, 60) for _ in range(113)]
    df = create_local_df(
        spark, [(amount, 1) for amount in amounts], "amount bigint, constant bigint"
    )
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        scored_df = with_quantile_scores(
            df, {"score": "amount", "flat": "constant"}, levels=5
        )
    expected = (
        (amount, 1 + 5 * sum(other < amount for other in amounts) // len(amounts), 1)
        for amount in amounts
    )
    assert to_multiset(scored_df, "amount", "score", "flat") == Counter(expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(100), 100)
    groups = [
        *pairwise(chain),
        range(100, 400),
        *(rng.sample(range(400, 500), 2) for _ in range(60)),
    ]
    component_by_node = {node: {node} for group in groups for node in group}
    for group in groups:
        merged = set().union(*(component_by_node[node] for node in group))
        component_by_node.update(dict.fromkeys(merged, merged))

    node_values = [
        (node, value) for value, group in enumerate(groups) for node in group
    ]
    edges_df = link_by_shared_values(
        create_local_df(spark, node_values, "node bigint, value bigint")
    )
    assert edges_df.count() < len(node_values)
    expected = (
        (node, min(nodes))
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    )
    assert to_multiset(connected_components(edges_df)) == Counter(expected)


@pytest.mark.parametrize(
    ("min_shared", "outsized"), [(3, 1000), (3, 6), (3, 1), (1, 6)]
)
def test_frequent_pairs_are_independent_of_large_basket_threshold(
    spark, min_shared, outsized
):
    rng = random.Random(3)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 30, 12, 12, 12, 9, *[1, 2, 3, 5] * 15]
    ]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )

    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_frequent_pairs(
        create_local_df(spark, rows, "basket bigint, item bigint"),
        min_shared,
        outsized,
        block_size=4,
    )
    expected = (
        (a, b, count, support[a], support[b])
        for (a, b), count in pair_counts.items()
        if count >= min_shared
    )
    assert to_multiset(pairs_df) == Counter(expected)


def test_large_baskets_are_counted_without_generating_all_pairs(spark):
    num_items = 100_000
    basket_expr = "explode(array(-1L, -2L, id div 2)) AS basket"
    pairs_df = find_frequent_pairs(
        spark.range(num_items).selectExpr(basket_expr, "id AS item"), min_shared=3
    )
    assert to_multiset(pairs_df, "item_b - item_a", "shared") == {
        (1, 3): num_items // 2
    }


@pytest.mark.parametrize("max_masks", [1000, 0])
def test_key_filters_keep_all_matches_with_or_without_broadcast(
    spark, monkeypatch, max_masks
):
    monkeypatch.setattr(key_filter, "MAX_BROADCAST_MASKS", max_masks)
    lookup_ids = [None, -(2**63), -65, -1, 0, 0, 31, 32, 63, 64, 2**63 - 1]
    source_ids = [None, -(2**63), *range(-130, 130), 63, 2**63 - 2, 2**63 - 1]
    lookup_df, source_df = (
        create_local_df(spark, zip(ids), "id bigint")
        for ids in (lookup_ids, source_ids)
    )

    matches = Counter(
        (key,) for key in source_ids if key is not None and key in lookup_ids
    )
    assert to_multiset(key_filter.filter_by_keys(source_df, lookup_df, "id")) == matches
    assert (
        to_multiset(key_filter.prefilter_for_join(source_df, "id", lookup_df, "id"))
        >= matches
    )
    assert key_filter.filter_by_keys(
        source_df, lookup_df.filter("id IS NULL"), "id"
    ).isEmpty()
