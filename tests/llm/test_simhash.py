import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    prose,
    rows_of,
    with_conflicting_columns,
)
from tillbook.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillbook.session import create_local_df


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = Counter(
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    )
    hashes = [
        (xxh64_intdigest(shingle.encode(), 42), count)
        for shingle, count in shingles.items()
    ]
    bit_counts = [
        sum(count for value, count in hashes if value >> bit & 1) for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > shingles.total())
    )


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_edges(values, radius):
    return [
        (a, b)
        for a in values
        for b in values
        if a < b and ((a ^ b) % 2**64).bit_count() <= radius
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    rows = [(i, prose(i, 300)) for i in range(12)]
    rows += [
        (100 + i, rows[i % 3][1].upper() + f" tail{i}" * (i % 4)) for i in range(24)
    ]
    rows += EDGE_CASE_DOCS
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    roots = reference_components(values, brute_force_edges(values, 2))
    assert len(set(roots.values())) < len(values)

    def get_component_id(value):
        members = (
            doc_id
            for doc_id, other in fingerprints
            if roots[other] == roots[value] and doc_id is not None
        )
        return min(members, default=None)

    groups = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows), "fingerprint", "root", "node")
    )
    expected = Counter(
        (doc_id, value, get_component_id(value)) for doc_id, value in fingerprints
    )
    assert rows_of(groups, "doc_id", "fingerprint", "component_id") == expected


@pytest.mark.parametrize(
    "radius, tile_size", [(0, 8), (2, 1), (2, 16), (3, 4), (2, 5000)]
)
def test_connected_components_match_brute_force_across_tile_sizes(
    spark, radius, tile_size
):
    rng, values = random.Random(radius), {0, 1, 3, -1, -2, -(2**63), 2**63 - 1}
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(15):
            values.add(to_signed_int64(value))
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
    values |= {
        to_signed_int64(0x5555555555555555 ^ 1 << a ^ 1 << b)
        for a in range(16)
        for b in range(16)
    }
    nodes_df = create_local_df(spark, [(value,) for value in values], "node long")
    edges = find_near_duplicate_edges(nodes_df, radius, tile_size).collect()
    assert all(root < node for node, root in edges)
    assert reference_components(values, edges) == reference_components(
        values, brute_force_edges(values, radius)
    )


def test_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (prose(seed, 60) for seed in range(3))
    rows = [
        (5, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (3, text_b),
        (None, text_c),
        (None, text_c),
    ]
    rows += [(8, None), (9, "")]
    docs_df = with_conflicting_columns(documents(spark, rows), "root", "_row_key")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows_of(deduplicated_df, "doc_id", "text") == Counter(
        [(3, text_a), (3, text_b), (None, text_c), (8, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
