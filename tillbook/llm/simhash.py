"""Near-duplicate detection by SimHash (Charikar, 2002), with an exact, tiled comparison of the fingerprints.

Fingerprints within Hamming distance r have popcounts that differ by at most r. The bound still holds when
the bits are split into parts and the per-part differences are summed. Distinct fingerprints are therefore grouped
into cells of equal popcounts and packed into tiles, and two tiles are compared only if their popcounts are within
the radius. Larger corpora use more parts, which keeps the work near linear without affecting the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, explode, lit, xxhash64
from xxhash import xxh64_intdigest

from tillbook.llm.frames import (
    join_lookup,
    unused_column_name,
    utf8_bytes,
    with_computed_columns,
)
from tillbook.operators.components import connected_components
from tillbook.operators.relational import aggregate, join_summary
from tillbook.session import materialize, apply_join_settings

HASH_SEED = 42
MAX_PARTS = 16
SHINGLE_BATCH_SIZE = 60_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the XXH64
    of more than half of the shingles, including duplicates. A text with fewer than ``shingle_words`` words is a
    single shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 512
) -> DataFrame:
    """Return ``(doc_id, text_hash, fingerprint, root, component_id)`` for each row of ``docs``.

    Fingerprints within Hamming distance ``radius`` are connected. ``root`` is the minimum fingerprint and
    ``component_id`` the minimum ``doc_id`` in each connected component. Null and blank texts have fingerprint 0
    and are matched like any other. Rows are matched on text alone, even if they share an id; a group whose ids are
    all null has a null ``component_id``.
    """
    keyed = docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    fingerprinted = with_computed_columns(
        keyed,
        "fingerprint long",
        lambda texts: [(fingerprint(text, shingle_words),) for text in texts],
        utf8_bytes(),
    )
    fingerprints = materialize(fingerprinted.drop("text"))
    nodes = materialize(
        aggregate(fingerprints, ["fingerprint AS node"], first_id="min(doc_id)")
    )
    components = connected_components(
        find_near_duplicate_edges(nodes.select("node"), radius, tile_size)
    )
    node_roots = nodes.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    groups = join_summary(
        node_roots,
        aggregate(node_roots, ["root"], component_id="min(first_id)"),
        ["root"],
    )
    return join_lookup(
        fingerprints,
        groups.select("node", "root", "component_id"),
        node=col("fingerprint"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, preserving the input columns.

    The row with the minimum ``doc_id`` is kept, nulls last. Ties are broken by text hash, then arbitrarily
    among rows with the same id and text. Texts are shuffled once, by id.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, radius)
    representatives = aggregate(
        groups, ["root"], first="min(struct(doc_id IS NULL, doc_id, text_hash))"
    )
    join_key = unused_column_name(docs, "row_key")
    keys_to_keep = representatives.select(
        concat_ws(":", "first.text_hash", "first.doc_id").alias(join_key)
    )
    keyed = docs.withColumn(join_key, concat_ws(":", xxhash64("text"), "doc_id"))
    return keyed.dropDuplicates([join_key]).join(keys_to_keep, join_key).drop(join_key)


def find_near_duplicate_edges(
    nodes: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return ``(node, root)`` edges between the distinct fingerprints in ``node``.

    The edges yield the same connected components as the full set of pairs within ``radius``.
    """
    apply_join_settings(nodes.sparkSession)
    widths = _part_widths(nodes.count(), tile_size)
    base = max(widths) + 1
    popcount_terms = (
        f"bit_count(shiftrightunsigned(shiftleft(node, {sum(widths[:part])}), {64 - width})) * {base**part}L"
        for part, width in enumerate(widths)
    )
    node_cells = nodes.selectExpr("node", f"{' + '.join(popcount_terms)} AS cell")
    # Salt large cells across as many tiles as needed to avoid skew. No later step groups by cell alone.
    cells = materialize(
        aggregate(node_cells, ["cell"], n_tiles=f"ceil(count(*) / {tile_size})")
    )
    node_tiles = node_cells.join(cells, "cell").selectExpr(
        "node", "array(cell, pmod(xxhash64(node), n_tiles)) AS tile_id"
    )
    tiles = aggregate(node_tiles, ["tile_id"], tile="collect_list(node)")
    pairs = (
        _candidate_tile_pairs(cells, _neighbour_cell_offsets(radius, len(widths), base))
        .join(tiles.toDF("other_id", "other"), "other_id")
        .join(tiles, "tile_id")
        .select("tile", "other")
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            edges = [
                _find_spanning_edges(
                    left_tile.values.to_numpy(), right_tile.values.to_numpy(), radius
                )
                for left_tile, right_tile in zip(batch["tile"], batch["other"])
            ]
            yield pa.record_batch(
                list(np.concatenate(edges, axis=1)), names=["node", "root"]
            )

    return pairs.mapInArrow(compare_tiles, "node long, root long")


def _candidate_tile_pairs(cells: DataFrame, offsets: list[int]) -> DataFrame:
    """Return the unique pairs of tile ids whose cells differ by one of ``offsets``. All other pairs are pruned."""
    tile_ids = cells.selectExpr(
        "cell",
        "explode(transform(sequence(0, n_tiles - 1), no -> array(cell, no))) AS tile_id",
    )
    with_offsets = tile_ids.withColumn(
        "step", explode(lit(np.array(offsets, np.int64)))
    )
    neighbours = with_offsets.selectExpr("cell + step AS cell", "tile_id AS other_id")
    return tile_ids.join(neighbours, "cell").filter("other_id <= tile_id").drop("cell")


def _part_widths(n_fingerprints: int, tile_size: int) -> list[int]:
    """Return the bit widths of the fewest parts for which a fingerprint's expected cell size is at most ``tile_size``."""
    for n_parts in range(1, MAX_PARTS + 1):
        widths = [(64 + part) // n_parts for part in range(n_parts)]
        collision_probability = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        if n_fingerprints * collision_probability <= tile_size:
            break
    return widths


def _neighbour_cell_offsets(radius: int, n_parts: int, base: int) -> list[int]:
    """Return the non-negative cell id offsets reachable by flipping up to ``radius`` bits.

    The digits of a cell id in ``base`` are the per-part popcounts.
    """
    flip_deltas = {
        0,
        *(sign * base**part for part in range(n_parts) for sign in (1, -1)),
    }
    offsets = {0}
    for _ in range(radius):
        offsets = {offset + delta for offset in offsets for delta in flip_deltas}
    return sorted(offset for offset in offsets if offset >= 0)


def _find_spanning_edges(
    left_tile: np.ndarray, right_tile: np.ndarray, radius: int
) -> np.ndarray:
    """Compare all pairs across two tiles and link each matched fingerprint only to the minimum of its local component."""
    within_radius = (
        np.bitwise_count(
            left_tile.view(np.uint64)[:, None] ^ right_tile.view(np.uint64)
        )
        <= radius
    )
    if not within_radius.any():
        return np.empty((2, 0), np.int64)
    left_indices, right_indices = np.nonzero(within_radius)
    nodes, src = np.unique(
        np.concatenate([left_tile[left_indices], right_tile[right_indices]]),
        return_inverse=True,
    )
    dst = np.roll(src, len(left_indices))
    labels = np.arange(len(nodes))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return np.stack([nodes, nodes[labels]])[:, nodes != nodes[labels]]
