"""Exact substring deduplication across documents, using sharded suffix arrays.

A window is a substring of ``min_length`` bytes. Identical windows must end up in the same suffix array, but the
corpus does not fit in one task. Windows are therefore partitioned by their anchor (minimizer): the minimum hash
of their half-length substrings. Identical windows have the same anchor, and adjacent windows usually share one,
so they are shuffled together as an excerpt.

1. Pack the documents into compressed blocks.
2. Count the anchors. A window whose anchor occurs only once cannot be a duplicate and is not shuffled.
3. Partition the remaining excerpts by anchor. To limit skew, windows with a very frequent anchor are partitioned
   by their own hash instead, and each block deduplicates its excerpts before the shuffle.
4. In each shard, sort the windows' suffixes so that identical windows are adjacent, and return those that also
   occur under a smaller id. Hashes are only used for partitioning: every removal is based on an exact byte match.
5. In each block, remove the bytes covered by duplicate windows.

Between steps, Spark shuffles packed records: one compressed row of fixed-width records per block and shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.arrays import is_run_start, ragged_range, slices_by_size
from tillbook.llm.frames import utf8_bytes
from tillbook.llm.suffix_array import SuffixSorter, substrings
from tillbook.session import materialize

BLOCK_SCHEMA = (
    "block long, n_bytes long, ids array<long>, sizes array<long>, text binary"
)
PACKED_RECORDS_SCHEMA = "block long, shard long, records binary"
SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(SPAN_TYPE),
        "kept": pa.binary(),
    }
)

EXCERPT_WINDOWS = 32
ANCHOR_COUNT_DTYPE = np.dtype([("key", "u4"), ("log_count", "u1")])
SHARED_ANCHOR_DTYPE = np.dtype([("key", "u4"), ("is_frequent", "?")])
REPEAT_DTYPE = np.dtype([("start", "u4"), ("window_bits", "u1", EXCERPT_WINDOWS // 8)])

WINDOW_BATCH_SIZE = 1 << 15
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 50,
    block_bytes: int = 4 << 20,
    bucket_size: int = 1 << 17,
    frequent_from: int = 50_000,
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 size ``n_bytes``, maximal removed ``spans`` and ``kept`` bytes.

    A byte is removed if it is part of a ``min_length``-byte substring that also occurs in an input document with a
    smaller ``doc_id``. Spans are half-open and may split a character. Null text is treated as empty. Rows with the
    same id are not deduplicated against each other, and rows with a null id are excluded from matching.

    Each task processes one block of ``block_bytes`` (or one longer document) or one shard at a time, with one
    shard per ``block_bytes`` of corpus text. Suffixes are sorted ``bucket_size`` at a time, and ``frequent_from``
    is the count at which an anchor is treated as a hot key. None of these three settings affects the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1.")
    rows = docs.select(
        monotonically_increasing_id().alias("row"),
        col("doc_id").cast("long"),
        utf8_bytes().alias("text"),
    )
    # Materialize the blocks so that their ids and contents stay stable across task retries.
    blocks = materialize(
        rows.mapInArrow(partial(_pack_blocks, block_bytes), BLOCK_SCHEMA)
    )
    n_shards = (blocks.agg(F.sum("n_bytes")).first()[0] or 0) // block_bytes + 1
    search = _DuplicateSearch(min_length, n_shards, bucket_size, frequent_from)

    def apply_per_shard(packed_df: DataFrame, func: Callable) -> DataFrame:
        return packed_df.groupBy("shard").applyInArrow(
            lambda packed: func(packed), PACKED_RECORDS_SCHEMA
        )

    def apply_per_block(packed_df: DataFrame, func: Callable, schema) -> DataFrame:
        cogrouped = (
            blocks.toDF(*blocks.columns)
            .groupBy("block")
            .cogroup(packed_df.groupBy("block"))
        )
        return cogrouped.applyInArrow(
            lambda table, packed: func(_Block(table, 0, min_length), packed), schema
        )

    shared_anchors = materialize(
        apply_per_shard(
            blocks.mapInArrow(search.send_anchors, PACKED_RECORDS_SCHEMA),
            search.find_shared_anchors,
        )
    )
    duplicates = apply_per_shard(
        apply_per_block(shared_anchors, search.send_excerpts, PACKED_RECORDS_SCHEMA),
        search.find_repeats,
    )
    results = shared_anchors.withColumn("is_repeat", lit(False)).union(
        duplicates.withColumn("is_repeat", lit(True))
    )
    return apply_per_block(results, search.cut, from_arrow_schema(RESULT_SCHEMA))


def _pack_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        for chunk in slices_by_size(sizes, block_bytes):
            text = b"".join(batch["text"][chunk].to_pylist())
            yield pa.record_batch(
                {
                    "block": batch["row"][chunk][:1],
                    "n_bytes": [len(text)],
                    "ids": pa.array(
                        [batch["doc_id"][chunk].to_pylist()], pa.list_(pa.int64())
                    ),
                    "sizes": [sizes[chunk]],
                    "text": [zstandard.compress(text)],
                }
            )


class _Excerpts(NamedTuple):
    """Runs of ``counts`` consecutive windows, beginning at the byte offsets in ``starts``."""

    anchors: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def take(self, selector: np.ndarray) -> _Excerpts:
        return _Excerpts(*(column[selector] for column in self))


class _Block:
    """Concatenated documents. Positions are byte offsets from the start of the block."""

    def __init__(self, table: pa.RecordBatch | pa.Table, row: int, window_size: int):
        self.number = table["block"][row].as_py()
        self.window = window_size
        self.text = zstandard.decompress(table["text"][row].as_py())
        self.doc_ids = table["ids"][row].values
        self.sizes = table["sizes"][row].values.to_numpy()
        self.ends = np.cumsum(self.sizes)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, positions, side="right")

    def id_at(self, positions: np.ndarray) -> np.ndarray:
        return self.doc_ids.fill_null(0).to_numpy()[self.document_at(positions)]

    def excerpts(self) -> _Excerpts:
        """Group windows into same-anchor runs of at most ``EXCERPT_WINDOWS``, skipping documents with a null id."""
        has_id = self.doc_ids.is_valid().to_numpy(zero_copy_only=False)
        excerpt_batches = [
            (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
        ]
        for offset in range(0, len(self.text) - self.window + 1, WINDOW_BATCH_SIZE):
            anchors = _compute_anchors(
                self.text[offset : offset + WINDOW_BATCH_SIZE + self.window - 1],
                self.window,
            )
            is_start = is_run_start(anchors)
            stop = offset + len(anchors)
            is_start[
                self.ends[slice(*self.document_at(np.array([offset, stop - 1])))]
                - offset
            ] = True
            starts = np.flatnonzero(is_start) + offset
            doc_idx = self.document_at(starts)
            stops = np.minimum(
                np.append(starts[1:], stop), self.ends[doc_idx] - self.window + 1
            )
            run_idx, chunk_idx = ragged_range(
                -(np.minimum(starts - stops, 0) // EXCERPT_WINDOWS) * has_id[doc_idx]
            )
            starts = starts[run_idx] + chunk_idx * EXCERPT_WINDOWS
            excerpt_batches.append(
                (
                    _mix_hashes(anchors[starts - offset]),
                    starts,
                    np.minimum(stops[run_idx] - starts, EXCERPT_WINDOWS),
                )
            )
        return _Excerpts(*map(np.concatenate, zip(*excerpt_batches)))

    def contents(self, excerpts: _Excerpts) -> np.ndarray:
        """Encode each excerpt as a fixed-width string: its window count, its bytes, then zero padding."""
        lengths = excerpts.counts + self.window - 1
        width = lengths.max(initial=1)
        byte_matrix = (
            substrings(self.text, width)[excerpts.starts]
            .view(np.uint8)
            .reshape(-1, width)
        )
        byte_matrix *= np.arange(width) < lengths[:, None]
        return (
            np.column_stack([excerpts.counts.astype(np.uint8), byte_matrix])
            .view(f"S{width + 1}")
            .ravel()
        )

    def originals(self, excerpts: _Excerpts) -> np.ndarray:
        """Return the offset of each excerpt's original: the identical one in ``excerpts`` with the smallest id."""
        sorted_by_id = excerpts.take(
            np.argsort(self.id_at(excerpts.starts), kind="stable")
        )
        _, first_idx, inverse_idx = np.unique(
            self.contents(sorted_by_id), return_index=True, return_inverse=True
        )
        return sorted_by_id.starts[first_idx][inverse_idx][
            np.argsort(sorted_by_id.starts)
        ]


@dataclass(frozen=True)
class _DuplicateSearch:
    """The steps of the duplicate search, in execution order."""

    window: int
    n_shards: int
    bucket_size: int
    frequent_from: int

    @property
    def excerpt_record(self) -> np.dtype:
        return np.dtype(
            [
                ("doc_id", "i8"),
                ("start", "u4"),
                ("content", f"S{self.window + EXCERPT_WINDOWS}"),
            ]
        )

    def send_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            _Block(batch, row, self.window)
            for batch in batches
            for row in range(len(batch))
        ):
            addresses, counts = np.unique(
                self._addresses(block.excerpts().anchors), return_counts=True
            )
            records = np.rec.fromarrays(
                [addresses, np.log2(counts)], ANCHOR_COUNT_DTYPE
            )
            yield from _pack_records(
                block.number, addresses >> 32, records
            ).to_batches()

    def find_shared_anchors(self, packed: pa.Table) -> pa.Table:
        blocks, shards, records = _unpack_records(packed, ANCHOR_COUNT_DTYPE)
        _, anchor_idx = np.unique(records["key"], return_inverse=True)
        totals = np.bincount(anchor_idx, 2.0 ** records["log_count"])[anchor_idx]
        results = np.rec.fromarrays(
            [records["key"], totals >= self.frequent_from], SHARED_ANCHOR_DTYPE
        )
        return _pack_records(
            blocks[totals > 1], shards[totals > 1], results[totals > 1]
        )

    def send_excerpts(self, block: _Block, shared_anchors: pa.Table) -> pa.Table:
        candidates, _ = self._questions(block, shared_anchors)
        candidates = candidates.take(
            np.argsort(self._addresses(candidates.anchors) >> 32, kind="stable")
        )
        columns = [
            block.id_at(candidates.starts),
            candidates.starts,
            block.contents(candidates),
        ]
        shards = self._addresses(candidates.anchors) >> 32
        return _pack_records(
            block.number, shards, np.rec.fromarrays(columns, self.excerpt_record)
        )

    def find_repeats(self, packed: pa.Table) -> pa.Table:
        blocks, shards, records = _unpack_records(packed, self.excerpt_record)
        id_ranks = np.unique(records["doc_id"], return_inverse=True)[1].astype(np.int32)
        contents, inverse_idx = np.unique(records["content"], return_inverse=True)
        min_ranks = np.full(len(contents), len(records), np.int32)
        np.minimum.at(min_ranks, inverse_idx, id_ranks)

        byte_matrix = contents.view(np.uint8).reshape(len(contents), -1)
        counts = byte_matrix[:, 0].astype(np.int64)
        lengths = counts + self.window - 1
        offsets = np.cumsum(lengths) - lengths
        text = byte_matrix[:, 1:][
            np.arange(byte_matrix.shape[1] - 1) < lengths[:, None]
        ].tobytes()
        content_idx, window_idx = ragged_range(counts)
        window_ranks = np.append(
            np.repeat(min_ranks, lengths), np.zeros(EXCERPT_WINDOWS, np.int32)
        )
        self._lower_to_first_holder(
            text, offsets[content_idx] + window_idx, window_ranks
        )

        is_duplicate = (
            sliding_window_view(window_ranks, EXCERPT_WINDOWS)[offsets[inverse_idx]]
            < id_ranks[:, None]
        )
        is_duplicate &= np.arange(EXCERPT_WINDOWS) < counts[inverse_idx, None]
        results = np.empty(len(records), REPEAT_DTYPE)
        has_duplicate = is_duplicate.any(axis=1)
        results["start"], results["window_bits"] = records["start"], np.packbits(
            is_duplicate, axis=1
        )
        return _pack_records(
            blocks[has_duplicate], shards[has_duplicate], results[has_duplicate]
        )

    def cut(self, block: _Block, packed: pa.Table) -> pa.Table:
        is_duplicate = self._repeated_windows(block, packed)
        # Convert runs of duplicate windows to byte spans, merging overlapping or adjacent spans within a document.
        boundaries = is_run_start(is_duplicate)
        boundaries[block.ends] = True
        boundaries = np.flatnonzero(boundaries)
        starts, ends = (
            boundaries[:-1][is_duplicate[boundaries[:-1]]],
            boundaries[1:][is_duplicate[boundaries[:-1]]] + self.window - 1,
        )
        is_span_start = is_run_start(block.document_at(starts))
        is_span_start[1:] |= starts[1:] > ends[:-1]
        starts, ends = starts[is_span_start], ends[np.roll(is_span_start, -1)]

        span_offsets = np.searchsorted(starts, np.append(0, block.ends))
        doc_starts = block.ends - block.sizes
        deduped_texts = [
            b"".join(
                block.text[a:b]
                for a, b in zip([doc_start, *ends[lo:hi]], [*starts[lo:hi], doc_end])
            )
            for doc_start, doc_end, lo, hi in zip(
                doc_starts, block.ends, span_offsets, span_offsets[1:]
            )
        ]
        base_offsets = doc_starts[block.document_at(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - base_offsets, ends - base_offsets], type=SPAN_TYPE
        )
        return pa.table(
            [
                block.doc_ids,
                block.sizes,
                pa.ListArray.from_arrays(span_offsets, spans),
                deduped_texts,
            ],
            schema=RESULT_SCHEMA,
        )

    def _addresses(self, anchors: np.ndarray) -> np.ndarray:
        """Encode each anchor's shard in the high 32 bits and its key within that shard in the low 32 bits."""
        return ((anchors >> 32) % self.n_shards << 32 | anchors & 0xFFFFFFFF).astype(
            np.int64
        )

    def _questions(
        self, block: _Block, shared_anchors: pa.Table
    ) -> tuple[_Excerpts, list[tuple[_Excerpts, np.ndarray]]]:
        """Return the candidate excerpts to shuffle, and mappings from in-block duplicates to their originals."""
        _, shards, records = _unpack_records(shared_anchors, SHARED_ANCHOR_DTYPE)
        addresses = shards << 32 | records["key"]
        excerpts = block.excerpts()
        excerpts = excerpts.take(_is_in(self._addresses(excerpts.anchors), addresses))
        originals = block.originals(excerpts)
        distinct = excerpts.take(originals == excerpts.starts)

        is_frequent = _is_in(
            self._addresses(distinct.anchors), addresses[records["is_frequent"]]
        )
        excerpt_idx, window_idx = ragged_range(distinct.counts * is_frequent)
        starts = distinct.starts[excerpt_idx] + window_idx
        hot_windows = _Excerpts(
            _mix_hashes(_hash_substrings(block.text, self.window, starts)),
            starts,
            np.ones_like(starts),
        )
        hot_originals = block.originals(hot_windows)

        candidates = map(
            np.concatenate,
            zip(distinct.take(~is_frequent), hot_windows.take(hot_originals == starts)),
        )
        return _Excerpts(*candidates), [
            (hot_windows, hot_originals),
            (excerpts, originals),
        ]

    def _lower_to_first_holder(
        self, text: bytes, window_starts: np.ndarray, window_ranks: np.ndarray
    ) -> None:
        """Set ``window_ranks`` in place to the minimum over identical windows, adjacent in the suffix array."""
        contents = substrings(text, self.window)
        sorted_buckets = []
        start_masks = []
        for bucket in SuffixSorter(text).sorted_buckets(
            window_starts, self.bucket_size
        ):
            start_masks.append(is_run_start(contents[bucket]))
            start_masks[-1][0] = (
                not sorted_buckets
                or contents[bucket[0]] != contents[sorted_buckets[-1][-1]]
            )
            sorted_buckets.append(bucket)
        suffixes = np.concatenate(sorted_buckets)
        run_starts = np.flatnonzero(np.concatenate(start_masks))
        min_ranks = np.minimum.reduceat(window_ranks[suffixes], run_starts)
        window_ranks[suffixes] = np.repeat(
            min_ranks, np.diff(run_starts, append=len(suffixes))
        )

    def _repeated_windows(self, block: _Block, packed: pa.Table) -> np.ndarray:
        """Return a mask of the block positions whose window also occurs under a smaller id, plus an end sentinel."""
        is_duplicate = np.zeros(len(block.text) + 1, bool)
        *_, results = _unpack_records(packed.filter(packed["is_repeat"]), REPEAT_DTYPE)
        result_idx, window_idx = np.nonzero(
            np.unpackbits(results["window_bits"], axis=1)
        )
        is_duplicate[results["start"][result_idx] + window_idx] = True
        for excerpts, originals in self._questions(
            block, packed.filter(pc.invert(packed["is_repeat"]))
        )[1]:
            has_larger_id = block.id_at(excerpts.starts) > block.id_at(originals)
            duplicate_window_counts = excerpts.counts * (originals != excerpts.starts)
            for chunk in slices_by_size(duplicate_window_counts, WINDOW_BATCH_SIZE):
                excerpt_idx, window_idx = ragged_range(duplicate_window_counts[chunk])
                excerpt_idx += chunk.start
                is_duplicate[excerpts.starts[excerpt_idx] + window_idx] = (
                    has_larger_id[excerpt_idx]
                    | is_duplicate[originals[excerpt_idx] + window_idx]
                )
        return is_duplicate


def _compute_anchors(text: bytes, window_size: int) -> np.ndarray:
    """Return the minimum hash over the half-length substrings of each window in ``text``."""
    length = (window_size + 1) // 2
    min_hashes = _hash_substrings(text, length, slice(len(text) - length + 1))
    covered_bytes = length
    while covered_bytes < window_size:
        step = min(covered_bytes - length + 1, window_size - covered_bytes)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_bytes = covered_bytes + step
    return min_hashes


def _hash_substrings(
    text: bytes, length: int, starts: np.ndarray | slice
) -> np.ndarray:
    """Hash the ``length`` bytes at each offset in ``starts``, eight bytes at a time."""
    words = substrings(text, 8).view("<u8")
    hashes = np.uint64(length)
    for offset in range(0, length, 8):
        hashes = (
            hashes ^ words[offset:][starts] << 8 * max(0, offset + 8 - length)
        ) * HASH_MULTIPLIER
    return hashes


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Remix minimum hashes, which are biased towards small values, to restore a uniform distribution."""
    hashes = (hashes ^ hashes >> 32) * HASH_MULTIPLIER
    return hashes ^ hashes >> 29


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _pack_records(
    blocks: np.ndarray | int, shards: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Compress each run of records with the same block and shard into one row."""
    blocks = np.broadcast_to(blocks, len(records))
    compress = zstandard.ZstdCompressor(level=1).compress
    run_starts = np.flatnonzero(is_run_start(blocks) | is_run_start(shards))
    data = records.tobytes()
    offsets = (np.append(run_starts, len(records)) * records.itemsize).tolist()
    payloads = pa.array(
        (compress(data[start:end]) for start, end in zip(offsets, offsets[1:])),
        pa.binary(),
    )
    return pa.table(
        {"block": blocks[run_starts], "shard": shards[run_starts], "records": payloads}
    )


def _unpack_records(
    packed: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decompress packed rows into parallel arrays of block ids, shard ids and records."""
    payloads = list(
        map(zstandard.ZstdDecompressor().decompress, packed["records"].to_pylist())
    )
    counts = np.fromiter(map(len, payloads), np.int64) // dtype.itemsize
    blocks, shards = (
        np.repeat(packed[name].to_numpy(), counts) for name in ("block", "shard")
    )
    return blocks, shards, np.frombuffer(b"".join(payloads), dtype)
