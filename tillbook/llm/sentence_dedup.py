"""Corpus-wide passage deduplication by hashing sliding windows of sentences.

Only hashes are grouped and joined. Each span is partially aggregated to its minimum document id before the shuffle,
and the join back can split the skewed keys of very common spans. Texts are shuffled once, by id, to join them with
their duplicate spans.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, compress, pairwise
from operator import add, sub
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from xxhash import xxh3_128_digest

from tillbook.llm.frames import (
    join_lookup,
    apply_preserving_columns,
    unused_column_name,
    utf8_bytes,
    with_computed_columns,
)
from tillbook.operators.relational import aggregate, join_summary

# Matches a full stop, question or exclamation mark followed by optional closing quotes and then whitespace; a CJK
# sentence terminator; or a line break. Trailing whitespace belongs to the preceding sentence.
SENTENCE_END_PATTERN = re.compile(
    r"""([.!?…。！？\n](?:(?<=[。！？\n])\s*|["'”’»)\]]*\s+))"""
)
WORD_PATTERN = re.compile(r"\S+\s*")

# A sentence with more words than this is treated as run-on text, such as a transcript or a list.
RUN_ON_WORDS = 50
# Run-on text is split into chunks of this many words on average, each treated as a sentence.
RUN_ON_PART_WORDS = 6

# Spans are identified by a 96-bit hash, which keeps collisions unlikely even among trillions of spans.
SPAN_HASH_DTYPE = np.dtype([("high", "<i8"), ("low", "<i4")])
DOC_BATCH_SIZE = 256


@dataclass(frozen=True)
class SpanRule:
    """Defines which windows of consecutive sentences count as spans.

    Every window of ``sentences`` sentences is a span. Short windows can repeat by chance, so one under ``min_chars``
    is extended to that length, once forwards and once backwards. A window with fewer sentences also counts if it
    has at least ``long_chars`` characters. Spans are matched exactly after whitespace normalisation.
    """

    sentences: int = 3
    min_chars: int = 50
    long_chars: int = 150

    def spans(self, sentences: list[str]) -> tuple[list[tuple[int, int]], list[bytes]]:
        """Return the spans' half-open ``(start, end)`` sentence ranges, sorted by start, and their hashes."""
        normalized = list(map(_normalize_whitespace, sentences))
        text = "".join(normalized)
        offsets = [0, *accumulate(map(len, normalized))]
        ranges = self._runs(offsets)
        hash_size = SPAN_HASH_DTYPE.itemsize
        return ranges, [
            xxh3_128_digest(text[offsets[start] : offsets[end]].encode())[:hash_size]
            for start, end in ranges
        ]

    def _runs(self, offsets: list[int]) -> list[tuple[int, int]]:
        def iter_windows(n_sentences: int) -> Iterator[tuple[int, int]]:
            return enumerate(map(sub, offsets[n_sentences:], offsets))

        ranges, extended_ranges = [], set()
        for n_sentences in range(1, self.sentences + 1):
            threshold = (
                self.min_chars if n_sentences == self.sentences else self.long_chars
            )
            ranges += [
                (start, start + n_sentences)
                for start, n_chars in iter_windows(n_sentences)
                if n_chars > threshold
            ]
        for start in [
            start
            for start, n_chars in iter_windows(self.sentences)
            if n_chars <= self.min_chars
        ]:
            end = start + self.sentences
            if (
                extended_end := bisect_right(offsets, offsets[start] + self.min_chars)
            ) < len(offsets):
                extended_ranges.add((start, extended_end))
            if (
                extended_start := bisect_left(offsets, offsets[end] - self.min_chars)
                - 1
            ) >= 0:
                extended_ranges.add((extended_start, end))
        return sorted([*ranges, *extended_ranges])


def _normalize_whitespace(sentence: str) -> str:
    """Normalise whitespace so that each word is followed by exactly one space.

    Printable text has no whitespace other than spaces, so it can usually skip the split.
    """
    stripped = sentence.strip()
    return (
        stripped
        if stripped.isprintable() and "  " not in stripped
        else " ".join(stripped.split())
    ) + " "


def split_sentences(text: str) -> list[str]:
    """Split ``text`` into sentences that concatenate to ``text.lstrip()``. Run-on text is split into chunks."""
    parts = SENTENCE_END_PATTERN.split(text.lstrip())
    sentences = []
    for sentence in filter(None, map(add, parts[::2], [*parts[1::2], ""])):
        if (
            len(sentence) > 2 * RUN_ON_WORDS
            and _normalize_whitespace(sentence).count(" ") > RUN_ON_WORDS
        ):
            sentences += _split_run_on(sentence)
        else:
            sentences.append(sentence)
    return sentences


def _split_run_on(text: str) -> list[str]:
    """Apply content-defined chunking on word bigram hashes, so a passage splits the same way wherever it occurs."""
    words = _normalize_whitespace(text).encode().split()
    word_ends = [*accumulate(map(len, WORD_PATTERN.findall(text)))]
    hashes = map(crc32, map(add, words, words[1:]))
    boundaries = [
        end
        for end, bigram_hash in zip(word_ends[1:-1], hashes)
        if bigram_hash % RUN_ON_PART_WORDS == 0
    ]
    return [text[start:end] for start, end in pairwise([0, *boundaries, len(text)])]


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove from ``text`` every sentence covered by a duplicate span.

    A span is a duplicate if, in the original input, it occurs in a document with a smaller ``doc_id`` or earlier in
    the same text. Adds ``n_sentences``, ``n_removed`` (sentences removed) and ``removed_chars``. Retained sentences
    keep their whitespace. A null text stays null, and a fully duplicated text becomes empty. Rows with the same id
    are not deduplicated against each other, and a row with a null id is only deduplicated within its own text.
    """
    # The text hash distinguishes rows that share an id, so each list of duplicate spans is bounded by one document.
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"),
        F.hash("text").alias("variant"),
        utf8_bytes().alias("text"),
    )

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(offset, DOC_BATCH_SIZE)
            for batch in batches
            for offset in range(0, len(batch), DOC_BATCH_SIZE)
        ):
            doc_sentences = (
                split_sentences(text.decode(errors="replace"))
                for text in chunk["text"].to_pylist()
            )
            packed = [
                b"".join(dict.fromkeys(doc_hashes))
                for _, doc_hashes in map(rule.spans, doc_sentences)
            ]
            hashes = np.frombuffer(b"".join(packed), SPAN_HASH_DTYPE)
            row_indices = np.repeat(
                np.arange(len(chunk)),
                [len(doc_hashes) // SPAN_HASH_DTYPE.itemsize for doc_hashes in packed],
            )
            ids = {
                name: chunk[name].take(row_indices) for name in ("doc_id", "variant")
            }
            yield pa.record_batch(
                {**ids, "high": hashes["high"].copy(), "low": hashes["low"].copy()}
            )

    def deduplicate_batch(
        texts: list[bytes], highs: list, lows: list
    ) -> Iterator[tuple]:
        for text, high, low in zip(texts, highs, lows):
            seen_hashes = (
                np.rec.fromarrays([high, low], SPAN_HASH_DTYPE)
                .view(f"V{SPAN_HASH_DTYPE.itemsize}")
                .tolist()
                if high
                else ()
            )
            yield _deduplicate_text(
                text.decode(errors="replace"), set(seen_hashes), rule
            )

    spans = texts.mapInArrow(hash_spans, "doc_id long, variant int, high long, low int")
    doc_id_ranges = aggregate(
        spans, ["high", "low"], first_id="min(doc_id)", last_id="max(doc_id)"
    )
    duplicates = join_summary(
        spans, doc_id_ranges.filter("first_id < last_id"), ["high", "low"]
    ).filter("doc_id > first_id")
    seen_col = unused_column_name(docs, "earlier")
    deduped_col = unused_column_name(docs, "shortened")
    duplicates_by_doc = aggregate(
        duplicates,
        ["doc_id", "variant"],
        **{seen_col: "collect_set(struct(high, low))"},
    )
    joined = join_lookup(
        docs, duplicates_by_doc, doc_id=col("doc_id"), variant=F.hash("text")
    )
    schema = (
        f"{deduped_col} string, n_sentences long, n_removed long, removed_chars long"
    )
    result = with_computed_columns(
        joined,
        schema,
        deduplicate_batch,
        utf8_bytes(),
        col(f"{seen_col}.high"),
        col(f"{seen_col}.low"),
    )
    return result.withColumn("text", coalesce(deduped_col, "text")).drop(
        seen_col, deduped_col
    )


def drop_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Apply ``remove_repeated_spans``, keeping only the input columns and dropping rows whose text is fully removed."""
    keep_condition = "n_removed = 0 OR n_removed < n_sentences"
    return apply_preserving_columns(
        docs, lambda df: remove_repeated_spans(df, rule).filter(keep_condition)
    )


def _deduplicate_text(
    text: str, seen_hashes: set[bytes], rule: SpanRule
) -> tuple[str | None, int, int, int]:
    """Return the deduplicated text (None if unchanged), ``n_sentences``, ``n_removed`` and ``removed_chars``."""
    sentences = split_sentences(text)
    keep_mask = [True] * len(sentences)
    for (start, end), span_hash in zip(*rule.spans(sentences)):
        if span_hash in seen_hashes:
            keep_mask[start:end] = [False] * (end - start)
        seen_hashes.add(span_hash)
    if all(keep_mask):
        return None, len(sentences), 0, 0
    indent = text[: len(text) - len(text.lstrip())] if any(keep_mask) else ""
    deduped = indent + "".join(compress(sentences, keep_mask))
    return deduped, len(sentences), keep_mask.count(False), len(text) - len(deduped)
