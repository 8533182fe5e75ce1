"""Streaming byte-level BPE: text is consumed in chunks, and tokens are emitted once they are stable.

How far later bytes can change earlier tokens is a property of the merge list, its sufficient lookahead (Berglund
and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder buffers only that much, so its state is
bounded even within an arbitrarily long word. The decoder buffers at most one incomplete character.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from heapq import heappop, heappush
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce
from tokenizers import Regex, normalizers

from tillbook.llm.frames import utf8_bytes, with_computed_columns

# Pre-tokeniser regex template for byte-level vocabularies. Tokens never span the boundary between two matches.
PRETOKENIZER_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")

FEED_CHUNK_SIZE = 1 << 17
MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_LENGTH = 32
NO_MERGE_RANK = 1 << 29

# Either a complete word that has not been merged yet (str), or packed token ids (bytes).
Piece = str | bytes


@dataclass(frozen=True, repr=False)
class Vocabulary:
    """A byte-level BPE model. The merge of two ids has rank ``ranks[left][right]`` and produces ``made[rank]``."""

    token_bytes: dict[int, bytes]
    byte_ids: list[int]
    ranks: list[dict[int, int]]
    made: list[int]
    special_ids: dict[str, int]
    lookahead: int
    basic_word: re.Pattern
    any_word: re.Pattern

    def words(self, text: str) -> list[str]:
        """Split text with ``PRETOKENIZER_TEMPLATE``. The BMP-only pattern is 3x as fast and usually sufficient."""
        return (
            self.any_word if NON_BMP_PATTERN.search(text) else self.basic_word
        ).findall(text)

    def merge(self, window: bytes) -> list[int]:
        """Encode bytes by merging the lowest-rank pair, leftmost first, until no merge applies."""
        ranks = self.ranks
        ids = [*map(self.byte_ids.__getitem__, window), None]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids)))
        heap = sorted(
            (rank, pos)
            for pos in range(len(window))
            if (rank := ranks[ids[pos]].get(ids[pos + 1])) is not None
        )
        while heap:
            rank, pos = heappop(heap)
            if ids[pos] is None or ranks[ids[pos]].get(ids[next_pos[pos]]) != rank:
                continue
            ids[pos], ids[next_pos[pos]] = self.made[rank], None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if (
                    left >= 0
                    and (rank := ranks[ids[left]].get(ids[next_pos[left]])) is not None
                ):
                    heappush(heap, (rank, left))
        return [token for token in ids if token is not None]


def read_vocabulary(path: str) -> Vocabulary:
    """Load a ``tokenizers`` JSON file. Raises ``ValueError`` unless the model is plain byte-level BPE."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported_options += (
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    )
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    # The file stores printable Latin-1 bytes as is, and maps the rest to consecutive code points from U+0100.
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    code_point_to_byte = dict(
        enumerate((byte for byte in range(256) if byte not in printable_bytes), 0x100)
    )

    def to_bytes(token: str) -> bytes:
        return token.translate(code_point_to_byte).encode("latin-1")

    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return build_vocabulary(
        {to_bytes(token): token_id for token, token_id in model["vocab"].items()},
        [(to_bytes(left), to_bytes(right)) for left, right in merges],
        {token["content"]: token["id"] for token in added_tokens},
    )


def build_vocabulary(
    token_to_id: dict[bytes, int],
    merges: list[tuple[bytes, bytes]],
    special_ids: dict[str, int],
) -> Vocabulary:
    """Build a vocabulary from a token-to-id mapping and merges in rank order."""
    token_bytes = {token_id: token for token, token_id in token_to_id.items()}
    token_bytes |= {token_id: text.encode() for text, token_id in special_ids.items()}
    ranks = [{} for _ in range(max(token_to_id.values()) + 1)]
    merged_ids = [token_to_id[left + right] for left, right in merges]
    for rank, (left, right) in enumerate(merges):
        ranks[token_to_id[left]][token_to_id[right]] = rank
    byte_ids = [token_to_id[bytes([byte])] for byte in range(256)]
    patterns = _compile_word_pattern(0x10000), _compile_word_pattern(0x110000)
    return Vocabulary(
        token_bytes,
        byte_ids,
        ranks,
        merged_ids,
        special_ids,
        compute_lookahead(merges),
        *patterns,
    )


def compute_lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Return a sufficient lookahead: further input cannot change a token followed by at least this many bytes.

    Further input can merge with the last token. That affects the preceding token only through a later merge whose
    right side starts with the affected token, and so on leftwards. The lookahead is the longest such chain. This
    only holds if every token is created before it is used, so other merge lists raise ``ValueError``.
    """
    chain_lengths: dict[bytes, int] = {}
    used_tokens: set[bytes] = set()
    for left, right in merges:
        if left + right in used_tokens:
            raise ValueError(
                f"The merge list uses {left + right!r} before it makes it."
            )
        used_tokens.update((left, right))
        right_chain_length = max(
            chain_lengths.get(right[:length], 0) for length in range(1, len(right) + 1)
        )
        chain_lengths[left] = max(
            chain_lengths.get(left, 0), len(left) + right_chain_length
        )
    return max(chain_lengths.values(), default=0)


@cache
def _compile_word_pattern(n_code_points: int) -> re.Pattern:
    """Compile ``PRETOKENIZER_TEMPLATE`` for the first ``n_code_points`` code points.

    Character classes depend on the Unicode version, so they come from ``tokenizers``, which defines the file format.
    """
    alphabet = "".join(
        chr(code_point)
        for code_point in range(n_code_points)
        if not 0xD800 <= code_point < 0xE000
    )

    def expand_to_ranges(character_class: str) -> str:
        matching_chars = normalizers.Replace(
            Regex(f"[^{character_class}]+"), ""
        ).normalize_str(alphabet)
        code_points = np.array(list(map(ord, matching_chars)))
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        return "".join(
            f"{re.escape(chr(run[0]))}-{re.escape(chr(run[-1]))}" for run in runs
        )

    return re.compile(
        PRETOKENIZER_TEMPLATE.format_map(
            {
                name: expand_to_ranges(pattern)
                for name, pattern in CHARACTER_CLASSES.items()
            }
        )
    )


class _WordMerger:
    """Applies BPE merges to batches of words. Short words are cached, and the cache is cleared when full."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.cache = {}
        self.made = np.array(vocabulary.made, np.int64)
        pair_to_rank = {
            left << 32 | right: rank
            for left, row in enumerate(vocabulary.ranks)
            for right, rank in row.items()
        }
        self.pairs = pd.Index(pair_to_rank, np.int64)
        self.pair_ranks = np.array([*pair_to_rank.values(), NO_MERGE_RANK])

    def packed_ids(self, pieces: list[Piece]) -> list[bytes]:
        packed = list(map(self.cache.get, pieces))
        miss_indices = [i for i, ids in enumerate(packed) if ids is None]
        uncached = set(map(pieces.__getitem__, miss_indices))
        merged = self._merge_short(
            [
                word
                for word in uncached
                if type(word) is str and len(word) <= MAX_CACHED_WORD_LENGTH
            ]
        )
        for i in miss_indices:
            packed[i] = merged.get(piece := pieces[i]) or (
                piece if type(piece) is bytes else self.ending(piece)
            )
        if len(self.cache) + len(merged) > MAX_CACHED_WORDS:
            self.cache.clear()
        self.cache |= merged
        return packed

    def ending(self, word_suffix: str, unmerged: bytes = b"") -> bytes:
        """Return the packed ids of a word of any length, or of the remainder of a partly encoded word."""
        stable_ids, remainder = _split_stable_tokens(
            self.vocabulary, unmerged + word_suffix.encode()
        )
        return _pack(stable_ids + self.vocabulary.merge(remainder))

    def _merge_short(self, words: list[str]) -> dict[str, bytes]:
        """Apply vectorised merges. Words with the same token count form a matrix that loses one column per merge."""
        lengths = np.fromiter(map(len, map(str.encode, words)), np.int64)
        word_array = np.array(words, object)
        byte_ids = np.take(
            self.vocabulary.byte_ids, np.frombuffer("".join(words).encode(), np.uint8)
        )
        starts = np.cumsum(lengths) - lengths
        pending_words = word_array[:0]
        ids = byte_ids[:0]
        merged = {}
        for width in range(lengths.max(initial=0), 0, -1):
            pending_words = np.append(pending_words, word_array[lengths == width])
            columns = np.arange(width)
            ids = np.append(
                ids, byte_ids[starts[lengths == width, None] + columns]
            ).reshape(-1, width)
            pair_keys = np.where(columns < width - 1, ids << 32 | np.roll(ids, -1), -1)
            ranks = self.pair_ranks[self.pairs.get_indexer(pair_keys.ravel())].reshape(
                ids.shape
            )
            best_pos = ranks.argmin(axis=1)
            best_ranks = ranks[np.arange(len(ids)), best_pos]
            can_merge = best_ranks < NO_MERGE_RANK
            merged.update(
                zip(
                    pending_words[~can_merge],
                    ids[~can_merge]
                    .astype(np.intc)
                    .ravel()
                    .view(f"V{4 * width}")
                    .tolist(),
                )
            )
            ids[can_merge, best_pos[can_merge]] = self.made[best_ranks[can_merge]]
            pending_words = pending_words[can_merge]
            ids = ids[can_merge[:, None] & (columns != best_pos[:, None] + 1)]
        return merged


def _pack(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _unpack(packed: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.intc)


def _split_stable_tokens(
    vocabulary: Vocabulary, word_prefix: bytes
) -> tuple[list[int], bytes]:
    """Encode a word prefix with a sliding window. Return the stable token ids and the bytes left to buffer."""
    stable_ids = []
    offset = 0
    window_size = 2 * vocabulary.lookahead + 1
    while len(word_prefix) - offset >= window_size:
        stable_end = offset + window_size - vocabulary.lookahead
        window_start = offset
        for token in vocabulary.merge(word_prefix[offset : offset + window_size]):
            if offset + len(vocabulary.token_bytes[token]) > stable_end:
                break
            stable_ids.append(token)
            offset += len(vocabulary.token_bytes[token])
        if offset == window_start:
            window_size *= 2
    return stable_ids, word_prefix[offset:]


class Encoder:
    """Incrementally encodes text into token ids. The output does not depend on chunk boundaries."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.merger = _WordMerger(vocabulary)
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self.special_lookahead = max(map(len, special_tokens), default=1) - 1
        # Buffers, in text order: bytes of a partial word, text not yet split, text that may start a special token.
        self.unmerged = b""
        self.unsplit = ""
        self.unscanned = ""

    def feed(self, text: str, final: bool = False) -> np.ndarray:
        """Consume ``text`` and return the newly stable ids. ``final`` flushes the buffers for the next text."""
        return _unpack(self.merger.packed_ids(self._scan(text, final)))

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of a complete text."""
        starts = range(0, len(text) + 1, FEED_CHUNK_SIZE)
        return np.concatenate(
            [
                self.feed(
                    text[start : start + FEED_CHUNK_SIZE], final=start == starts[-1]
                )
                for start in starts
            ]
        )

    def encode_each(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the token ids of each complete text. Texts that fit in one chunk are encoded in a single batch."""
        pieces_per_text = [
            self._scan(text, final=True) if len(text) <= FEED_CHUNK_SIZE else []
            for text in texts
        ]
        packed = iter(
            self.merger.packed_ids(list(chain.from_iterable(pieces_per_text)))
        )
        for text, pieces in zip(texts, pieces_per_text):
            yield (
                _unpack(islice(packed, len(pieces)))
                if len(text) <= FEED_CHUNK_SIZE
                else self.encode(text)
            )

    def _scan(self, text: str, final: bool) -> list[Piece]:
        """Advance the state and return the newly stable pieces. Special tokens are matched before pre-tokenising."""
        text = self.unscanned + text
        pieces = []
        offset = 0
        stable_end = len(text) if final else len(text) - self.special_lookahead
        for match in self.special.finditer(text):
            if match.start() >= stable_end:
                break
            pieces += self._split(text[offset : match.start()], final=True)
            pieces.append(_pack([self.vocabulary.special_ids[match[0]]]))
            offset = match.end()
        stable_end = max(stable_end, offset)
        pieces += self._split(text[offset:stable_end], final)
        self.unscanned = text[stable_end:]
        return pieces

    def _split(self, text: str, final: bool) -> list[Piece]:
        pieces = self.vocabulary.words(self.unsplit + text)
        tail = ""
        if pieces and not final:
            tail = pieces.pop()
            if len(tail) == 1 and pieces[-1:] == ["'"]:
                tail = pieces.pop() + tail
        if pieces and self.unmerged:
            pieces[0], self.unmerged = self.merger.ending(pieces[0], self.unmerged), b""
        if len(tail) > 3:
            # The tail is a run of one character class, so its last two characters suffice to find where it ends.
            stable_ids, self.unmerged = _split_stable_tokens(
                self.vocabulary, self.unmerged + tail[:-2].encode()
            )
            pieces.append(_pack(stable_ids))
            tail = tail[-2:]
        self.unsplit = tail
        return pieces


class Decoder:
    """Incrementally decodes token ids into text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""

    def __init__(self, vocabulary: Vocabulary):
        # The last entry is an empty sentinel for unknown ids.
        vocab_size = max(vocabulary.token_bytes) + 1
        self.token_bytes = np.array(
            [vocabulary.token_bytes.get(token, b"") for token in range(vocab_size + 1)],
            object,
        )
        self.unfinished = b""

    def feed(self, ids: Sequence[int], final: bool = False) -> str:
        """Consume ``ids`` and return the completed characters. ``final`` flushes the buffer for the next text."""
        token_bytes = self.token_bytes.take(
            np.asarray(ids, np.int32).view(np.uint32), mode="clip"
        )
        buffer = self.unfinished + b"".join(token_bytes.tolist())
        text, consumed = codecs.utf_8_decode(buffer, "replace", final)
        self.unfinished = buffer[consumed:]
        return text

    def decode(self, ids: Sequence[int]) -> str:
        """Decode a complete sequence of token ids."""
        starts = range(0, len(ids) + 1, FEED_CHUNK_SIZE)
        return "".join(
            self.feed(ids[start : start + FEED_CHUNK_SIZE], final=start == starts[-1])
            for start in starts
        )


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``token_ids`` of each full ``text``; empty for null. Special tokens in the text map to their ids."""
    encoder = Encoder(vocabulary)

    def encode_batch(texts: list[bytes]) -> Iterator[tuple]:
        return zip(
            encoder.encode_each([text.decode(errors="replace") for text in texts])
        )

    return with_computed_columns(
        docs_df, "token_ids array<int>", encode_batch, utf8_bytes()
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``decoded`` text of ``token_ids``; empty for null. Null and unknown ids are skipped."""
    decoder = Decoder(vocabulary)
    ids = coalesce(array_compact("token_ids"), F.array().cast("array<int>"))
    return with_computed_columns(
        df,
        "decoded string",
        lambda batch: [(decoder.decode(ids),) for ids in batch],
        ids,
    )


def encode_and_decode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run ``decode(encode(docs_df))`` in one pass, so the ids are serialised between Python and the JVM only once."""
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)

    def round_trip_batch(texts: list[bytes]) -> Iterator[tuple]:
        for ids in encoder.encode_each(
            [text.decode(errors="replace") for text in texts]
        ):
            yield ids, decoder.decode(ids)

    return with_computed_columns(
        docs_df, "token_ids array<int>, decoded string", round_trip_batch, utf8_bytes()
    )
