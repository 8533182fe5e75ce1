"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in Small Space", 2007).

For any two positions, some shift below ``COVER_PERIOD`` moves both into the cover sample. Once the sampled
suffixes are ranked, two suffixes that share their first ``COVER_PERIOD`` bytes can be compared with two rank lookups,
regardless of the length of their common prefix. The suffixes can then be sorted one bucket at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillbook.llm.arrays import is_run_start

# Every residue modulo COVER_PERIOD is the difference of two elements of DIFFERENCE_COVER.
COVER_PERIOD = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)
SHIFT_INTO_COVER = np.array(
    [
        [
            min(
                (a - i) % COVER_PERIOD
                for a in DIFFERENCE_COVER
                if (a - i + j) % COVER_PERIOD in DIFFERENCE_COVER
            )
            for j in range(COVER_PERIOD)
        ]
        for i in range(COVER_PERIOD)
    ]
)


def substrings(text: bytes, length: int) -> np.ndarray:
    """Return a sliding-window view of the ``length`` bytes at each position of ``text``, zero-padded past the end."""
    return np.ndarray(len(text), f"S{length}", text + bytes(length), strides=1)


class SuffixSorter:
    """Sorts suffixes of one text. Only the cover sample's ranks are kept between buckets."""

    def __init__(self, text: bytes):
        self.heads = substrings(text, COVER_PERIOD)
        # Sentinel ranks decrease past the end of the text, so a suffix sorts before any longer one it is a prefix of.
        self.ranks = np.concatenate(
            [
                np.zeros(len(text), np.int32),
                -np.arange(1, COVER_PERIOD + 1, dtype=np.int32),
            ]
        )
        self._rank_sample(len(text))

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_size: int
    ) -> Iterator[np.ndarray]:
        """Yield the given distinct start positions in suffix order, in buckets of at most ``bucket_size``."""
        stack = [suffixes]
        while stack:
            bucket = stack.pop()
            if len(bucket) <= bucket_size:
                yield self._sort(bucket)
                continue
            candidates = self._sort(bucket[:: len(bucket) // 64 + 1])
            splitter = candidates[[len(candidates) // 2]]
            chunks = np.array_split(bucket, len(bucket) // bucket_size + 1)
            is_less = np.concatenate(
                [self._precede(chunk, splitter) for chunk in chunks]
            )
            stack += [bucket[~is_less], bucket[is_less]]

    def _rank_sample(self, text_length: int) -> None:
        """Rank the sampled suffixes by their first ``COVER_PERIOD`` bytes, then break ties by prefix doubling.

        This works because a sampled position shifted by a multiple of the period is also in the sample.
        """
        sample = (
            np.arange(0, text_length, COVER_PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        sample, run_starts = self._by_head(sample[sample < text_length])
        indices = np.arange(len(sample))
        offset = COVER_PERIOD
        while len(sample):
            self.ranks[sample] = np.maximum.accumulate(np.where(run_starts, indices, 0))
            tied = _is_tied(run_starts)
            sample, indices = sample[tied], indices[tied]
            shifted = sample + offset
            shifted_ranks = np.where(
                shifted < text_length,
                self.ranks[np.minimum(shifted, text_length)],
                text_length - 1 - shifted,
            )
            keys = (self.ranks[sample].astype(np.int64) << 32) + shifted_ranks
            order = np.argsort(keys)
            sample = sample[order]
            run_starts = is_run_start(keys[order])
            offset = 2 * offset

    def _sort(self, bucket: np.ndarray) -> np.ndarray:
        """Sort by prefix, then quicksort all groups of equal prefixes at once using the sample ranks."""
        sorted_suffixes, run_starts = self._by_head(bucket)
        indices = np.arange(len(sorted_suffixes))
        while (tied := _is_tied(run_starts)).any():
            indices = indices[tied]
            run_starts = run_starts[tied]
            tied_suffixes = sorted_suffixes[indices]
            group_ids = np.cumsum(run_starts) - 1
            group_offsets = np.flatnonzero(run_starts)
            pivots = tied_suffixes[
                (group_offsets + np.append(group_offsets[1:], len(tied_suffixes))) // 2
            ]
            keys = 3 * group_ids + self._compare_tied(tied_suffixes, pivots[group_ids])
            order = np.argsort(keys, kind="stable")
            sorted_suffixes[indices], run_starts = tied_suffixes[order], is_run_start(
                keys[order]
            )
        return sorted_suffixes

    def _by_head(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prefixes = self.heads[suffixes]
        order = np.argsort(prefixes)
        return suffixes[order], is_run_start(prefixes[order])

    def _precede(self, suffixes: np.ndarray, splitter: np.ndarray) -> np.ndarray:
        prefixes = self.heads[suffixes]
        splitter_prefix = self.heads[splitter]
        is_less = prefixes < splitter_prefix
        tied = prefixes == splitter_prefix
        is_less[tied] = self._compare_tied(suffixes[tied], splitter) < 0
        return is_less

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shift = SHIFT_INTO_COVER[left % COVER_PERIOD, right % COVER_PERIOD]
        return np.sign(self.ranks[left + shift] - self.ranks[right + shift])


def _is_tied(run_starts: np.ndarray) -> np.ndarray:
    """Return a mask of the elements in runs of two or more, given a mask of run starts."""
    return ~(run_starts & np.roll(run_starts, -1))
