"""Language identification with a byte-level bidirectional GRU.

Texts are split into fixed-width windows so that texts of any length can share dense batches. The network
classifies every byte of every window, and a document's probabilities are the mean over all its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.llm.arrays import minimize_with_adam
from tillbook.llm.frames import (
    bounded_sample,
    unused_column_name,
    text_or_empty,
    utf8_bytes,
    with_computed_columns,
)
from tillbook.llm.gru import BiGru, split_into_windows

UNDETERMINED = "und"
LETTER_PATTERN = regex.compile(r"\p{L}")

WINDOW_BYTES = 96
TRAINING_BATCH_SIZE = 48
SCORING_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the mapping from its label indices to languages."""

    languages: tuple[str, ...]
    network: BiGru

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's language probabilities, mean-pooled over its bytes. Empty texts get all zeros."""
        windows, text_indices = split_into_windows(texts, WINDOW_BYTES)
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), SCORING_BATCH_SIZE):
            batch = slice(start, start + SCORING_BATCH_SIZE)
            np.add.at(
                prob_sums,
                text_indices[batch],
                self.network.probabilities(windows[batch]).sum(axis=0).T,
            )
        return prob_sums / np.maximum(prob_sums.sum(axis=1, keepdims=True), 1e-9)

    def predict(self, texts: Sequence[bytes]) -> Iterator[tuple[str, float]]:
        """Yield the most likely language of each text and its probability."""
        if not self.languages:
            yield from [(UNDETERMINED, 0.0)] * len(texts)
            return
        for text, probs in zip(texts, self.probabilities(texts)):
            yield (
                (self.languages[probs.argmax()], probs.max())
                if _has_letter(text)
                else (UNDETERMINED, 0.0)
            )


def train_language_model(
    docs: DataFrame,
    max_examples: int = 4000,
    max_bytes: int = 16 << 20,
    units: int = 8,
    steps: int = 250,
) -> LanguageModel:
    """Train a language classifier on ``text`` and ``lang``, skipping rows with a null language or no letters.

    The network is fitted on a sample balanced by language and capped at ``max_examples`` distinct documents and
    ``max_bytes`` of text. ``units`` is the hidden size per direction; increase it and ``steps`` when there are
    many languages or closely related ones.
    """
    examples = docs.select(text_or_empty().alias("text"), col("lang").cast("string"))
    examples = examples.filter(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN.pattern)
    )
    sample_df = bounded_sample(examples, max_examples, max_bytes, balance_by="lang")
    table = (
        sample_df.withColumn("text", utf8_bytes())
        .toArrow()
        .sort_by([("lang", "ascending"), ("draw", "ascending")])
    )
    return fit(table["text"].to_pylist(), table["lang"].to_pylist(), units, steps)


def fit(
    texts: Sequence[bytes], langs: Sequence[str], units: int, steps: int
) -> LanguageModel:
    """Train on random windows of non-empty texts. Languages are weighted equally, as are texts within a language."""
    languages, labels, n_texts = np.unique(
        np.array(langs, object), return_inverse=True, return_counts=True
    )
    rng = np.random.default_rng(0)
    network = BiGru.untrained(units, len(languages), rng)
    if len(languages) > 1:
        windows, text_indices = split_into_windows(texts, WINDOW_BYTES)
        cumulative_weights = np.cumsum(
            1 / (np.bincount(text_indices) * n_texts[labels])[text_indices]
        )

        def compute_batch_gradients() -> tuple[np.ndarray, ...]:
            batch = np.searchsorted(
                cumulative_weights,
                rng.uniform(0, cumulative_weights[-1], TRAINING_BATCH_SIZE),
            )
            return network.gradients(windows[batch], labels[text_indices[batch]])

        minimize_with_adam(network.weights, compute_batch_gradients, steps, rate=0.03)
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, using only each row's full ``text``.

    Text that is null or has no letters gets ``und`` with score 0, as does every row if the model has no
    languages. Ties are broken alphabetically.
    """
    return with_computed_columns(
        docs, "lang_pred string, score double", model.predict, utf8_bytes()
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to rows whose text contains a letter and has a language score of at least ``min_score``.

    Rows are returned unchanged. If the model has no languages, only texts without letters are dropped.
    """

    def compute_keep_mask(texts: list[bytes]) -> list[tuple[bool]]:
        confidence_mask = (
            score >= min_score or not model.languages
            for _, score in model.predict(texts)
        )
        return [
            (bool(is_confident) and _has_letter(text),)
            for text, is_confident in zip(texts, confidence_mask)
        ]

    keep_col = unused_column_name(docs, "accepted")
    return (
        with_computed_columns(
            docs, f"{keep_col} boolean", compute_keep_mask, utf8_bytes()
        )
        .filter(keep_col)
        .drop(keep_col)
    )


def _has_letter(text: bytes) -> bool:
    return LETTER_PATTERN.search(text.decode(errors="replace")) is not None
