"""Toxicity scoring: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-Proximal.

The optimizer follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). It uses per-feature
learning rates, and L1 regularization keeps nearly all weights at exactly zero. Features can therefore be hashed to
64 bits, which avoids chance collisions with slurs in long texts, while the model stays small enough to broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod
from xxhash import xxh3_64_intdigest

from tillbook.llm.frames import bounded_sample, utf8_bytes, with_computed_columns
from tillbook.operators.relational import aggregate
from tillbook.session import materialize

# Split words on non-alphanumeric ASCII characters and on Latin-1, general and East Asian punctuation.
ASCII_DELIMITER_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
UNICODE_DELIMITER_PATTERN = re.compile(r"[\x80-\xbf -⁯　-〿]")

# Distance 1 produces bigrams; larger distances produce skip-grams.
PAIR_DISTANCES = (1, 2, 3)
# Word prefixes of these lengths approximate stemming, so that inflected forms share features.
STEM_BYTES = (4, 5, 6, 7, 8)
# Cap feature counts so that length alone cannot make a text score as toxic.
MAX_COUNT = 6
BIAS_FEATURE = 0
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with per-feature learning rate ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0
    epochs: int = 4

    def fit(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        labels: np.ndarray,
        n_features: int,
    ) -> np.ndarray:
        """Fit ``n_features`` weights to sparse examples, each a pair of distinct indices and their values."""
        z = np.zeros(n_features)
        grad_sq_sums = np.zeros(n_features)
        rng = np.random.default_rng(0)
        for example_idx in (
            i for _ in range(self.epochs) for i in rng.permutation(len(labels))
        ):
            indices, values = examples[example_idx]
            old_sums = grad_sq_sums[indices]
            weights = self._weights(z[indices], old_sums)
            gradient = (_logistic(weights @ values) - labels[example_idx]) * values
            grad_sq_sums[indices] = new_sums = old_sums + gradient**2
            z[indices] += (
                gradient
                - (np.sqrt(new_sums) - np.sqrt(old_sums)) / self.alpha * weights
            )
        return self._weights(z, grad_sq_sums)

    def _weights(self, z: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: the hashes of features with non-zero weight, in ascending order, and their weights."""

    features: np.ndarray
    weights: np.ndarray

    def scores(self, texts: Sequence[bytes]) -> Iterator[tuple[float]]:
        """Yield the probability that each text is toxic."""
        # Prefilter on the high bits of each hash so that almost all features skip the binary search.
        prefilter = np.zeros(1 << 20, bool)
        prefilter[self.features >> 44] = True
        for text in texts:
            hashes = hash_features(text)
            candidates, counts = np.unique(
                hashes[prefilter[hashes >> 44]], return_counts=True
            )
            indices = np.minimum(
                np.searchsorted(self.features, candidates), len(self.features) - 1
            )
            yield (
                _logistic(
                    self.weights[indices]
                    @ (
                        np.minimum(counts, MAX_COUNT)
                        * (self.features[indices] == candidates)
                    )
                ),
            )


def hash_features(text: bytes) -> np.ndarray:
    """Return ``BIAS_FEATURE`` and a hash for each word, stem, bigram and skip-gram. Word-pair hashes are odd."""
    words = (
        UNICODE_DELIMITER_PATTERN.sub(" ", text.decode(errors="replace").lower())
        .encode()
        .translate(ASCII_DELIMITER_TABLE)
        .split()
    )
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    prefixes = np.array(words, "S8").view("<u8")
    stem_hashes = (
        (prefixes[prefixes >> 8 * size - 8 > 0] & 256**size - 1) * HASH_MULTIPLIER
        for size in STEM_BYTES
    )
    pair_hashes = (
        (word_hashes[:-gap] * HASH_MULTIPLIER + word_hashes[gap:] + gap)
        * HASH_MULTIPLIER
        for gap in PAIR_DISTANCES
    )
    unigram_hashes = np.concatenate(
        [np.array([BIAS_FEATURE], np.uint64), word_hashes, *stem_hashes]
    )
    return np.concatenate(
        [unigram_hashes << 1, *(hashes | 1 for hashes in pair_hashes)]
    ).view(np.int64)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    optimizer: Ftrl = Ftrl(),
    max_examples: int = 20_000,
    max_bytes: int = 64 << 20,
    shard_bytes: int = 8 << 20,
) -> ToxicityModel:
    """Train on the ``text`` of the ``docs`` whose ``doc_id`` has a ``toxic`` value (0 or 1) in ``labels``.

    Null text is treated as empty, and a document with several labels is toxic if any of them is positive.
    The model is fitted on a sample of at most ``max_examples`` distinct examples and ``max_bytes`` of text,
    which also bounds its size. Shards of about ``shard_bytes`` are fitted in parallel and their weights averaged.
    If there are no examples, the model scores every text as 0.
    """
    doc_labels = aggregate(
        labels.filter("toxic IS NOT NULL"), ["doc_id"], toxic="bool_or(boolean(toxic))"
    )
    texts = docs.select("doc_id", utf8_bytes().alias("text"))
    sample = materialize(
        bounded_sample(texts, max_examples, max_bytes, labels=doc_labels)
    )
    n_examples, n_bytes = sample.selectExpr(
        "count(*)", "sum(octet_length(text))"
    ).first()
    if not n_examples:
        return ToxicityModel(np.array([BIAS_FEATURE]), np.array([-np.inf]))
    sharded = sample.withColumn("shard", pmod("draw", lit(n_bytes // shard_bytes + 1)))
    shard_weights = sharded.groupBy("shard").applyInArrow(
        lambda shard: _fit_shard(shard, optimizer), "feature long, weight double"
    )
    table = shard_weights.toArrow().sort_by(
        [("feature", "ascending"), ("weight", "ascending")]
    )
    features, indices, shard_counts = np.unique(
        table["feature"].to_numpy(), return_inverse=True, return_counts=True
    )
    return ToxicityModel(
        features,
        np.bincount(indices, table["weight"].to_numpy())
        / shard_counts[features == BIAS_FEATURE],
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 based only on each row's full ``text``. Null or empty text uses just the bias."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )
    return with_computed_columns(
        docs,
        "score double",
        lambda texts: ToxicityModel(*broadcast_model.value).scores(texts),
        utf8_bytes(),
    )


def _fit_shard(shard: pa.Table, optimizer: Ftrl) -> pa.Table:
    """Fit one shard and return its bias and non-zero weights. Features seen in only one example are dropped."""
    shard = shard.sort_by([("draw", "ascending"), ("toxic", "ascending")])
    labels = shard["toxic"].to_numpy()
    count_vectors = []
    for text in shard["text"].to_pylist():
        hashes, counts = np.unique(hash_features(text), return_counts=True)
        count_vectors.append((hashes, np.minimum(counts, MAX_COUNT).astype(np.uint8)))
    all_hashes = np.concatenate([hashes for hashes, _ in count_vectors])
    all_hashes.sort()
    features = np.union1d(
        all_hashes[1:][all_hashes[1:] == all_hashes[:-1]], [BIAS_FEATURE]
    )

    counts_by_class = np.zeros((2, len(features)))
    for i, (hashes, counts) in enumerate(count_vectors):
        indices = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
        in_vocab = features[indices] == hashes
        count_vectors[i] = indices[in_vocab], counts[in_vocab]
        counts_by_class[int(labels[i]), indices[in_vocab]] += counts[in_vocab]
    scales = _compute_feature_scales(features, *counts_by_class)
    weights = scales * optimizer.fit(
        [(indices, counts * scales[indices]) for indices, counts in count_vectors],
        labels,
        len(features),
    )
    keep_mask = (weights != 0) | (features == BIAS_FEATURE)
    return pa.table({"feature": features[keep_mask], "weight": weights[keep_mask]})


def _compute_feature_scales(
    features: np.ndarray, clean_counts: np.ndarray, toxic_counts: np.ndarray
) -> np.ndarray:
    """Compute feature scales from log-count ratios (based on Wang and Manning, "Baselines and Bigrams", 2012).

    Without scaling, the few discriminative words among thousands would be learnt no faster than the rest. Word
    pairs are down-weighted because many of them correlate with one class by chance.
    """
    toxic_fraction = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + clean_counts.sum() + 2
    )
    log_ratio = np.log(
        (toxic_counts / toxic_fraction + 4) / (clean_counts / (1 - toxic_fraction) + 4)
    )
    return np.where(
        features == BIAS_FEATURE,
        1.0,
        (log_ratio / 3) ** 2 * np.where(features & 1, 0.3, 1.0),
    )


def _logistic(margin: float) -> float:
    return float(np.exp(-np.logaddexp(0, -margin)))
