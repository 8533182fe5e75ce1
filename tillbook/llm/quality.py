"""Text quality filtering by the distance of character and common-word distributions from per-language references.

Uses only built-in DataFrame functions. Fitting the references aggregates the corpus once; scoring needs no shuffle.
"""

from __future__ import annotations

import json
import math
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    flatten,
    from_json,
    greatest,
    lit,
    log2,
    octet_length,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tillbook.llm.frames import (
    bind,
    index_array,
    unused_column_name,
    text_or_empty,
    with_struct_fields,
)
from tillbook.operators.relational import aggregate
from tillbook.session import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Lowercase and caseless letters, whitespace, uppercase letters, digits, prose punctuation. The rest form a final class.
CHARACTER_CLASSES = (
    r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    r"\x20\x09-\x0D",
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r"""-.,;:'"()?""",
)
WHITESPACE_CLASS_INDEX = 1

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class ReferenceDistributions:
    """Per-language distributions over character classes and over ``vocabulary`` plus a final out-of-vocabulary bin."""

    vocabulary: Sequence[str]
    characters: dict[str, Sequence[float]]
    words: dict[str, Sequence[float]]


@dataclass(frozen=True)
class QualityThresholds:
    """Maximum Jensen-Shannon distances (0 to 1) from a reference, and the minimum text lengths at which they apply."""

    character_distance: float = 0.25
    word_distance: float = 0.33
    min_chars: int = 200
    min_words: int = 50


def fit_reference_distributions(
    docs: DataFrame, common_words: int = 20, max_languages: int = 64
) -> ReferenceDistributions:
    """Compute the character class and word distributions of ``text`` for each ``lang``.

    The vocabulary is the union of each language's ``common_words`` most frequent words. Documents whose language
    is null or not among the ``max_languages`` most frequent are pooled into the ``und`` reference.
    """
    lang_label = coalesce(col("lang").cast("string"), lit("und"))
    labelled = docs.select(lang_label.alias("lang"), text_or_empty().alias("text"))
    top_languages = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_languages)
        .collect()
    )
    lang = (
        when(col("lang").isin([row.lang for row in top_languages]), col("lang"))
        .otherwise("und")
        .alias("lang")
    )

    occurrences = labelled.select(
        lang, explode(_split_words(col("text"))).alias("word")
    )
    word_counts = materialize(aggregate(occurrences, ["lang", "word"], n="count(*)"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "word"))
    top_words = word_counts.withColumn("rank", rank).filter(col("rank") <= common_words)
    vocabulary = sorted({row.word for row in top_words.select("word").collect()})
    word_bin = when(
        col("word").isin(vocabulary), _vocabulary_index(col("word"), vocabulary)
    ).otherwise(len(vocabulary))
    word_freqs = _collect_distributions(
        word_counts.withColumn("bin", word_bin), len(vocabulary) + 1
    )

    class_counts = labelled.select(
        lang, posexplode(_count_character_classes(col("text"))).alias("bin", "n")
    )
    char_freqs = _collect_distributions(class_counts, len(CHARACTER_CLASSES) + 1)
    return ReferenceDistributions(
        vocabulary, {name: char_freqs[name] for name in word_freqs}, word_freqs
    )


def evaluate_quality(
    docs: DataFrame,
    references: ReferenceDistributions,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and the ``kept`` flag, computed independently for each row from its full ``text``.

    Words are split on ASCII whitespace. ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` are
    simple counts. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by a repeated trigram. ``base_failed`` flags texts that are too short or too repetitive.

    ``nearest_lang`` is the reference that minimises ``character_distance`` plus ``word_distance``. A text is kept
    unless it fails the base checks, or meets a threshold's minimum length and exceeds that threshold by more than
    sampling noise. A null text has no words. Distances are null if there are no words or no references, and a null
    distance never rejects a text.
    """
    metrics_col = unused_column_name(docs, "measures")
    metrics = bind(
        text_or_empty(),
        lambda text: bind(
            _split_words(text), lambda words: _measures(text, words, references)
        ),
    )
    # Wrap the metrics in a generator (explode) so they are evaluated once, however many a downstream filter uses.
    with_metrics = with_struct_fields(
        docs.withColumn(metrics_col, explode(array(metrics))), col(metrics_col)
    ).drop(metrics_col)
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    n_word_bins = max(
        (sum(freq > 0.001 for freq in freqs) for freqs in references.words.values()),
        default=0,
    )
    is_outlier = _exceeds_threshold(
        "character_distance",
        thresholds.character_distance,
        F.length(text_or_empty()),
        thresholds.min_chars,
        len(CHARACTER_CLASSES),
    ) | _exceeds_threshold(
        "word_distance",
        thresholds.word_distance,
        col("n_words"),
        thresholds.min_words,
        n_word_bins,
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~is_outlier}
    )


def _exceeds_threshold(
    distance_col: str, threshold: float, length: Column, min_length: int, n_bins: int
) -> Column:
    """Return whether a text of at least ``min_length`` exceeds ``threshold`` after allowing for sampling noise.

    Sampling n items into k bins gives an expected squared distance of k / (8 n ln 2) from noise alone.
    """
    noise = try_divide(lit(n_bins / (8 * math.log(2))), length)
    return (
        (length >= min_length) & (col(distance_col) ** 2 > threshold**2 + noise)
    ).eqNullSafe(True)


def _split_words(text: Column) -> Column:
    # Splitting on a single literal character avoids regex matching.
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _measures(
    text: Column, words: Column, references: ReferenceDistributions
) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))

    def build_metrics_struct(class_counts: Column, nearest: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(text) - class_counts[WHITESPACE_CLASS_INDEX],
            "n_symbols": when(
                class_counts[len(CHARACTER_CLASSES)] > 0,
                regexp_count(text, lit(SYMBOL_PATTERN)),
            ).otherwise(0),
            "n_dup_lines": bind(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        distances = (
            nearest[name].alias(name)
            for name in ("nearest_lang", "character_distance", "word_distance")
        )
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            *distances,
        )

    def compute_metrics(class_counts: Column) -> Column:
        nearest_expr = when(
            size(words) > 0,
            _nearest_reference_distances(class_counts, words, references),
        )
        return bind(
            nearest_expr, lambda nearest: build_metrics_struct(class_counts, nearest)
        )

    return bind(_count_character_classes(text), compute_metrics)


def _count_character_classes(text: Column) -> Column:
    """Count the characters in each class. Spaces and a-z are stripped first so the slower regexes scan less text."""

    def count_by_class(remaining: Column, classes: Sequence[str]) -> Column:
        if not classes:
            return array(F.length(remaining))
        return bind(
            regexp_replace(remaining, f"[{classes[0]}]+", ""),
            lambda unmatched: concat(
                array(F.length(remaining) - F.length(unmatched)),
                count_by_class(unmatched, classes[1:]),
            ),
        )

    def combine_counts(remaining: Column, space_count: Column) -> Column:
        lowercase_count = octet_length(text) - octet_length(remaining) - space_count
        stripped_counts = array(lowercase_count, space_count)
        return zip_with(
            count_by_class(remaining, CHARACTER_CLASSES),
            stripped_counts,
            lambda n, n_stripped: n + coalesce(n_stripped, lit(0)),
        )

    n_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
    other_chars = regexp_replace(text, f"[ {string.ascii_lowercase}]+", "")
    return bind(
        n_spaces,
        lambda space_count: bind(
            other_chars, lambda remaining: combine_counts(remaining, space_count)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram is packed into a long, with its hash in the high bits and its start index in the low bits.
    Sorting these finds candidate duplicates, so only the candidates need to be sorted as strings.
    """

    def pack_trigram(third_word: Column, start: Column) -> Column:
        return shiftleft(
            xxhash64(words[start], words[start + 1], third_word), 31
        ).bitwiseOR(start)

    def find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
        def find_adjacent_duplicates(sorted_items: Column) -> Column:
            pair_starts = F.filter(
                index_array(size(sorted_items) - 1),
                lambda i: key(sorted_items[i]) == key(sorted_items[i + 1]),
            )
            duplicate_indices = array_distinct(
                flatten(transform(pair_starts, lambda i: array(i, i + 1)))
            )
            return transform(duplicate_indices, lambda i: sorted_items[i])

        return bind(sort_array(items), find_adjacent_duplicates)

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        trigram = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(trigram.alias("run"), start.alias("start"))

    packed_trigrams = transform(F.slice(words, 3, size(words)), pack_trigram)
    candidates = find_duplicates(packed_trigrams, lambda packed: shiftright(packed, 31))
    duplicates = find_duplicates(
        transform(candidates, unpack_trigram), lambda candidate: candidate["run"]
    )
    covered_indices = transform(
        duplicates,
        lambda duplicate: array(*(duplicate["start"] + offset for offset in range(3))),
    )
    return size(array_distinct(flatten(covered_indices)))


def _nearest_reference_distances(
    class_counts: Column, words: Column, references: ReferenceDistributions
) -> Column:
    """Return the nearest reference language and the distances to it, or null if there are no references."""
    languages = _nested_literal(
        [
            {
                "lang": lang,
                "characters": references.characters[lang],
                "words": word_freqs,
            }
            for lang, word_freqs in references.words.items()
        ],
        "array<struct<lang: string, characters: array<double>, words: array<double>>>",
    )

    def make_bin(bin_index: Column, freq: Column) -> Column:
        return struct(bin_index.alias("bin"), freq.alias("share"))

    def build_char_histogram(n_chars: Column) -> Column:
        return transform(
            class_counts, lambda count, bin_index: make_bin(bin_index, count / n_chars)
        )

    def build_word_histogram(vocab_words: Column) -> Column:
        def make_word_bin(word: Column) -> Column:
            count = size(vocab_words) - size(array_remove(vocab_words, word))
            return make_bin(
                _vocabulary_index(word, references.vocabulary), count / size(words)
            )

        oov_bin = make_bin(
            lit(len(references.vocabulary)), 1 - size(vocab_words) / size(words)
        )
        return array_append(
            transform(array_distinct(vocab_words), make_word_bin), oov_bin
        )

    def compute_distances(observed: Column, reference: Column) -> Column:
        distances = array(
            *(
                jensen_shannon_distance(observed[field], reference[field])
                for field in ("characters", "words")
            )
        )
        return bind(
            distances,
            lambda pair: struct(
                (pair[0] + pair[1]).alias("total"),
                reference["lang"].alias("nearest_lang"),
                pair[0].alias("character_distance"),
                pair[1].alias("word_distance"),
            ),
        )

    histograms = struct(
        bind(
            F.aggregate(class_counts, lit(0), lambda acc, n: acc + n),
            build_char_histogram,
        ).alias("characters"),
        bind(
            F.filter(words, lambda word: word.isin(*references.vocabulary)),
            build_word_histogram,
        ).alias("words"),
    )
    return bind(
        histograms,
        lambda observed: array_min(
            transform(
                languages, lambda reference: compute_distances(observed, reference)
            )
        ),
    )


def jensen_shannon_distance(histogram: Column, reference: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between a sparse ``(bin, share)`` histogram and a dense distribution.

    Disjoint distributions have a divergence of one bit, so the sum starts at 1 and each shared bin reduces it.
    """

    def overlap_term(p: Column, q: Column) -> Column:
        return (
            when(p * q > 0, p * log2(p / (p + q)) + q * log2(q / (p + q))).otherwise(
                0.0
            )
            / 2
        )

    divergence = F.aggregate(
        histogram,
        lit(1.0),
        lambda acc, entry: acc + overlap_term(entry["share"], reference[entry["bin"]]),
    )
    return sqrt(greatest(divergence, lit(0.0)))


def _vocabulary_index(word: Column, vocabulary: Sequence[str]) -> Column:
    return (
        array_position(_nested_literal(list(vocabulary), "array<string>"), word) - 1
    ).cast("int")


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal from JSON. The optimiser constant-folds the parsing."""
    return from_json(lit(json.dumps(value)), schema)


def _collect_distributions(counts: DataFrame, n_bins: int) -> dict[str, list[float]]:
    """Collect ``(lang, bin, n)`` rows into a normalised distribution for each language with a non-zero total."""
    counts_by_lang = defaultdict(lambda: [0] * n_bins)
    for lang, bin_index, n in aggregate(counts, ["lang", "bin"], n="sum(n)").collect():
        counts_by_lang[lang][bin_index] = n
    return {
        lang: [n / total for n in bins]
        for lang, bins in sorted(counts_by_lang.items())
        if (total := sum(bins))
    }
