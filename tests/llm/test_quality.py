import math
import random
import re
from collections import Counter

import pytest
import regex

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    SYLLABLES,
    documents,
    prose,
    rows_of,
    with_conflicting_columns,
)
from tillbook.llm.quality import (
    CHARACTER_CLASSES,
    evaluate_quality,
    fit_reference_distributions,
)
from tillbook.session import create_local_df

TRAINING_ROWS = [
    (prose(seed, 300, lang), lang) for lang in SYLLABLES for seed in range(8)
]


def make_labelled_df(spark, rows):
    return create_local_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def references(spark):
    return fit_reference_distributions(
        make_labelled_df(
            spark, [*TRAINING_ROWS, (None, "north"), ("", "mute"), (" ", None)]
        ),
        common_words=8,
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_brute_force(spark, references):
    rng, fragments = random.Random(0), [
        "a ",
        "b ",
        "A\n",
        "\n",
        "\r\n",
        "#<",
        "😀\x0b",
        "\xa0",
        "a b c\n",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=i))) for i in range(120)
    ] + EDGE_CASE_DOCS
    result = evaluate_quality(
        with_conflicting_columns(
            documents(spark, rows), "n_words", "kept", "_measures"
        ),
        references,
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert rows_of(result, "doc_id", *metric_cols) == Counter(
        (doc_id, *reference_counts(text or "")) for doc_id, text in rows
    )
    assert result.filter("kept IS NULL OR base_failed AND kept").isEmpty()


def test_distances_match_jensen_shannon_definition(spark, references):
    def count_words(text):
        return Counter(
            word if word in references.vocabulary else None
            for word in split_words(text)
        )

    def count_char_classes(text):
        classes = (
            next(
                (
                    pattern
                    for pattern in CHARACTER_CLASSES
                    if regex.match(f"[{pattern}]", char)
                ),
                None,
            )
            for char in text
        )
        return Counter(classes)

    def compute_js_distance(*histograms):
        p, q = (
            {key: n / histogram.total() for key, n in histogram.items()}
            for histogram in histograms
        )
        kl_terms = (
            x * math.log2(2 * x / (x + b.get(key, 0)))
            for a, b in ((p, q), (q, p))
            for key, x in a.items()
        )
        return math.sqrt(sum(kl_terms) / 2)

    text, corpus = prose("new", 90, "south") + " The 3 ## ska", [
        text for text, lang in TRAINING_ROWS if lang == "south"
    ]
    (row,) = evaluate_quality(documents(spark, [(1, text)]), references).collect()
    assert row.nearest_lang == "south"
    for actual, count_fn in (
        (row.word_distance, count_words),
        (row.character_distance, count_char_classes),
    ):
        assert actual == pytest.approx(
            compute_js_distance(count_fn(text), sum(map(count_fn, corpus), Counter()))
        )


def test_keeps_prose_and_rejects_low_quality_text(spark, references):
    clean = [
        prose(f"new{size}", size, lang)
        for lang in SYLLABLES
        for size in (50, 51, 60, 200, 3000)
    ]
    # Deliberately corrupted prose: uppercased, symbols inserted, common words removed, or replaced by numbers.
    words = prose("junk", 400).split()
    corrupted = [
        " ".join(words).upper(),
        "### ".join(words),
        " ".join(word for word in words if len(word) > 5),
    ]
    corrupted.append(" ".join(map(str, range(200))))
    result = evaluate_quality(
        documents(spark, [(int(text in clean), text) for text in clean + corrupted]),
        references,
    )
    actual = rows_of(result, "doc_id", "base_failed", "kept")
    assert actual == {(1, False, True): len(clean), (0, False, False): len(corrupted)}


def test_rare_languages_share_one_reference_distribution(spark):
    rows = [
        ("a a", "big"),
        ("a b", "big"),
        ("c", "small"),
        ("d d d", "tiny"),
        ("e", None),
    ]
    distributions = fit_reference_distributions(
        make_labelled_df(spark, rows), common_words=1, max_languages=1
    )
    assert distributions.vocabulary == ["a", "d"]
    assert distributions.words == {"big": [0.75, 0, 0.25], "und": [0, 0.6, 0.4]}


def test_handles_empty_input(spark, references):
    assert evaluate_quality(documents(spark, []), references).collect() == []
    result = evaluate_quality(
        documents(spark, [(1, prose(1, 80))]),
        fit_reference_distributions(make_labelled_df(spark, [])),
    )
    assert rows_of(result, "nearest_lang", "word_distance", "kept") == {
        (None, None, True): 1
    }
