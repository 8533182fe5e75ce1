from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    SYLLABLES,
    documents,
    prose,
    rows_of,
    with_conflicting_columns,
)
from tillbook.llm.gru import BiGru, split_into_windows
from tillbook.llm.language import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from tillbook.session import create_local_df


def make_labelled_df(spark, rows):
    return create_local_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (prose(seed, 80, lang), lang)
        for lang, count in zip(SYLLABLES, (200, 10, 3))
        for seed in range(count)
    ]
    rows += [(None, "north"), ("", "south"), ("123", "digits"), ("no label", None)]
    return train_language_model(
        make_labelled_df(spark, rows), max_examples=30, steps=60
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = BiGru(
        *(param.astype(float) for param in BiGru.untrained(3, 2, rng).weights)
    )
    (windows, _), labels = split_into_windows([b"abcab", b"cba"], 5), np.array([1, 0])

    def compute_loss():
        probs = network.probabilities(windows)[:, labels, [0, 1]]
        return -np.log(probs[probs > 0]).mean()

    for weight, gradient in zip(network.weights, network.gradients(windows, labels)):
        perturbation = rng.normal(0, 1e-7, weight.shape)
        baseline_loss = compute_loss()
        weight += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_identifies_unseen_texts_including_rare_languages(spark, model):
    rows = [
        (prose(f"new{seed}", 12, lang), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    result = identify_languages(make_labelled_df(spark, rows), model).collect()
    assert model.languages == ("east", "north", "south")
    assert all(row.lang_pred == row.lang and 0.8 < row.score <= 1 for row in result)


def test_scores_long_text_without_truncation(model):
    prefix = prose(1, 3000, "north").encode()
    suffix = prose(2, 9000, "east").encode()
    ((language, score),) = model.predict([prefix + suffix])
    assert language == "east"
    assert score == pytest.approx(len(suffix) / len(prefix + suffix), abs=0.03)


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCS), "score", "lang_pred"
    )
    result = identify_languages(docs, model).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_DOCS
    )
    undetermined = {row.doc_id: row.score for row in result if row.lang_pred == "und"}
    assert undetermined == dict.fromkeys([None, 900, 901, 902, 903], 0)
    assert all(0 <= row.score <= 1 for row in result)
    assert identify_languages(documents(spark, []), model).collect() == []


def test_drops_texts_without_dominant_language(spark, model):
    mixed_text = " ".join(
        prose(0, 400, lang).encode()[:1500].decode(errors="ignore")
        for lang in SYLLABLES
    )
    docs = with_conflicting_columns(
        documents(spark, [(1, prose("x", 50)), (2, mixed_text), (3, "42"), (4, None)]),
        "_accepted",
    )
    identified_df = drop_unidentified(docs, model)
    assert identified_df.columns == docs.columns
    assert rows_of(identified_df, "doc_id") == {(1,): 1}


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([("word", "only")], ("only", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    trivial_model = train_language_model(make_labelled_df(spark, rows))
    docs = documents(spark, [(1, "text")])
    assert rows_of(identify_languages(docs, trivial_model), "lang_pred", "score") == {
        expected: 1
    }
    assert drop_unidentified(docs, trivial_model).count() == 1
