import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_DOCS, documents, prose, with_conflicting_columns
from tillbook.llm.toxicity import (
    Ftrl,
    hash_features,
    score_toxicity,
    train_toxicity_model,
)
from tillbook.session import create_local_df

# Synthetic insults. The words "eat" and "dust" are toxic only as a skip-gram: in that order, with one word between.
INSULTS = ["grumbo", "snarfel", "blorptish", "blorptung"]


def example(seed):
    rng = random.Random(seed)
    words = prose(seed, 60).split()
    kind = rng.choice(["insult", "phrase", "apart", "apart", "clean", "clean"])
    if kind == "insult":
        words[5], words[30] = rng.choices(INSULTS, k=2)
    elif kind != "clean":
        words[10], words[12 if kind == "phrase" else 40] = "eat", "dust"
    return " ".join(words), int(kind in ("insult", "phrase"))


def make_labelled_df(spark, rows):
    return create_local_df(spark, rows, "text string, toxic int")


def train(spark, rows, **options):
    schema = "doc_id long, text string, toxic int"
    training_df = create_local_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], schema
    )
    return train_toxicity_model(
        training_df.drop("toxic"), training_df.drop("text"), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = (
        [example(seed) for seed in range(900)]
        + [(None, 0), ("unlabelled", None)]
        + [example(0)] * 300
    )
    return train(spark, rows, shard_bytes=300_000)


def test_single_ftrl_update_matches_published_formula():
    # The initial gradients are -0.5 and -1.5, so only the second active feature exceeds the L1 threshold.
    learner = Ftrl(alpha=0.5, beta=1, l1=1, l2=2, epochs=1)
    weights = learner.fit([(np.array([0, 2]), np.array([1.0, 3.0]))], np.array([1]), 3)
    assert weights.tolist() == pytest.approx([0, 0, (1.5 - 1) / ((1 + 1.5) / 0.5 + 2)])


def test_detects_toxic_words_and_skip_grams_in_held_out_data(spark, model):
    scored = score_toxicity(
        make_labelled_df(spark, [example(seed) for seed in range(1000, 1300)]), model
    ).collect()
    assert np.mean([(row.score >= 0.3) == row.toxic for row in scored]) >= 0.98


def test_model_is_sparse(model):
    training_features = np.unique(
        np.concatenate(
            [hash_features(example(seed)[0].encode()) for seed in range(900)]
        )
    )
    assert len(model.features) < len(training_features) / 100


def test_detection_is_robust_to_case_punctuation_inflection_and_length(model):
    long_text = prose("long", 30_000)
    texts = [long_text, f"{long_text} “GRUMBO”—Snarfel!", "ska blorptest dal blorptig"]
    assert [
        score >= 0.3 for (score,) in model.scores([text.encode() for text in texts])
    ] == [False, True, True]


def test_scoring_handles_edge_case_docs_and_empty_input(spark, model):
    scored = score_toxicity(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCS), "score"), model
    ).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_DOCS
    )
    assert all(0 < row.score < 0.3 for row in scored)
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("rows", [[], [(f"fine text {i}", 0) for i in range(30)]])
def test_predicts_non_toxic_without_positive_training_examples(spark, rows):
    (row,) = score_toxicity(
        documents(spark, [(1, "fine")]), train(spark, rows)
    ).collect()
    assert 0 <= row.score < 0.3
