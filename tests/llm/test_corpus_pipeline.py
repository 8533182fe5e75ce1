from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCS,
    SYLLABLES,
    prose,
    rows_of,
    with_conflicting_columns,
)
from tillbook.session import create_local_df, materialize

PASSAGE = prose("passage", 64)
QUESTION = prose("question", 32)


def make_labelled_df(spark, rows):
    return create_local_df(
        spark,
        [(*row, "test", row[1] and len(row[1]) or 0) for row in rows],
        DOCUMENT_SCHEMA,
    )


@pytest.fixture
def data_dir(spark, tmp_path):
    create_local_df(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_applies_all_stages_and_preserves_clean_documents(spark, data_dir):
    clean_rows = [
        (3 * seed + n, prose(seed, 80, lang), lang)
        for seed in range(8)
        for n, lang in enumerate(SYLLABLES)
    ]
    clean_rows.append((50, f"{prose(50, 40)} {PASSAGE}", "north"))
    dirty_rows = [
        (60, "12345 !!!", "north"),
        (61, clean_rows[0][1].replace("ska", "Ska"), "north"),
        (62, f"{PASSAGE} {prose(62, 40)}", "north"),
        (63, f"{prose(63, 200)} {QUESTION}", "north"),
    ]
    make_labelled_df(spark, clean_rows + dirty_rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )

    result = corpus_pipeline.run(spark, data_dir)
    expected = [
        (doc_id, text, len(text))
        for doc_id, text, _ in [*clean_rows, (62, prose(62, 40), "north")]
    ]
    assert rows_of(result, "doc_id", "text", "n_chars") == Counter(expected)
    assert result.filter(
        "decoded_sha256 != sha2(text, 256) OR n_tokens != size(token_ids) OR n_tokens = 0"
    ).isEmpty()


@pytest.mark.parametrize(
    "name, n_kept", list(zip(dict(corpus_pipeline.STAGES), [7, 8, 12, 12, 12]))
)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, data_dir, name, n_kept
):
    stage = dict(corpus_pipeline.STAGES)[name]
    conflicting_cols = ("score", "fingerprint", "n_removed", "n_hit", "contaminated")
    docs = with_conflicting_columns(
        make_labelled_df(spark, [(*row, "only") for row in EDGE_CASE_DOCS]),
        *conflicting_cols,
    )
    result = materialize(stage(spark, docs, data_dir))
    assert result.dtypes[: len(docs.columns) if name == "bpe" else None] == docs.dtypes
    assert rows_of(result, *conflicting_cols) == {
        ("mine",) * len(conflicting_cols): n_kept
    }
    assert materialize(stage(spark, materialize(docs.limit(0)), data_dir)).isEmpty()
