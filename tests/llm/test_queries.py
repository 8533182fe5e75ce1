"""Validate the built-in queries on the sample tables against SQL, plain Python and held-out labels."""

import html
import os
import re
from hashlib import sha256
from zlib import crc32

import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_suffix_dedup import brute_force_dedup
from tillbook.llm import queries

# Expected leading columns of each query result.
EXPECTED_SCHEMAS = {
    "simhash_groups": "doc_id bigint, fingerprint string, component_id bigint",
    "toxicity_scores": "doc_id bigint, held_out boolean, score double, predicted int",
    "token_digests": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "quality_verdicts": "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean",
    "page_texts": "page_id bigint, url string, text string, n_chars bigint",
    "repeated_bytes": "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    "repeated_sentences": "doc_id bigint, text string, n_sentences bigint, n_removed bigint, removed_chars bigint",
}


@pytest.fixture
def run(spark, sample_data):
    """Run a query, check its schema and row count, and join ``table``, suffixing its conflicting columns with ``_given``."""

    def run_and_join(query_name, scale, table="documents"):
        result = getattr(queries, query_name)(spark, sample_data(scale))
        assert ", ".join(map(" ".join, result.dtypes)).startswith(
            EXPECTED_SCHEMAS[query_name]
        )
        source_pdf = pd.read_parquet(f"{sample_data(scale)}/{table}.parquet")
        joined_pdf = result.toPandas().merge(
            source_pdf, on=result.columns[0], suffixes=("", "_given"), validate="1:1"
        )
        assert len(joined_pdf) == len(source_pdf)
        return joined_pdf.sort_values(result.columns[0])

    return run_and_join


def digest(data):
    return sha256(data).hexdigest()


@pytest.mark.parametrize(
    "name", ["quality_verdicts", "benchmark_overlap", "url_verdicts"]
)
def test_sql_only_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_data, name, capsys
):
    getattr(queries, name)(spark, sample_data("sf0.001")).explain()
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_simhash_groups(run):
    pdf = run("simhash_groups", "sf0.001")
    assert list(pdf.fingerprint) == [
        f"{reference_fingerprint(text) % 2**64:016x}" for text in pdf.text
    ]
    assert (pdf.component_id < pdf.doc_id)[pdf.text.duplicated()].all()


def test_token_digests(run):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    for row in run("token_digests", "sf0.001").itertuples():
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        assert row[2:5] == (
            len(ids),
            digest(",".join(map(str, ids)).encode()),
            digest(row.text.encode()),
        )


def test_repeated_bytes(run):
    pdf = run("repeated_bytes", "sf0.001")
    for row, (*leading_fields, spans, kept_bytes) in zip(
        pdf.itertuples(), brute_force_dedup(zip(pdf.doc_id, pdf.text), 50)
    ):
        assert row[1:6] == (
            *leading_fields,
            row.n_bytes - len(kept_bytes),
            len(spans),
            digest(kept_bytes),
        )


def test_repeated_sentences(run):
    pdf = run("repeated_sentences", "sf0.01")
    duplicates_pdf = pdf[pdf.text_given.duplicated()]
    assert duplicates_pdf.removed_chars.sum() > 0.99 * duplicates_pdf.n_chars.sum()
    assert ((pdf.text == pdf.text_given) == (pdf.n_removed == 0)).all()


def test_toxicity_recall_and_precision_on_held_out_documents(run):
    pdf = run("toxicity_scores", "sf0.1", "labels")
    assert list(pdf.held_out) == [
        crc32(str(doc_id).encode()) % 4 == 2 for doc_id in pdf.doc_id
    ]
    held_out_pdf = pdf[pdf.held_out]
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.9
    assert held_out_pdf.toxic[held_out_pdf.predicted == 1].mean() > 0.95


def test_language_accuracy_on_held_out_documents(run):
    pdf = run("document_languages", "sf0.01")
    assert list(pdf.held_out) == [
        crc32(str(doc_id).encode()) % 5 == 0 for doc_id in pdf.doc_id
    ]
    assert (pdf.lang_pred == pdf.lang)[pdf.held_out].mean() > 0.97


def test_quality_filter_matches_held_out_labels(run):
    pdf = run("quality_verdicts", "sf0.01", "labels")
    assert (pdf.kept == pdf.quality)[~pdf.base_failed].mean() > 0.99


def test_page_texts_match_article_content(run):
    for row in run("page_texts", "sf0.01", "pages").itertuples():
        article = re.search("(?s)<article>(.*)</article>", row.html)[1]
        blocks = (
            " ".join(html.unescape(fragment).split())
            for fragment in re.split("<[^>]*>", article)
        )
        assert (row.text, row.n_chars) == (
            text := "\n".join(filter(None, blocks)),
            len(text),
        )
