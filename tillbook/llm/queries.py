"""Queries that run the corpus operators with production parameters over the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``pages``
(page_id, url, html) and ``benchmark`` (item_id, text), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from tillbook.llm import bpe, language, quality, simhash, toxicity, urls
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.html_extraction import (
    synthesize_labelled_pages,
    extract_main_text,
    train_extractor,
)
from tillbook.llm.sentence_dedup import remove_repeated_spans
from tillbook.llm.suffix_dedup import remove_repeated_bytes
from tillbook.session import create_local_df

SIMHASH_SHINGLE_WORDS = 3
SIMHASH_RADIUS = 2
TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicate_groups(
        docs, SIMHASH_SHINGLE_WORDS, SIMHASH_RADIUS
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _in_fold(2, of=4).alias("held_out")
    )
    model = toxicity.train_toxicity_model(
        docs.filter("NOT held_out"), read_table(spark, data_dir, "labels")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", predicted
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return tokenize_docs(docs).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def tokenize_docs(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and both SHA-256 digests. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    vocabulary = bpe.read_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    digests = {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": sha2(
            array_join(col("token_ids").cast("array<string>"), ","), 256
        ),
        "decoded_sha256": sha2("decoded", 256),
    }
    return bpe.encode_and_decode(docs, vocabulary).withColumns(digests).drop("decoded")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, of=5)
    )
    model = language.train_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, distances to the nearest corpus language, and ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = quality.evaluate_quality(
        docs.select("doc_id", "text"), quality.fit_reference_distributions(docs)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    distance_cols = ("nearest_lang", "character_distance", "word_distance")
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", *distance_cols
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest match in ``URL_RULES`` and verdict (``allow`` if no rule matches)."""
    evaluated = urls.apply_url_rules(
        read_table(spark, data_dir, "pages"),
        create_local_df(spark, URL_RULES, urls.RULE_SCHEMA),
    )
    return evaluated.select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text. Pages are unlabelled, so the model trains on their prose in synthetic layouts."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(
        pages, train_extractor(synthesize_labelled_pages(pages))
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document; return removal counts and a digest of what remains."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen sentence spans removed, along with removal counts."""
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, a count and digest of matched items, and a contamination flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
