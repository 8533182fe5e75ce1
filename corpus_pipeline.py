"""Convert raw documents to token ids for training: language filter, two deduplication stages, decontamination, BPE.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame`` that processes the full output of the previous stage.
All stages except the last preserve the input columns. ``sf_dir`` is the data directory containing the ``documents``
and ``benchmark`` tables. Empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillbook.llm import queries
from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.language import drop_unidentified, train_language_model
from tillbook.llm.sentence_dedup import drop_repeated_spans
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.session import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has a top language probability below 0.5."""
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash connected component. Exact duplicate rows are also dropped."""
    return drop_near_duplicates(
        docs, queries.SIMHASH_SHINGLE_WORDS, queries.SIMHASH_RADIUS
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen sentence spans, drop documents that become empty, and recompute ``n_chars``."""
    return drop_repeated_spans(docs).withColumn("n_chars", length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, and digests of the token ids and the decoded text."""
    return queries.tokenize_docs(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
