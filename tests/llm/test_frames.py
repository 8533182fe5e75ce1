from collections import Counter

from tests.llm.corpus import rows_of
from tillbook.llm.frames import bounded_sample


def make_skewed_examples(spark, partitions=4):
    """Create 3,000 rows, of which one third share the same text and ten have a rare language."""
    return spark.range(3000, numPartitions=partitions).selectExpr(
        "IF(id % 3 = 0, 'copy', lpad(string(id), 10, '0')) AS text",
        "IF(id % 300 = 1, 'rare', 'common') AS lang",
    )


def test_sample_is_distinct_bounded_and_independent_of_partitioning(spark):
    first, second = (
        rows_of(bounded_sample(make_skewed_examples(spark, n), 50, 10_000), "text")
        for n in (1, 7)
    )
    assert first == second and len(first) == first.total() == 50
    assert (
        190
        < sum(
            len(text)
            for (text,) in rows_of(
                bounded_sample(make_skewed_examples(spark), 50, 200), "text"
            )
        )
        <= 200
    )


def test_stratified_sample_includes_rare_stratum(spark):
    assert rows_of(
        bounded_sample(make_skewed_examples(spark), 50, 10_000, "lang"), "lang"
    ) == {("rare",): 10, ("common",): 40}


def test_samples_only_labelled_examples(spark):
    texts = spark.range(6).selectExpr("id AS doc_id", "string(id % 3) AS text")
    labels = (
        spark.range(2, 9).filter("id != 4").selectExpr("id AS doc_id", "id > 4 AS late")
    )
    sample = bounded_sample(texts, 10, 100, labels=labels)
    assert rows_of(sample, "text", "late") == Counter(
        [("2", False), ("0", False), ("2", True)]
    )
