"""Verify that operators that shuffle return the same rows after a simulated executor loss."""

import pytest

from tests.llm.corpus import documents, prose
from tests.support import settings_of
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.sentence_dedup import remove_repeated_spans
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.llm.suffix_dedup import remove_repeated_bytes
from tillbook.llm.urls import RULE_SCHEMA, apply_url_rules
from tillbook.session import create_local_df, materialize

# Small inputs would otherwise be broadcast or coalesced into a single partition.
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def repeated_bytes(docs):
    return remove_repeated_bytes(docs, block_bytes=4000)


def benchmark_leaks(docs):
    return find_contamination(docs, docs.filter("doc_id < 3").toDF("item_id", "text"))


def url_verdicts(docs):
    pages = docs.selectExpr("'https://site.example/' || doc_id AS url")
    return apply_url_rules(
        pages,
        create_local_df(docs.sparkSession, [("example", "/1", "block")], RULE_SCHEMA),
    )


def simulate_executor_loss(spark):
    """Drop all cached blocks and every second shuffle map output. Return a function that counts available outputs."""
    jsc = spark.sparkContext._jsc
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    jvm_statuses = jsc.env().mapOutputTracker().shuffleStatuses().values().toVector()
    shuffle_statuses = [jvm_statuses.apply(i) for i in range(jvm_statuses.size())]
    block_manager_id = jsc.env().blockManager().shuffleServerId()
    for status in shuffle_statuses:
        for map_index in range(0, status.numAvailableMapOutputs(), 2):
            status.removeMapOutput(map_index, block_manager_id)
    return lambda: sum(status.numAvailableMapOutputs() for status in shuffle_statuses)


@pytest.mark.parametrize(
    "operator",
    [
        drop_near_duplicates,
        remove_repeated_spans,
        repeated_bytes,
        benchmark_leaks,
        url_verdicts,
    ],
)
def test_results_are_unchanged_after_partial_shuffle_recomputation(spark, operator):
    docs = materialize(
        documents(
            spark,
            [
                (n, f"{prose(n % 40, 40)} {prose(n % 7, 40, 'south')}")
                for n in range(60)
            ],
        )
    )
    with settings_of(spark, FORCE_SHUFFLE_CONF):
        result = operator(docs)
        expected = sorted(result.collect())
        count_outputs = simulate_executor_loss(spark)
        n_outputs_after_loss = count_outputs()
        assert sorted(result.collect()) == expected
    assert count_outputs() > n_outputs_after_loss
