import random
from collections import Counter
from itertools import groupby
from operator import mul

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    prose,
    rows_of,
    with_conflicting_columns,
)
from tillbook.llm.suffix_array import DIFFERENCE_COVER, COVER_PERIOD, SuffixSorter
from tillbook.llm.suffix_dedup import remove_repeated_bytes

units = st.sampled_from([b"a", b"ab", b"\x00", b"\xff\x00", b"abc" * 10 + b"d", b"b"])
repetitive_texts = st.lists(st.builds(mul, units, st.integers(1, 90)), max_size=8).map(
    b"".join
)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@given(repetitive_texts, st.sampled_from([1, 7, 50, 10_000]), st.integers(1, 3))
@settings(deadline=None, max_examples=60)
def test_buckets_concatenate_to_the_suffix_array(text, bucket_size, stride):
    starts = np.arange(0, len(text), stride)
    buckets = list(SuffixSorter(text).sorted_buckets(starts, bucket_size))
    assert all(len(bucket) <= bucket_size for bucket in buckets)
    assert np.concatenate(buckets).tolist() == sorted(
        starts.tolist(), key=lambda start: text[start:]
    )


def brute_force_dedup(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in texts if row[0] is not None), reverse=True
    ):
        min_doc_id_by_ngram.update(
            (text[i : i + length], doc_id) for i in range(len(text) - length + 1)
        )
    for doc_id, text in texts:
        removal_mask = [False] * len(text)
        for i in range(len(text) - length + 1):
            if (
                doc_id is not None
                and min_doc_id_by_ngram[text[i : i + length]] < doc_id
            ):
                removal_mask[i : i + length] = [True] * length
        spans = (
            list(span)
            for is_removed, span in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        )
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), tuple(
            (span[0], span[-1] + 1) for span in spans
        ), retained_bytes


def make_overlapping_docs():
    rng, rows = random.Random(4), [
        (doc_id, prose(doc_id, 60, "south")) for doc_id in range(0, 40, 2)
    ]
    for doc_id in range(1, 120, 2):
        sources = [rng.choice(rows)[1] for _ in range(3)]
        excerpts = (
            source[(start := rng.randrange(len(source))) : start + rng.randint(30, 130)]
            for source in sources
        )
        rows.append((doc_id, rng.choice(["", "|", "~~"]).join(excerpts)))
    rows += [(200 + i % 5, rows[3][1]) for i in range(15)] + [
        (None, rows[4][1]),
        (-3, rows[5][1][:90]),
    ]
    rows += [(300, "a" * 400), (301, "b" + "a" * 50 + "b" + "a" * 49)]
    rows += [(302, "xy" * 200), (302, "yx" * 99), (303, "yx" * 30)]
    return rows + [(304, "\x00" * 60), (305, "\x00" * 49), (306, "\x00" * 51)]


@pytest.mark.parametrize(
    "length, sizes",
    [
        (50, {}),
        (50, {"block_bytes": 2000, "bucket_size": 64, "frequent_from": 4}),
        (50, {"block_bytes": 30_000, "frequent_from": 2}),
        (9, {"block_bytes": 5000, "bucket_size": 500, "frequent_from": 20}),
        (1, {}),
    ],
)
def test_dedup_matches_brute_force_across_partition_settings(spark, length, sizes):
    rows = make_overlapping_docs() + EDGE_CASE_DOCS[:-1]
    result = remove_repeated_bytes(
        with_conflicting_columns(documents(spark, rows), "row", "block"),
        length,
        **sizes,
    )
    assert rows_of(result, "*") == Counter(brute_force_dedup(rows, length))


def test_handles_document_larger_than_block_size(spark):
    long_text = EDGE_CASE_DOCS[-1][1]
    rows = [
        (2, long_text),
        (1, long_text[32_700:32_900]),
        (3, "start " + long_text[100:70_000]),
    ]
    result = remove_repeated_bytes(documents(spark, rows), block_bytes=100_000)
    assert rows_of(result, "*") == Counter(brute_force_dedup(rows, 50))


def test_matches_do_not_cross_document_boundaries(spark):
    text = prose(1, 20)[:60]
    result = remove_repeated_bytes(
        documents(spark, [(1, text[:30]), (2, text[30:]), (3, text)], partitions=1)
    )
    assert rows_of(result, "spans") == {((),): 3}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []
