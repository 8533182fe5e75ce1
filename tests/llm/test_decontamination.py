import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    prose,
    rows_of,
    with_conflicting_columns,
)
from tests.support import settings_of
from tillbook.llm.decontamination import drop_contaminated, find_contamination
from tillbook.session import create_local_df


def items(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force_contamination(rows, benchmark):
    item_ids_by_ngram = {}
    for item_id, words in ((item_id, split_words(text)) for item_id, text in benchmark):
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        hits, item_ids = set(), set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    hits.update(range(start, start + size))
                    item_ids |= item_ids_by_ngram[ngram] - {None}
        yield doc_id, len(words), len(hits), tuple(sorted(map(str, item_ids))), bool(
            hits
        ) and 20 * len(hits) >= len(words)


@pytest.mark.parametrize("shingle_words, broadcast_limit", [(3, 10_000_000), (1, -1)])
def test_hits_match_brute_force(spark, monkeypatch, shingle_words, broadcast_limit):
    monkeypatch.setattr(
        "tillbook.llm.decontamination.MAX_BROADCAST_WINDOWS", broadcast_limit
    )
    rng = random.Random(1)
    benchmark = [(i, prose(i, i + 3, "south")) for i in range(25)]
    benchmark += [
        (100, benchmark[20][1]),
        (100, benchmark[21][1]),
        (None, prose("no id", 15)),
        benchmark[9],
    ]
    benchmark += [
        (101, "ONE"),
        (102, "same, row"),
        (103, None),
        (104, "?!"),
        (105, "la " * 20),
    ]
    benchmark += [(106, "ΟΔΟΣ"), (107, "οδος")]
    rows = [(500, "la " * 12), (501, "x " + "La " * 30), *EDGE_CASE_DOCS]
    for i in range(80):
        excerpt = (rng.choice(benchmark)[1] or "").split()[
            rng.randint(0, 3) : rng.choice([None, 13, 15])
        ]
        prefix = prose(i, rng.choice([0, 5, 300]))
        suffix = prose(-i, rng.choice([0, 9]))
        rows.append((i % 70, " ".join([prefix, " - ".join(excerpt).title(), suffix])))
    docs = with_conflicting_columns(
        documents(spark, rows), "n_hit", "row_key", "places", "contaminated"
    )
    with settings_of(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(broadcast_limit)}
    ):
        result = find_contamination(
            docs, items(spark, benchmark), shingle_words=shingle_words
        )
        actual = rows_of(
            result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        )
    assert actual == Counter(brute_force_contamination(rows, benchmark))
    assert {(n_hit > 0, contaminated) for _, _, n_hit, _, contaminated in actual} == {
        (0, 0),
        (1, 0),
        (1, 1),
    }


def test_drops_documents_at_five_percent_overlap(spark):
    item = prose("item", 13, "east")
    docs = with_conflicting_columns(
        documents(spark, [(n, f"{prose(0, n)} {item}") for n in (247, 248)]),
        "contaminated",
    )
    clean_df = drop_contaminated(docs, items(spark, [(1, item)]))
    assert clean_df.columns == docs.columns
    assert rows_of(clean_df, "doc_id", "contaminated") == {(248, "mine"): 1}


def test_handles_empty_input(spark):
    assert (
        find_contamination(documents(spark, []), items(spark, [(1, "a b c")])).collect()
        == []
    )
    result = find_contamination(documents(spark, [(1, "a b c")]), items(spark, []))
    assert rows_of(result, "n_words", "n_hit", "item_ids", "contaminated") == {
        (3, 0, (), False): 1
    }
