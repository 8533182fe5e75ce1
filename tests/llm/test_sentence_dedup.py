import random
from collections import Counter
from itertools import islice

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    prose,
    rows_of,
    with_conflicting_columns,
)
from tillbook.llm.sentence_dedup import (
    drop_repeated_spans,
    remove_repeated_spans,
    split_sentences,
)


def test_detects_sentence_boundaries():
    text = ' Pi is 3.14. "Really?" she asked...\n\nA heading\n你好。再见！No end'
    expected = [
        "Pi is 3.14. ",
        '"Really?" ',
        "she asked...\n\n",
        "A heading\n",
        "你好。",
        "再见！",
        "No end",
    ]
    assert split_sentences(text) == expected


@given(st.text(alphabet='ab .!\n"。\t'))
def test_splitting_preserves_characters(text):
    sentences = split_sentences(text)
    assert "".join(sentences) == text.lstrip()
    assert all(sentence.strip() for sentence in sentences)


@given(
    st.lists(st.sampled_from(["a ", "bé\t", "c,  ", "漢 "]), min_size=51, max_size=90),
    st.sampled_from(["", "z"]),
)
def test_splitting_run_on_text_preserves_characters(words, suffix):
    sentences = split_sentences(text := "".join(words) + suffix)
    assert "".join(sentences) == text
    assert all(sentence.strip() for sentence in sentences)


def test_keeps_first_occurrence_and_removes_duplicates(spark):
    passage = prose("passage", 56)
    unique = [prose(seed, 24) for seed in range(4)]
    long_sentence = prose("long", 60).replace(".", "") + "."
    rows = [
        (2, f"{unique[0]} {passage} {unique[1]}"),
        (1, f"{passage}\nYes. No. So. {long_sentence}"),
        (3, passage.replace(" ", " \t")),
        (4, f"{unique[2]}\n{unique[2]}\nYes. No. So."),
        (5, f"{long_sentence} {unique[3]}"),
    ]
    assert rows_of(
        remove_repeated_spans(documents(spark, rows)), "doc_id", "text", "n_removed"
    ) == Counter(
        [
            (*rows[1], 0),
            (2, f"{unique[0]} {unique[1]}", 7),
            (3, "", 7),
            (4, f"{unique[2]}\nYes. No. So.", 3),
            (5, unique[3], 11),
        ]
    )


def test_single_long_sentence_counts_as_span(spark):
    sentence = prose("long", 50).replace(".", "") + "."
    result = remove_repeated_spans(
        documents(spark, [(1, f"Mine. {sentence}"), (2, f"{sentence} Yours.")])
    )
    assert rows_of(result, "text", "n_removed") == {
        (f"Mine. {sentence}", 0): 1,
        ("Yours.", 1): 1,
    }


def test_removes_entire_duplicate_passage_of_short_sentences(spark):
    passage = " ".join(f"No{i}." for i in range(60))
    result = remove_repeated_spans(
        documents(spark, [(1, passage), (2, f"Mine. {passage} Also mine.")])
    )
    assert rows_of(result, "text") == {(passage,): 1, ("Mine. Also mine.",): 1}


def test_removes_duplicate_in_run_on_text_and_keeps_surrounding_words(spark):
    passage = prose("transcript", 200, "east").replace(".", "")
    unique = [prose(seed, 30).replace(".", "") for seed in range(4)]
    rows = [
        (1, f"{unique[0]} {passage} {unique[1]}"),
        (2, f"{unique[2]} {passage} {unique[3]}"),
    ]
    texts = dict(
        remove_repeated_spans(documents(spark, rows)).select("doc_id", "text").collect()
    )
    assert texts[1] == rows[0][1]
    assert texts[2].startswith(unique[2]) and texts[2].endswith(unique[3])
    assert len(rows[1][1]) - len(texts[2]) > 0.85 * len(passage)


def brute_force_dedup(rows):
    def iter_spans(text):
        normalized = [
            " ".join(sentence.split()) for sentence in split_sentences(text or "")
        ]

        def take_first_span(bounds, min_chars):
            candidates = (
                (i, end - i, " ".join(normalized[i:end])) for i, end in bounds
            )
            return islice(
                (
                    candidate
                    for candidate in candidates
                    if len(candidate[2]) >= min_chars
                ),
                1,
            )

        for i in range(len(normalized)):
            for end in range(i + 1, min(i + 2, len(normalized)) + 1):
                yield from take_first_span([(i, end)], 150)
            yield from take_first_span(
                ((i, end) for end in range(i + 3, len(normalized) + 1)), 50
            )
            yield from take_first_span(
                ((start, i + 1) for start in range(i - 2, -1, -1)), 50
            )

    occurrences = [
        (doc_id, span)
        for doc_id, text in rows
        if doc_id is not None
        for *_, span in iter_spans(text)
    ]
    for doc_id, text in rows:
        doc_spans = list(iter_spans(text))
        earlier_spans = {
            span
            for other_id, span in occurrences
            if doc_id is not None and other_id < doc_id
        }
        first_index = {span: i for i, _, span in sorted(doc_spans, reverse=True)}
        duplicates = [
            (i, size)
            for i, size, span in doc_spans
            if span in earlier_spans or first_index[span] < i
        ]
        removed, sentences = {
            i + offset for i, size in duplicates for offset in range(size)
        }, split_sentences(text or "")
        deduped_text = (
            "".join(
                sentence for i, sentence in enumerate(sentences) if i not in removed
            )
            if removed
            else text
        )
        yield doc_id, deduped_text, len(sentences), len(removed), len(text or "") - len(
            deduped_text or ""
        )


def test_removal_matches_brute_force(spark):
    rng = random.Random(2)
    sentence_pool = [
        prose(seed, size).replace(".", "") + ". "
        for seed, size in enumerate([1, 1, 2, 3, 6, 14, 25])
    ]
    texts = (
        "".join(rng.choices(sentence_pool, k=rng.randint(1, 12))) for _ in range(60)
    )
    rows = [(rng.choice([None, *range(40)]), text) for text in texts]
    rows += rows[:5] + EDGE_CASE_DOCS
    result = remove_repeated_spans(
        with_conflicting_columns(
            documents(spark, rows), "n_removed", "variant", "_earlier"
        )
    )
    actual = rows_of(
        result, "doc_id", "text", "n_sentences", "n_removed", "removed_chars"
    )
    assert actual == Counter(brute_force_dedup(rows))


def test_drops_only_documents_emptied_by_deduplication(spark):
    text = prose(0, 40)
    docs = with_conflicting_columns(
        documents(spark, [(1, text), (2, text), (3, ""), (4, None)]), "n_removed"
    )
    deduped_df = drop_repeated_spans(docs)
    assert deduped_df.columns == docs.columns
    assert rows_of(deduped_df, "doc_id", "text") == Counter(
        [(1, text), (3, ""), (4, None)]
    )
    assert rows_of(deduped_df, "n_removed") == {("mine",): 3}


def test_handles_empty_input(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
