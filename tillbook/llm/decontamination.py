"""Benchmark decontamination with a prefix-filtered set containment join, using only DataFrame functions.

Each window of a benchmark item is a set of shingles, sorted by ascending corpus frequency. To contain ``required``
of them, a document must contain one of the first ``size - required + 1``; for full containment that prefix is just
the rarest shingle. Only prefixes are joined with the documents. A shingle's offset determines where the window
would start, length and position filters prune impossible matches, and the remaining candidates are verified word
for word.

For up to ``MAX_BROADCAST_WINDOWS`` windows, the benchmark's shingles are broadcast. Beyond that Spark may shuffle
both sides, so the benchmark can be of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    concat_ws,
    explode,
    expr,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.frames import (
    ascii_lower,
    join_lookup,
    bind,
    apply_preserving_columns,
    index_array,
    text_or_empty,
)
from tillbook.operators.relational import aggregate, join_summary, union_all
from tillbook.session import materialize, apply_join_settings

# Words are delimited by non-alphanumeric ASCII characters. Listing them individually lets Java compile them to a
# lookup table, which is three times as fast as a union of ranges.
WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)

MAX_BROADCAST_WINDOWS = 1_000_000
WINDOWS_PER_FILE = 250_000


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    shingle_words: int = 3,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``, given a benchmark's ``item_id`` and ``text``.

    A-Z are lower-cased. A window is ``window_words`` consecutive words of an item, or all words of a shorter one.
    ``n_hit`` counts the document's words covered by any matching window, and ``item_ids`` lists the matched items
    as sorted strings. A document is contaminated if it has at least one match and matches cover at least
    ``min_percent`` of its words. A null text has no words. An item with a null id can match but is not listed.
    Each row is evaluated on its own text, regardless of ``doc_id``. ``shingle_words`` never changes the result.
    """
    apply_join_settings(docs_df.sparkSession)
    texts_df = docs_df.select(_row_key().alias("row_key"), "text")
    windows_df = _build_benchmark_windows(benchmark_df, window_words)
    hits_df = _verify_candidates(
        texts_df, _find_candidates(texts_df, windows_df, shingle_words), windows_df
    )
    word_counts_df = docs_df.withColumn(
        "n_words", regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    )
    annotated_df = join_lookup(word_counts_df, hits_df, row_key=_row_key()).withColumns(
        {
            "n_hit": expr("coalesce(n_hit, 0L)"),
            "item_ids": expr("coalesce(item_ids, array())"),
        }
    )
    return annotated_df.withColumn(
        "contaminated", expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words")
    )


def drop_contaminated(docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Drop the rows of ``docs_df`` flagged by ``find_contamination``, leaving the other rows unchanged."""
    return apply_preserving_columns(
        docs_df,
        lambda df: find_contamination(df, benchmark_df).filter("NOT contaminated"),
    )


def _row_key() -> Column:
    """Build a join key from the text hash and ``doc_id``. Including the id avoids skew from duplicate texts."""
    return concat_ws(":", xxhash64("text"), "doc_id")


def _extract_words() -> Column:
    return regexp_extract_all(ascii_lower(text_or_empty()), lit(WORD_PATTERN), 0)


def _hash_shingles(words: Column, width: int) -> Column:
    """Hash the shingle of ``width`` words at each position."""
    return bind(
        words,
        lambda bound_words: transform(
            index_array(size(bound_words) - width + 1),
            lambda pos: xxhash64(
                *(bound_words[pos + offset] for offset in range(width))
            ),
        ),
    )


def _build_benchmark_windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    """Return distinct ``(item_id, passage, length)`` rows, where a passage is a window's words joined by spaces."""

    def build_sliding_windows(words: Column) -> Column:
        n_windows = when(
            size(words) > 0, greatest(size(words) - window_words + 1, lit(1))
        )
        return transform(
            index_array(n_windows), lambda pos: F.slice(words, pos + 1, window_words)
        )

    windows_df = benchmark_df.select(
        col("item_id").cast("string"),
        explode(bind(_extract_words(), build_sliding_windows)).alias("words"),
    )
    return windows_df.selectExpr(
        "item_id", "array_join(words, ' ') AS passage", "size(words) AS length"
    ).distinct()


def _find_candidates(
    texts_df: DataFrame, windows_df: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each document's ``places``: spans (start, length) that pass the prefix, length and position filters."""
    passages_df = windows_df.selectExpr(
        "passage", "length", f"least(length, {shingle_words}) AS width"
    ).distinct()
    # A window shorter than a shingle is treated as one shingle, so there are at most ``shingle_words`` widths.
    n_windows, used_widths = passages_df.selectExpr(
        "count(*)", "collect_set(width)"
    ).first()
    widths = sorted({shingle_words, *used_widths})

    def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
        materialized_df = materialize(
            lookup_df.repartition(n_windows // WINDOWS_PER_FILE + 1)
        )
        return (
            broadcast(materialized_df)
            if n_windows <= MAX_BROADCAST_WINDOWS
            else materialized_df
        )

    window_shingles_df = union_all(
        passages_df.filter(col("width") == width).select(
            "passage",
            "length",
            posexplode(_hash_shingles(split("passage", " "), width)).alias(
                "offset", "shingle"
            ),
        )
        for width in widths
    )
    postings_df = union_all(_build_postings(texts_df, width) for width in widths)

    benchmark_shingles_df = materialize_lookup(
        window_shingles_df.select("shingle").distinct()
    )
    frequencies_df = aggregate(
        postings_df.join(benchmark_shingles_df, "shingle", "left_semi"),
        ["shingle"],
        frequency="count(*)",
    )
    prefixes_df = aggregate(
        join_summary(window_shingles_df, frequencies_df, ["shingle"], "left"),
        ["passage", "length"],
        prefix="min(struct(coalesce(frequency, 0) AS frequency, shingle, offset))",
    )
    # Deduplicate probes across windows with the same prefix, leaving at most one per offset and length.
    probes_df = aggregate(
        prefixes_df.filter("prefix.frequency > 0"),
        ["prefix.shingle AS shingle"],
        shapes="collect_set(struct(prefix.offset, length))",
    )
    candidates_df = (
        postings_df.join(materialize_lookup(probes_df), "shingle")
        .selectExpr("row_key", "before", "remaining", "inline(shapes)")
        .filter(
            "length <= before + remaining AND offset <= before AND length - offset <= remaining"
        )
    )
    return aggregate(
        candidates_df,
        ["row_key"],
        places="collect_set(struct(before - offset AS start, length))",
    )


def _build_postings(texts_df: DataFrame, width: int) -> DataFrame:
    """Return one row per shingle occurrence, with the word counts ``before`` it and ``remaining`` from its start."""
    # Wrapping the array in a generator makes Spark evaluate it once, although it is referenced twice.
    shingles_df = texts_df.select(
        "row_key",
        explode(array(_hash_shingles(_extract_words(), width))).alias("shingles"),
    )
    return (
        shingles_df.withColumn("n_words", size("shingles") + width - 1)
        .selectExpr("row_key", "n_words", "posexplode(shingles) AS (before, shingle)")
        .selectExpr("row_key", "shingle", "before", "n_words - before AS remaining")
    )


def _verify_candidates(
    texts_df: DataFrame, candidates_df: DataFrame, windows_df: DataFrame
) -> DataFrame:
    """Return ``n_hit`` and ``item_ids`` for documents in which a candidate span exactly matches a window."""

    def extract_passages(words: Column) -> Column:
        return transform(
            "places",
            lambda span: struct(
                span["start"].alias("start"),
                array_join(
                    F.slice(words, span["start"] + 1, span["length"]), " "
                ).alias("passage"),
            ),
        )

    passages_df = join_summary(texts_df, candidates_df, ["row_key"]).select(
        "row_key", inline(bind(_extract_words(), extract_passages))
    )
    matches_df = aggregate(
        passages_df.join(windows_df, "passage"),
        ["row_key"],
        ranges="sort_array(collect_set(struct(start, start + length AS stop)))",
        item_ids="sort_array(collect_set(item_id))",
    )
    covered_words_expr = """aggregate(ranges, struct(0L AS words, 0 AS reach), (so_far, next) -> struct(
        so_far.words + greatest(0, next.stop - greatest(next.start, so_far.reach)) AS words,
        greatest(so_far.reach, next.stop) AS reach)).words"""
    return matches_df.selectExpr(
        "row_key", f"{covered_words_expr} AS n_hit", "item_ids"
    )
