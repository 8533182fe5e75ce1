"""Small synthetic corpora for the tests."""

import random
from collections import Counter

from tillbook.session import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "north": "ska brun holm fjor dal vik sten gard".split(),
    "south": "ma ri lo ção pe na tu zé".split(),
    "east": "ко ва ни жу ре да ло мы".split(),
}

# Null, empty, whitespace-only, non-alphabetic, short, duplicate, unusual Unicode and very long texts; null and duplicate ids.
EDGE_CASE_DOCS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "12 + 34 = 46"),
    (904, "One"),
    (905, "Twice the same row."),
    (905, "Twice the same row."),
    (905, "Another text under a used id."),
    (None, "A text without an id."),
    (None, None),
    (-7, "İSTANBUL ΟΔΟΣ ß\u00a0ﬁn \x00 \U0001f600 漢字。next\u2028line\x85end"),
    (2**62, " ".join(f"w{i % 7919}" for i in range(70_000))),
]


def prose(seed, n_words, lang="north"):
    """Generate sentences of synthetic words. Short words are frequent, as in natural language."""
    rng, words = random.Random(f"{seed}{lang}"), []
    for i in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 2, 3, 4])))
        words.append(word + "." * (i % 8 == 7 or i == n_words - 1))
    return " ".join(words)


def documents(spark, rows, partitions=3):
    """Create a ``(doc_id, text)`` DataFrame with the given number of partitions."""
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def with_conflicting_columns(df, *names):
    """Add a string column for each name, plus the edge-case columns ``_fields`` and ``odd.name``."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*names, "_fields", "odd.name"))
    )


def rows_of(df, *columns):
    """Collect the selected columns into a Counter of row tuples, converting nested lists to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(to_hashable(row) for row in df.select(*columns).collect())
