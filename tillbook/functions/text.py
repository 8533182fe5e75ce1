"""Strict casts from strings, and string normalization for matching."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

# Accepted input format for each type. A cast alone would also accept "1e3", "2.5" as an ID, or a time zone.
TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]+",
    "decimal": r"[+-]?[0-9]+(\.[0-9]+)?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?",
}


def base_type_name(sql_type: str) -> str:
    """Return the SQL type name without precision and scale."""
    return sql_type.partition("(")[0]


def literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def not_in(text: str, values: Iterable[str]) -> str:
    """Build an exact-match ``NOT IN`` predicate, which evaluates to null if ``text`` is null."""
    return f"{text} NOT IN ({', '.join(map(literal, values))})"


def cast_text(text: str, sql_type: str) -> str:
    """Cast a string field to ``sql_type``, returning null if it is empty, malformed or out of range.

    Strings are not trimmed. Other types allow leading and trailing spaces.
    """
    if sql_type == "string":
        return f"nullif({text}, '')"
    pattern = rf"\A *{TYPE_PATTERNS[base_type_name(sql_type)]} *\z"
    return f"IF({text} RLIKE {literal(pattern)}, try_cast({text} AS {sql_type}), NULL)"


def normalize_text(text: str) -> str:
    """Trim spaces and lowercase ASCII letters, returning null if the result is empty."""
    return (
        f"nullif(translate(trim({text}), '{ascii_uppercase}', '{ascii_lowercase}'), '')"
    )
