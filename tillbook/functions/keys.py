"""Deterministic hash keys. They need no sequence or lookup, so they are stable across runs and tasks."""

from collections.abc import Iterable

from tillbook.functions.times import format_timestamp

# Placeholder for nulls, which concat_ws would otherwise skip.
NULL_TOKEN = "<null>"


def surrogate_key(*parts: str) -> str:
    """Return the hex MD5 of the parts, cast to strings and joined with hyphens."""
    string_exprs = ", ".join(
        f"coalesce(CAST({part} AS STRING), '{NULL_TOKEN}')" for part in parts
    )
    return f"md5(concat_ws('-', {string_exprs}))"


def version_id(natural_key: str) -> str:
    """Build an SCD2 version ID from the natural key and ``valid_from`` at microsecond precision."""
    return surrogate_key(natural_key, format_timestamp("valid_from", fraction_digits=6))


def dimension_key(natural_key: str) -> str:
    """Build the surrogate key that facts reference from the natural key and ``valid_from`` at millisecond precision."""
    return surrogate_key(natural_key, format_timestamp("valid_from", fraction_digits=3))


def fingerprint(columns: Iterable[str]) -> str:
    """Return a 64-bit row hash. Includes a null flag per column, since xxhash64 skips nulls."""
    return f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in columns)})"


def split_int64(expr: str) -> tuple[str, str]:
    """Split a fingerprint into two signed 32-bit halves, so billions of rows can be summed without overflow."""
    return f"shiftright({expr}, 32)", f"shiftright(shiftleft({expr}, 32), 32)"
