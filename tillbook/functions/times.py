"""Helpers for timezone-naive timestamps and half-open validity intervals."""

from __future__ import annotations

from datetime import datetime, timezone

# Sentinel values for the start of a backdated first version and the end of an open version.
BEGINNING_OF_TIME = datetime(1900, 1, 1)
END_OF_TIME = datetime(9999, 12, 31)

UNDATED = "undated"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp(dt: datetime) -> str:
    """Build a ``TIMESTAMP_NTZ`` literal. ``F.lit`` would shift a time that falls into a daylight-saving gap."""
    if dt.tzinfo is not None:
        raise ValueError(f"Warehouse times have no zone, but got {dt.isoformat()}.")
    return f"TIMESTAMP_NTZ '{dt.isoformat(sep=' ')}'"


def format_timestamp(ts_expr: str, fraction_digits: int) -> str:
    """Format as ``yyyy-MM-dd HH:mm:ss`` with truncated fractional seconds.

    Avoids ``date_format``, which would apply the session time zone.
    """
    string_expr = f"CAST({ts_expr} AS STRING)"
    return f"concat(left({string_expr}, 19), '.', rpad(substring({string_expr}, 21), {fraction_digits}, '0'))"


def truncate_to_month(ts_expr: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc(CAST({ts_expr} AS DATE), 'MM')"


def month_label(ts_expr: str) -> str:
    """Return a partition name that sorts chronologically: ``yyyy-MM``, or ``undated`` for null."""
    return f"coalesce(left(CAST(CAST({ts_expr} AS DATE) AS STRING), 7), '{UNDATED}')"


def run_label(run_time: datetime) -> str:
    """Return the partition name for a run's output."""
    return f"run-{run_time:%Y%m%dT%H%M%S%f}"


def run_label_expr(run_time: str) -> str:
    """Return the SQL equivalent of ``run_label``."""
    return f"'run-' || translate({format_timestamp(run_time, fraction_digits=6)}, ' -:.', 'T')"


def valid_at(ts_expr: str, start: str = "valid_from", end: str = "valid_to") -> str:
    """Build the predicate ``start <= ts_expr < end``, treating a null end as open-ended."""
    return f"({ts_expr} >= {start} AND {ts_expr} < coalesce({end}, {timestamp(END_OF_TIME)}))"
