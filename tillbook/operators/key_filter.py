"""Filter a large table by a batch's integer keys without shuffling the table.

IDs mostly increase over time, so pushing the batch's min and max key down to the scan skips the row
groups of older data. The keys are also packed into bitmasks of 64 consecutive values, which are usually
small enough to broadcast even when the batch is not.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillbook.operators.relational import aggregate, join_summary
from tillbook.session import materialized

# Each (mask_no, mask) pair takes 16 bytes and encodes up to 64 keys.
MAX_BROADCAST_MASKS = 2_000_000


def filter_by_keys(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows of ``df`` whose key occurs in ``wanted``."""
    keys = wanted.selectExpr(f"{key} AS wanted_key")
    filtered, is_exact = _prefilter_by_keys(df, key, keys)
    return (
        filtered
        if is_exact
        else join_summary(filtered, keys.toDF(key).distinct(), [key], "left_semi")
    )


def prefilter_for_join(
    df: DataFrame, key: str, wanted: DataFrame, lookup_key: str
) -> DataFrame:
    """Cheaply prune ``df`` before a join with ``wanted``. All matching rows are kept; false positives may remain."""
    filtered, _ = _prefilter_by_keys(
        df, key, wanted.selectExpr(f"{lookup_key} AS wanted_key")
    )
    return filtered


def build_key_bitmasks(rows: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Group by the SQL expressions ``by`` and encode the keys as one ``mask`` per ``mask_no``, one bit per key."""
    return aggregate(
        rows,
        [*by, f"shiftright({key}, 6) AS mask_no"],
        mask=f"bit_or(shiftleft(1L, int({key} & 63)))",
    )


@contextmanager
def key_marker(
    wanted: DataFrame, key: str, flag: str, by: Sequence[str] = ()
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that adds a ``flag`` column, true where a row's key and ``by`` columns occur in ``wanted``.

    ``wanted`` is computed once, and flagged rows remain readable until the context exits. They are shuffled only
    if there are too many masks to broadcast.
    """
    with materialized(build_key_bitmasks(wanted, key, by)) as materialized_masks:
        masks = (
            broadcast(materialized_masks)
            if materialized_masks.count() <= MAX_BROADCAST_MASKS
            else materialized_masks
        )

        def add_flag(rows: DataFrame) -> DataFrame:
            joined = rows.selectExpr("*", f"shiftright({key}, 6) AS mask_no").join(
                masks, [*by, "mask_no"], "left"
            )
            return joined.selectExpr(
                *rows.columns, f"getbit(mask, int({key} & 63)) <=> 1 AS {flag}"
            )

        yield add_flag


def _prefilter_by_keys(
    df: DataFrame, key: str, keys: DataFrame
) -> tuple[DataFrame, bool]:
    """Return the rows that may match ``keys``, and whether the result is exact (has no false positives)."""
    min_key, max_key, key_count = keys.selectExpr(
        "min(wanted_key)", "max(wanted_key)", "count(wanted_key)"
    ).first()
    if key_count == 0:
        return df.limit(0), True
    in_range = df.filter(f"{key} BETWEEN {min_key} AND {max_key}")
    masks = build_key_bitmasks(keys, "wanted_key")
    if key_count > MAX_BROADCAST_MASKS and masks.count() > MAX_BROADCAST_MASKS:
        return in_range, False
    join_condition = expr(
        f"shiftright({key}, 6) = mask_no AND getbit(mask, int({key} & 63)) = 1"
    )
    return in_range.join(broadcast(masks), join_condition, "left_semi"), True
