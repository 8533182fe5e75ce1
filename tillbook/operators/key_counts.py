"""Exact row counts per integer key, grouped into blocks of consecutive keys.

Most keys occur once or twice, so partial aggregation by key barely reduces the shuffle. Consecutive keys are usually
in the same file, so aggregating by block does. Sparse keys are still counted exactly, with one block per key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.operators.relational import aggregate

BLOCK_BITS = 3
BLOCK_SIZE = 1 << BLOCK_BITS


def block_number_expr(key: str) -> str:
    """Return a SQL expression for the key's block number."""
    return f"shiftright({key}, {BLOCK_BITS})"


def slot_index_expr(key: str) -> str:
    """Return a SQL expression for the key's slot index within its block."""
    return f"int({key} & {BLOCK_SIZE - 1})"


def slot_counts_expr(slot_expr: str) -> str:
    """Return a SQL aggregate that builds a block's array of row counts per slot."""
    return f"array({', '.join(f'count_if({slot_expr} = {index})' for index in range(BLOCK_SIZE))})"


def count_keys_by_block(
    df: DataFrame, key: str, alias: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per non-null key, returning an array column ``alias`` for each group and ``block_no``."""
    return aggregate(
        df,
        [*by, f"{block_number_expr(key)} AS block_no"],
        **{alias: slot_counts_expr(slot_index_expr(key))},
    )


def find_duplicate_keys(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the non-null keys duplicated within a ``by`` group, along with the grouping columns."""
    slots = count_keys_by_block(df, key, "counts", by).selectExpr(
        *by, "block_no", "posexplode(counts) AS (slot, copies)"
    )
    return slots.filter("copies > 1").selectExpr(
        *by, f"shiftleft(block_no, {BLOCK_BITS}) + slot AS {key}"
    )
