"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    sequence,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.arrays import slices_by_size
from tillbook.operators.relational import aggregate, join_summary
from tillbook.session import create_local_df, materialize, apply_join_settings

CHUNK_SIZE = 1 << 20


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def utf8_bytes(column: str = "text") -> Column:
    """Return ``text_or_empty`` as binary. UDFs receive text as bytes so that invalid UTF-8 cannot fail a task."""
    return text_or_empty(column).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    The optimiser may inline a named column into a lambda, where it is re-evaluated for each array element.
    """
    return F.transform(array(value), lambda bound: func(bound))[0]


def index_array(count: Column) -> Column:
    """Return the array ``0 .. count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that reads ``doc_id`` and ``text``, and return only the original columns of ``docs``.

    The other columns are temporarily renamed so that the transform cannot overwrite them.
    """
    aliases = [
        (
            name
            if name in ("doc_id", "text")
            else unused_column_name(docs, f"column{index}")
        )
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    name = unused_column_name(df, "fields")
    struct_df = df.withColumn(name, struct)
    return struct_df.withColumns(
        {field: col(name)[field] for field in struct_df.schema[name].dataType.names}
    ).drop(name)


def join_lookup(df: DataFrame, lookup_df: DataFrame, **join_keys: Column) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which has one row per key, adding its non-key columns (null if unmatched).

    Each keyword maps a join key of ``lookup_df`` to an expression over ``df``. Skewed keys are split across tasks.
    """
    apply_join_settings(df.sparkSession)
    aliases = {key: unused_column_name(df, key) for key in join_keys}
    keyed_df = df.withColumns({aliases[key]: value for key, value in join_keys.items()})
    keyed_df = keyed_df.drop(
        *(column for column in lookup_df.columns if column not in join_keys)
    )
    return join_summary(
        keyed_df, lookup_df.withColumnsRenamed(aliases), list(aliases.values()), "left"
    ).drop(*aliases.values())


def with_computed_columns(
    df: DataFrame,
    schema: str,
    compute: Callable[..., Iterable[Sequence]],
    payload: Column,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns of ``schema``, computed by an Arrow UDF during the scan.

    ``payload`` must be a non-null binary or array column. ``compute`` receives a list of complete payload values
    totalling about ``CHUNK_SIZE`` elements, plus one list for each of ``extra_cols``, and returns one tuple per
    row. The remaining columns never leave the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def compute_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            inputs = batch.flatten()
            length_func = (
                pc.list_value_length
                if pa.types.is_nested(inputs[0].type)
                else pc.binary_length
            )
            for chunk in slices_by_size(length_func(inputs[0]).to_numpy(), CHUNK_SIZE):
                columns = zip(
                    *compute(*(values[chunk].to_pylist() for values in inputs))
                )
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(columns, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Marked nondeterministic only to stop the optimiser from re-evaluating the UDF in a downstream filter.
    compute_udf = arrow_udf(compute_in_chunks, output_schema).asNondeterministic()
    return with_struct_fields(df, compute_udf(F.struct(payload, *extra_cols)))


def bounded_sample(
    examples: DataFrame,
    max_rows: int,
    max_bytes: int,
    balance_by: str | None = None,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Return a deterministic sample of distinct examples, capped at ``max_rows`` and ``max_bytes`` of total ``text``.

    Examples are selected in hash order, skipping any that exceed the remaining byte budget. The hash is added as
    ``draw``. ``balance_by`` stratifies the sample so that its values are about equally represented, however rare.
    With ``labels``, only examples with a matching ``doc_id`` are sampled, and the label columns replace the id.
    Only hashes, sizes and the selected texts are shuffled.
    """
    join_keys, label_cols = (
        ([], []) if labels is None else (["doc_id"], labels.drop("doc_id").columns)
    )
    hashed_df = examples.withColumn(
        "draw", xxhash64(*examples.drop(*join_keys).columns)
    )
    stratum = xxhash64(balance_by) if balance_by else lit(0)
    candidates_df = hashed_df.select(
        "draw", octet_length("text").alias("size"), stratum.alias("stratum"), *join_keys
    )
    candidates_df = materialize(
        (
            candidates_df
            if labels is None
            else join_summary(candidates_df, labels, join_keys).drop(*join_keys)
        ).distinct()
    )
    # Hashes are uniform, so a candidate's rank can be estimated from its stratum size without a global sort.
    if balance_by:
        counted_df = join_summary(
            candidates_df,
            aggregate(candidates_df, ["stratum"], n_tickets="count(*)"),
            ["stratum"],
        )
    else:
        counted_df = candidates_df.withColumn("n_tickets", lit(candidates_df.count()))
    ranked_df = counted_df.withColumn(
        "turn", expr("(draw / pow(2, 64) + 0.5) * n_tickets")
    ).where(f"turn <= {2 * max_rows}")
    top_df = (
        ranked_df.orderBy("turn", "draw", *label_cols)
        .limit(max_rows)
        .select("size", "draw", *label_cols)
    )
    selected_rows, remaining_bytes = [], max_bytes
    for size, *candidate in top_df.collect():
        if size <= remaining_bytes:
            selected_rows.append(candidate)
            remaining_bytes -= size
    selected_df = create_local_df(
        examples.sparkSession, selected_rows, top_df.drop("size").schema.toDDL()
    )
    return hashed_df.drop(*join_keys).join(broadcast(selected_df), "draw").distinct()
