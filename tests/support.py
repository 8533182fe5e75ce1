"""Helpers shared by the tests."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import SparkSession

from tillbook.session import create_local_df, apply_join_settings
from tillbook.sources.deliveries import Deliveries

# Tests run thousands of tiny jobs, for which the optimising JIT compiler and a large heap only add overhead.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -Xmn256m"
)

# Maps DuckDB type names to Spark type names where they differ.
SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def start_spark():
    """Start a small local SparkSession in a daylight-saving time zone to expose time zone dependencies."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "2g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return apply_join_settings(spark)


@contextmanager
def settings_of(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def day(day_of_month, month=1):
    return datetime(2024, month, day_of_month)


def make_order(order_id, order_date, run_ts, customer=1, status="CLOSED"):
    return (order_id, order_date, customer, status, run_ts)


def item(
    item_id, order_id, run_ts, product=1, quantity=1, subtotal="10.00", price="10.00"
):
    return (
        item_id,
        order_id,
        product,
        quantity,
        subtotal and Decimal(subtotal),
        price and Decimal(price),
        run_ts,
    )


def make_customer(customer_id, run_ts, state="QB", password="made-up", updated_at=None):
    # All personal data is synthetic.
    person = (
        "Ada",
        "Quill",
        f"c{customer_id}@mail.example",
        password,
        f"{customer_id} Elm Row",
        "Oakmere",
    )
    return (customer_id, *person, state, "01234", updated_at, run_ts)


def product(product_id, run_ts, category=1, price="10.00"):
    return (
        product_id,
        category,
        f"Kettle {product_id}",
        "",
        Decimal(price),
        None,
        run_ts,
    )


def make_deliveries(spark, **rows_by_entity):
    """Build raw tables from lists of tuples. Omitted entities default to empty tables."""
    return Deliveries(
        spark,
        lambda entity: create_local_df(
            spark, rows_by_entity.get(entity.name, []), entity.raw_schema
        ),
    )


def to_multiset(df, *exprs):
    """Collect a DataFrame as a multiset of tuples, optionally selecting SQL expressions first."""
    return Counter(map(tuple, (df.selectExpr(*exprs) if exprs else df).collect()))


def values(df, column):
    """Return a column's values in ascending order, nulls first."""
    return sorted(
        (row[0] for row in df.selectExpr(column).collect()),
        key=lambda value: (value is not None, value),
    )


def run_duckdb_sql(data_dir, sql):
    """Query the Parquet tables in ``data_dir`` with DuckDB and return the (name, Spark type) pairs and the rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{path.stem}\b", sql):
                conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = conn.sql(sql)
        dtypes = (str(dtype).lower() for dtype in result.types)
        return [
            (name, SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(result.columns, dtypes)
        ], result.fetchall()


def assert_matches_sql(result, data_dir, sql):
    def normalize_rows(rows):
        return Counter(
            tuple(
                f"{cell + 0:.9g}" if isinstance(cell, float) else cell for cell in row
            )
            for row in rows
        )

    columns, rows = run_duckdb_sql(data_dir, sql)
    assert result.dtypes == columns, set(result.dtypes) ^ set(columns)
    actual = normalize_rows(result.collect())
    expected = normalize_rows(rows)
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"
