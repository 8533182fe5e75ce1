"""Ingestion jobs over a data directory. Archived lines are first restored to their original landing files."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.times import utc_now
from tillbook.ingest.inspection import audit_files, find_rejected_lines
from tillbook.ingest.loader import STANDARD_CSV, RawLoader, load_landing
from tillbook.model import CATALOGUE, CUSTOMERS, ENTITIES, ORDERS, PRODUCTS, Entity
from tillbook.operators.checks import row_counts
from tillbook.operators.relational import union_all
from tillbook.sources.archive import (
    csv_lines,
    json_lines,
    restore_files,
    with_archived_names,
)
from tillbook.sources.deliveries import read_deliveries
from tillbook.sources.formats import CsvFormat, JsonLinesFormat, LineFormat
from tillbook.warehouse import ORDERS_VIEW, Warehouse


def raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed CSV files into the six raw tables, and count loaded rows, rejected lines and nulls."""

    def summarize_load(loader: RawLoader) -> DataFrame:
        null_count_expr = " + ".join(
            f"count_if({name} IS NULL)" for name in loader.entity.columns
        )
        counts_df = loader.table.read().selectExpr(
            f"'{loader.entity.name.upper()}' AS table_name",
            "count(*) AS record_count",
            f"{null_count_expr} AS null_count",
        )
        return counts_df.withColumn(
            "rejected_count", loader.quarantine.read().selectExpr("count(*)").scalar()
        )

    report_df = union_all(
        map(summarize_load, _load(csv_lines(spark, data_dir), ENTITIES, STANDARD_CSV))
    )
    return report_df.select(
        "table_name", "record_count", "rejected_count", "null_count"
    )


def load_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed order files by column position, tolerating missing and extra fields."""
    return _load_csv(spark, data_dir, ORDERS, STANDARD_CSV)


def load_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed customer files, preserving string values verbatim."""
    return _load_csv(spark, data_dir, CUSTOMERS, STANDARD_CSV)


def load_products_quoted_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed product files with quoting enabled to preserve commas and quotes in names."""
    return _load_csv(
        spark, data_dir, PRODUCTS, CsvFormat(skip_header=True, quoted=True)
    )


def load_named_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first batch of order files by name, then all batches but the last, skipping files already loaded."""
    landing = restore_files(csv_lines(spark, data_dir, [ORDERS]))
    loader = RawLoader(Warehouse.temporary(spark), ORDERS)
    batches = landing.arrivals(ORDERS)
    reports = []
    for load_no, selected_batches in enumerate([batches[:1], batches[:-1]], start=1):
        report_df = loader.load(
            landing.folder(ORDERS), list(chain(*selected_batches)), utc_now()
        )
        table_rows = loader.table.read().selectExpr("count(*)").scalar()
        reports.append(
            report_df.selectExpr(f"{load_no} AS load_no", "*").withColumn(
                "table_rows", table_rows
            )
        )
    return with_archived_names(union_all(reports))


def jsonl_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON Lines catalogue exports into three typed tables, and return the union of their records."""
    loaders = _load(json_lines(spark, data_dir), CATALOGUE, JsonLinesFormat())
    products_df, categories_df, departments_df = (
        loader.table.read() for loader in loaders
    )
    record_dfs = [
        products_df.selectExpr(
            "file_name",
            "'products' AS table_name",
            "product_id AS record_id",
            "product_category_id AS parent_id",
            "product_name AS record_name",
            "product_description",
            "product_price",
            "product_image",
        ),
        categories_df.selectExpr(
            "file_name",
            "'categories' AS table_name",
            "category_id AS record_id",
            "category_department_id AS parent_id",
            "category_name AS record_name",
        ),
        departments_df.selectExpr(
            "file_name",
            "'departments' AS table_name",
            "department_id AS record_id",
            "department_name AS record_name",
        ),
    ]
    return with_archived_names(union_all(record_dfs))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit landed files for a missing header, which would drop a row, and for empty, ragged or duplicate lines."""
    return audit_files(csv_lines(spark, data_dir), ENTITIES, STANDARD_CSV)


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every landed CSV line that fails type casting, with its location and the invalid field."""
    rejected_df = find_rejected_lines(
        csv_lines(spark, data_dir), ENTITIES, STANDARD_CSV
    )
    return (
        Warehouse.temporary(spark).quarantine("csv_lines").overwrite(rejected_df).read()
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the six raw tables as a post-load check."""
    raw_tables = read_deliveries(spark, data_dir)
    return row_counts({entity.name.upper(): raw_tables[entity] for entity in ENTITIES})


def orders_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the raw orders unchanged as the view ``orders_view``, for ad hoc SQL."""
    read_deliveries(spark, data_dir)[ORDERS].select(
        *ORDERS.columns
    ).createOrReplaceTempView(ORDERS_VIEW)
    return spark.table(ORDERS_VIEW)


def _load(
    lines_df: DataFrame, entities: Sequence[Entity], line_format: LineFormat
) -> list[RawLoader]:
    warehouse = Warehouse.temporary(lines_df.sparkSession)
    return load_landing(
        restore_files(lines_df), warehouse, entities, utc_now(), line_format
    )


def _load_csv(
    spark: SparkSession, data_dir: str, entity: Entity, csv_format: CsvFormat
) -> DataFrame:
    (loader,) = _load(csv_lines(spark, data_dir, [entity]), [entity], csv_format)
    return with_archived_names(loader.table.read().drop("run_ts"))
