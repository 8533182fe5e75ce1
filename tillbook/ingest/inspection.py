"""Pre-load checks on archived CSV lines that report what a load would drop or reject."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.model import Entity
from tillbook.operators.relational import aggregate, union_all
from tillbook.sources.formats import CsvFormat


def audit_files(
    lines_df: DataFrame, entities: Sequence[Entity], csv_format: CsvFormat
) -> DataFrame:
    """Report per file whether line 1 is a header and how many later lines are empty, short, long or duplicates."""
    field_counts = ", ".join(
        f"'{entity.name}', {len(entity.columns)}" for entity in entities
    )
    first_columns = ", ".join(f"'{entity.name}', '{entity.key}'" for entity in entities)
    is_data = "line_no != 1 AND line_text != ''"
    classified_df = lines_df.selectExpr(
        "file_name",
        "table_name",
        f"line_no = 1 AND get({csv_format.fields}, 0) <=> map({first_columns})[table_name] AS is_header",
        "line_no != 1 AND line_text = '' AS is_empty",
        f"IF({is_data}, size({csv_format.fields}) - map({field_counts})[table_name], 0) AS extra_fields",
        f"IF({is_data}, line_text, NULL) AS data",
    )
    return aggregate(
        classified_df,
        ["file_name", "table_name"],
        line_count="count(*)",
        has_header="bool_or(is_header)",
        empty_lines="count_if(is_empty)",
        short_lines="count_if(extra_fields < 0)",
        long_lines="count_if(extra_fields > 0)",
        repeated_lines="count(data) - count(DISTINCT data)",
    )


def find_rejected_lines(
    lines_df: DataFrame, entities: Sequence[Entity], csv_format: CsvFormat
) -> DataFrame:
    """Return lines that fail to parse, with their file name, line number and first invalid field."""
    data_lines_df = lines_df.filter("line_text != ''")
    if csv_format.skip_header:
        data_lines_df = data_lines_df.filter("line_no != 1")
    return union_all(
        csv_format.parse(
            data_lines_df.filter(f"table_name = '{entity.name}'"), entity.columns
        )
        .filter("reason IS NOT NULL")
        .selectExpr(
            "file_name",
            "line_no",
            "table_name",
            "column_name",
            "bad_value",
            "line_text",
        )
        for entity in entities
    )
