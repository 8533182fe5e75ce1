"""Line formats that parse ``line_text`` into typed columns using a fixed schema.

A failed cast never silently produces a null. The line gets a rejection ``reason`` and, for
field-level errors, the ``column_name`` and ``bad_value`` of the first invalid column.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json

from tillbook.functions.text import cast_text, literal, base_type_name

ERROR_COLUMNS = ("reason", "column_name", "bad_value")


@dataclass(frozen=True, kw_only=True)
class CsvFormat:
    """Delimited text whose fields map to columns by position. Empty fields are null.

    With ``allow_ragged``, missing fields are null and extra fields are ignored. With ``quoted``, a field that
    starts with a double quote ends at its closing quote on the same line, and quotes are escaped by doubling;
    otherwise quotes are literal. ``skip_header`` is required because a wrong default could drop a data row.
    """

    skip_header: bool
    separator: str = ","
    quoted: bool = False
    allow_ragged: bool = True
    line_ending: str = "\n"

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or self.separator == '"':
            raise ValueError(
                "The separator must be one character other than a double quote."
            )

    @property
    def fields(self) -> str:
        """A SQL expression that splits ``line_text`` into an array of fields; null if the quoting is malformed."""
        separator = re.escape(self.separator)
        if not self.quoted:
            return f"split(line_text, {literal(separator)})"
        # Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
        field_pattern = rf'("[^"]*+(?:""[^"]*+)*+"|(?!")[^{separator}]*+){separator}'
        line_pattern = rf"\A(?:{field_pattern})*+\z"
        terminated_line = f"concat(line_text, {literal(self.separator)})"
        unquote_expr = """IF(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
        return f"""
            IF({terminated_line} RLIKE {literal(line_pattern)},
               transform(regexp_extract_all({terminated_line}, {literal(field_pattern)}, 1), f -> {unquote_expr}),
               NULL)"""

    def parse(self, lines_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        """Parse each line, adding the typed columns and the error columns."""
        raw_values = {
            name: f"get(fields, {position})" for position, name in enumerate(columns)
        }
        typed_df = lines_df.withColumn("fields", expr(self.fields)).selectExpr(
            "*",
            *(
                f"{cast_text(raw_values[name], data_type)} AS {name}"
                for name, data_type in columns.items()
            ),
        )
        error_clauses = [_error_when_clause("fields IS NULL", "broken_quoting")]
        if not self.allow_ragged:
            error_clauses.append(
                _error_when_clause(f"size(fields) != {len(columns)}", "field_count")
            )
        error_clauses += (
            _error_when_clause(
                f"{name} IS NULL AND {raw_values[name]} != ''",
                "bad_value",
                name,
                raw_values[name],
            )
            for name, data_type in columns.items()
            if data_type != "string"
        )
        return _with_first_error(typed_df, error_clauses).drop("fields")


# Spark's JSON reader does not report whether a value was quoted, and parses long numbers as doubles. So every
# string and number is first rewritten as a type-tagged string: "abc" as ":abc", and 1.50 as "1.50:".
JSON_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)(?:"|\\?\z)'
JSON_NUMBER = r"(?<![0-9])(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[ \t\r\n]*+[,}\]])"
TAGGED_LINE = f"""regexp_replace(line_text, {literal(f"(?s){JSON_STRING}|{JSON_NUMBER}")}, '"$2:$1"')"""
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


@dataclass(frozen=True, kw_only=True)
class JsonLinesFormat:
    """One JSON object per line, whose top-level keys map to columns by exact name.

    Missing keys are null, unknown keys are ignored, and duplicate keys take the last value. Types are
    not coerced: a number is not a valid string, and a quoted number is not a valid number.
    """

    skip_header: bool = False
    line_ending: str = "\n"

    def parse(self, lines_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        """Parse each line, adding the typed columns and the error columns."""
        # from_json ignores anything after the first value, so wrap the line in an array ending in a sentinel
        # whose key cannot occur in a tagged line. The line is exactly one value if the sentinel comes second.
        wrapped_json = expr(
            f"""concat('{{"pair":[', {TAGGED_LINE}, ',{{"seal":true}}]}}')"""
        )
        struct_fields = ", ".join(f"`:{name}`: string" for name in columns)
        schema = (
            f"pair array<struct<{struct_fields}, seal: boolean>>, unreadable string"
        )
        is_single_object = """
            parsed.unreadable IS NULL AND size(parsed.pair) = 2
            AND get(parsed.pair, 0) IS NOT NULL AND get(parsed.pair, 1).seal"""

        value_exprs = []
        error_clauses = [
            _error_when_clause(f"({is_single_object}) IS NOT TRUE", "not_one_object")
        ]
        for name, data_type in columns.items():
            tagged = f"get(parsed.pair, 0).`:{name}`"
            string_expr = f"IF(startswith({tagged}, ':'), substring({tagged}, 2), NULL)"
            number_expr = f"IF(startswith({tagged}, ':') OR NOT endswith({tagged}, ':'), NULL, btrim({tagged}, ':'))"
            value_exprs.append(
                f"{string_expr if data_type == 'string' else _cast_json_number(number_expr, data_type)} AS {name}"
            )
            fallback_expr = (
                f"decode(left({tagged}, 1), '{{', '{{...}}', '[', '[...]', {tagged})"
            )
            display_expr = f"""coalesce('"' || {string_expr} || '"', {number_expr}, {fallback_expr})"""
            error_clauses.append(
                _error_when_clause(
                    f"{name} IS NULL AND {tagged} IS NOT NULL",
                    "bad_value",
                    name,
                    display_expr,
                )
            )

        parsed_df = lines_df.withColumn(
            "parsed", from_json(wrapped_json, schema, STRICT_JSON)
        )
        return _with_first_error(
            parsed_df.selectExpr("*", *value_exprs), error_clauses
        ).drop("parsed")


LineFormat = CsvFormat | JsonLinesFormat


def _cast_json_number(number_expr: str, data_type: str) -> str:
    if base_type_name(data_type) != "decimal":
        return cast_text(number_expr, data_type)
    # Normalize zero first, because the decimal cast cannot handle arbitrarily large exponents.
    return f"try_cast(IF(try_cast({number_expr} AS double) = 0, '0', {number_expr}) AS {data_type})"


def _error_when_clause(
    condition: str, reason: str, column: str | None = None, value: str = "NULL"
) -> str:
    column_name = literal(column) if column else "NULL"
    return f"WHEN {condition} THEN array('{reason}', {column_name}, {value})"


def _with_first_error(typed_df: DataFrame, error_clauses: Iterable[str]) -> DataFrame:
    # explode() blocks predicate pushdown, which would make a filter on the error parse each line many times.
    validated_df = typed_df.selectExpr(
        "*", f"explode(array(CASE {' '.join(error_clauses)} END)) AS fault"
    )
    error_exprs = (
        f"fault[{position}] AS {name}" for position, name in enumerate(ERROR_COLUMNS)
    )
    return validated_df.selectExpr("*", *error_exprs).drop("fault")
