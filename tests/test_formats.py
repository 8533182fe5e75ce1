"""Compare the CSV and JSON Lines parsers with pure-Python reference parsers. The malformed lines are synthetic."""

import json
import random
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.support import to_multiset, run_duckdb_sql
from tillbook.ingest.queries import jsonl_load, load_products_quoted_csv
from tillbook.model import CATALOGUE, DEPARTMENTS, PRODUCTS
from tillbook.session import create_local_df
from tillbook.sources.formats import CsvFormat, JsonLinesFormat


def in_range(value, dtype):
    if dtype == "bigint" and not -(2**63) <= value < 2**63:
        raise ValueError(value)
    if dtype.startswith("decimal"):
        if abs(value) >= Decimal("99999999.995"):
            raise ValueError(value)
        return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return value


def split_quoted(line):
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state, fields[-1] = (
                ("closed", fields[-1])
                if character == '"'
                else (state, fields[-1] + character)
            )
        elif character == ",":
            state = "start"
            fields.append("")
        elif character == '"' and state != "plain":
            state, fields[-1] = "quoted", fields[-1] + (
                '"' if state == "closed" else ""
            )
        elif state == "closed":
            raise ValueError(line)
        else:
            state, fields[-1] = "plain", fields[-1] + character
    if state == "quoted":
        raise ValueError(line)
    return fields


def reference_parse_product(line):
    for field, dtype in zip(split_quoted(line) + [""] * 6, PRODUCTS.columns.values()):
        if not field or dtype == "string":
            yield field or None
        elif re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", field):
            yield in_range(int(field) if dtype == "bigint" else Decimal(field), dtype)
        else:
            raise ValueError(field)


def exact_number(text):
    # Decimal rejects extreme exponents. Falling back to float is safe: such values are effectively zero or out of range.
    return Decimal(text if 0 < abs(float(text)) < 1e300 else float(text))


def reference_parse_json(line, schema):
    # int() rejects NaN and Infinity, which are not valid JSON.
    record = json.loads(line, parse_float=exact_number, parse_constant=int)
    if not isinstance(record, dict):
        raise ValueError(line)
    for name, dtype in schema.items():
        value = record.get(name)
        if value is not None and type(value) not in {
            "bigint": [int],
            "string": [str],
        }.get(dtype, [int, Decimal]):
            raise ValueError(value)
        yield None if value is None else in_range(value, dtype)


def accepted(lines, parse_line):
    rows = Counter()
    for line in lines:
        try:
            rows[parse_line(*line)] += 1
        except ValueError:
            continue
    return rows


@pytest.fixture(params=["messy", "sample"])
def data_dir(request, messy_shop, sample_data):
    return messy_shop if request.param == "messy" else sample_data("sf0.1")


def test_quoted_product_csv_matches_reference_parser(spark, data_dir):
    _, lines = run_duckdb_sql(
        data_dir,
        "SELECT line_text, file_name FROM csv_lines WHERE table_name = 'products' AND line_no > 1 AND line_text != ''",
    )
    expected = accepted(
        lines, lambda text, file_name: (*reference_parse_product(text), file_name)
    )
    assert 0 < expected.total() < len(lines)
    assert to_multiset(load_products_quoted_csv(spark, data_dir)) == expected


def test_catalogue_jsonl_matches_reference_parser(spark, data_dir):
    schema_by_table = {entity.name: entity.columns for entity in CATALOGUE}

    def parse_line(text, file_name, table_name):
        fields = list(reference_parse_json(text, schema_by_table[table_name]))
        if table_name == "departments":
            fields.insert(1, None)
        return (file_name, table_name, *fields, *[None] * (6 - len(fields)))

    _, lines = run_duckdb_sql(
        data_dir,
        "SELECT line_text, file_name, table_name FROM json_lines WHERE line_text != ''",
    )
    expected = accepted(lines, parse_line)
    assert 0 < expected.total() < len(lines)
    assert to_multiset(jsonl_load(spark, data_dir)) == expected


def parse_departments(spark, line_format, lines):
    lines_df = create_local_df(spark, [(text,) for text in lines], "line_text string")
    return {
        row[0]: row[1:]
        for row in line_format.parse(lines_df, DEPARTMENTS.columns).collect()
    }


def test_csv_applies_options_and_reports_rejection_reasons(spark):
    long_name = 'a"|' * 20_000
    expected = {
        '1|"' + long_name.replace('"', '""') + '"': (1, long_name, None, None, None),
        '2|7" pan, red': (2, '7" pan, red', None, None, None),
        '3|"open': (None, None, "broken_quoting", None, None),
        "4": (4, None, "field_count", None, None),
        " x|Toys": (None, "Toys", "bad_value", "department_id", " x"),
    }
    line_format = CsvFormat(
        skip_header=False, separator="|", quoted=True, allow_ragged=False
    )
    assert parse_departments(spark, line_format, expected) == expected


def test_json_reports_rejection_reasons(spark):
    expected = {
        '{"department_id":"x","department_id":1,"more":{"a":1,"a":2}}': (
            1,
            None,
            None,
            None,
            None,
        ),
        '{"department_id":"2","department_name":""}': (
            None,
            "",
            "bad_value",
            "department_id",
            '"2"',
        ),
        '{},{"seal":true}]}': (None, None, "not_one_object", None, None),
        '{"department_name":{"a":1,"a":2}}': (
            None,
            None,
            "bad_value",
            "department_name",
            "{...}",
        ),
        '{"department_name":1.50}': (
            None,
            None,
            "bad_value",
            "department_name",
            "1.50",
        ),
    }
    assert parse_departments(spark, JsonLinesFormat(), expected) == expected


EDGE_CASE_JSON_LINES = [
    '{"product_id":1,"product_name":{"a":1,"a":2},"product_name":"ok"}',
    '{"product_id":2,"_seal":{"a":1,"a":2},"seal":7,"pair":[],"unreadable":1,":product_id":9}',
    '{"product_id":3,"unused":' + "9" * 1200 + "}",
    '{"product_id":4,"product_price":1.00499999999999999999e0}',
    '{"product_id":5,"product_price":-1.004' + "9" * 60 + "}",
    '{"product_id":-0,"product_price":100.5E-2 , "product_name":":1:","product_image":"\\\\\\"\\u00e9, 7]"}',
    '{"product_id":7,"product_id":null,"product_price":0e999}',
    ' {"product\\u005fid":8,"Product_Name":5,"product_price":1e-999999,"x":[1,-2.5,[true],{"y":"}"}]}\t',
]


def test_edge_case_and_fuzzed_json_lines_match_reference_parser(spark):
    rng = random.Random(0)
    lines = set(EDGE_CASE_JSON_LINES)
    lines.update(
        [
            "{1:2}",
            '{"a":01}',
            '{"a":"x\\1}',
            '{"a":1.}',
            '{"a":NaN}',
            '{"product_id":1e0}',
            "7",
            "null",
            "[]",
        ]
    )
    for _ in range(3000):
        text = rng.choice([line for line in EDGE_CASE_JSON_LINES if len(line) < 200])
        pos = rng.randrange(len(text))
        lines.add(
            text[:pos]
            + rng.choice(['"', "\\", *"{}[]:,.-e01 ", ""])
            + text[pos + rng.randint(0, 2) :]
        )
    expected = accepted(
        zip(lines), lambda text: (text, *reference_parse_json(text, PRODUCTS.columns))
    )
    assert set(EDGE_CASE_JSON_LINES) < {text for text, *_ in expected}

    parsed_df = JsonLinesFormat().parse(
        create_local_df(spark, zip(lines), "line_text string"), PRODUCTS.columns
    )
    assert (
        to_multiset(parsed_df.filter("reason IS NULL"), "line_text", *PRODUCTS.columns)
        == expected
    )


@pytest.mark.parametrize("separator", ["", "||", '"'])
def test_csv_rejects_invalid_separators(separator):
    with pytest.raises(ValueError, match="separator"):
        CsvFormat(skip_header=True, separator=separator)
