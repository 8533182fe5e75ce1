"""Generate a small retail dataset as dirty as the source formats allow. All names, addresses and lines are synthetic.

IDs and values are drawn from small pools, so duplicates, conflicts, reverted changes and late-arriving rows are common.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tillbook.model import (
    CATALOGUE,
    CATEGORIES,
    CUSTOMERS,
    DEPARTMENTS,
    ENTITIES,
    ORDER_CORRECTIONS,
    PRODUCTS,
)

# The second run falls in New York's daylight-saving gap. The third has no orders or categories.
RUN_TIMES = [
    datetime(2023, 9, 1),
    datetime(2024, 3, 10, 2, 30, 0, 123999),
    datetime(2024, 3, 14),
    datetime(2024, 11, 3, 1),
]
ORDER_RUN_TIMES = [RUN_TIMES[0], RUN_TIMES[1], RUN_TIMES[3]]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "timestamp_ntz": pa.timestamp("us"),
}
ARCHIVE_COLUMNS = {
    "file_name": "string",
    "line_no": "bigint",
    "table_name": "string",
    "line_text": "string",
    "landed_at": "timestamp_ntz",
}

TEXTS = [
    "Elm",
    "elm",
    "Elm ",
    "",
    None,
    "Café",
    "Café",
    'Oak, 7" wide',
    "NULL",
    "back\\slash",
]
EMAILS = [
    "a@mail.example",
    " A@mail.example",
    "b@mail.example",
    "É@mail.example",
    "hidden",
    "",
    None,
]
AMOUNTS = [
    None,
    *map(Decimal, ["0.00", "9.99", "9.99", "19.99", "-5.00", "99999999.99"]),
]
QUANTITIES = [None, 0, -1, 1, 1, 2, 3, 10**16]
STATUSES = [
    "CLOSED",
    "CLOSED",
    "COMPLETE",
    "SUSPECTED_FRAUD",
    "closed",
    " CLOSED",
    "",
    None,
]
ID_COUNTS = {CUSTOMERS: 30, PRODUCTS: 16, CATEGORIES: 5, DEPARTMENTS: 3}

EDGE_CASE_CSV_FIELDS = [
    *[
        "",
        " ",
        " 7 ",
        "+7",
        "-0",
        "007",
        "2.5",
        "1e3",
        "x",
        "\t7",
        "٧",
        '"7"',
        '"',
        "7\r",
    ],
    *[
        "9223372036854775808",
        "1.005",
        "-1.005",
        "99999999.994",
        "99999999.995",
        ".5",
        "5.",
    ],
    *[
        "2024-02-29",
        "2023-02-29",
        "2024-03-10 02:30:00",
        "2024-1-5",
        "2024-01-05 24:00:00",
        "0000-01-01",
    ],
    *[
        "2024-01-05T10:00:00",
        "2024-01-05 10:00:00.1234567",
        " 2024-01-05 10:00:00.5 ",
        "2024-01-05 10:00:00Z",
    ],
]
EDGE_CASE_JSON_VALUES = [
    "null",
    '"7"',
    "7",
    "7.0",
    "1e2",
    "1.005",
    "true",
    "[7]",
    '{"a":7}',
    '""',
    "NaN",
    "1" + "0" * 19,
]
FILE_NAMES = ["{}-1.csv", "_{} [copy]+50%.gz", "in/{}:é*.continued-00001"]


def write_messy_shop(data_dir, seed):
    """Write the nine source tables to ``data_dir`` and return its path."""
    dice = random.Random(seed)
    rows = {entity.name: _extracts(dice, entity) for entity in ID_COUNTS}
    rows["orders"] = _with_duplicates(
        dice,
        [_random_order(dice, run_ts) for run_ts in ORDER_RUN_TIMES for _ in range(50)],
    )
    rows["order_items"] = _with_duplicates(
        dice, [_random_item(dice) for _ in range(400)]
    )
    corrections = [(i, *_random_order(dice, dice.choice(RUN_TIMES))) for i in range(60)]

    for entity in ENTITIES:
        write_table(
            data_dir,
            entity.raw_name,
            entity.columns | entity.audit_columns,
            rows[entity.name],
        )
    correction_columns = ORDER_CORRECTIONS.columns | ORDER_CORRECTIONS.audit_columns
    write_table(
        data_dir,
        ORDER_CORRECTIONS.name,
        correction_columns,
        _with_duplicates(dice, corrections),
    )
    write_table(
        data_dir,
        "csv_lines",
        ARCHIVE_COLUMNS,
        _build_archive(dice, ENTITIES, rows, _random_csv_line),
    )
    write_table(
        data_dir,
        "json_lines",
        ARCHIVE_COLUMNS,
        _build_archive(dice, CATALOGUE, rows, _random_json_line),
    )
    return str(data_dir)


def write_table(data_dir, name, columns, rows):
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, data_dir / f"{name}.parquet")


def _random_id(dice, id_count):
    """Return a random ID that may be null or an orphan key (``id_count + 1``)."""
    return None if dice.random() < 0.06 else dice.randint(1, id_count + 1)


def _with_duplicates(dice, rows):
    rows = rows + dice.choices(rows, k=len(rows) // 10)
    dice.shuffle(rows)
    return rows


def _random_order(dice, run_ts):
    base_ts = dice.choice(
        [run_ts, run_ts, dice.choice([ts for ts in RUN_TIMES if ts <= run_ts])]
    )
    offsets = [
        timedelta(0),
        timedelta(days=-7),
        timedelta(hours=dice.randint(-1200, 120)),
    ]
    order_date = (
        None
        if dice.random() < 0.08
        else base_ts + dice.choices(offsets, weights=[1, 1, 5])[0]
    )
    return (
        _random_id(dice, 160),
        order_date,
        _random_id(dice, ID_COUNTS[CUSTOMERS]),
        dice.choice(STATUSES),
        run_ts,
    )


def _random_item(dice):
    ids = (
        _random_id(dice, 600),
        _random_id(dice, 160),
        _random_id(dice, ID_COUNTS[PRODUCTS]),
    )
    return (
        *ids,
        dice.choice(QUANTITIES),
        dice.choice(AMOUNTS),
        dice.choice(AMOUNTS),
        dice.choice(RUN_TIMES),
    )


def _random_attribute(dice, column):
    if column == "product_category_id":
        return _random_id(dice, ID_COUNTS[CATEGORIES])
    if column == "category_department_id":
        return _random_id(dice, ID_COUNTS[DEPARTMENTS])
    if column == "updated_at":
        return dice.choice([None, *RUN_TIMES])
    return dice.choice(
        {"customer_email": EMAILS, "product_price": AMOUNTS}.get(column, TEXTS)
    )


def _extracts(dice, entity):
    columns = [
        name
        for name in entity.columns | entity.audit_columns
        if name not in (entity.key, "run_ts")
    ]

    def perturb(record):
        return record | {
            column: _random_attribute(dice, column)
            for column in [dice.choice(columns), columns[-1]]
        }

    rows = []
    for key in [None, *range(1, ID_COUNTS[entity] + 1)]:
        record = {column: _random_attribute(dice, column) for column in columns}
        versions = [record, perturb(record), perturb(perturb(perturb(record)))]
        for run_ts in ORDER_RUN_TIMES if entity is CATEGORIES else RUN_TIMES:
            sampled_versions = dice.choices(
                versions, k=dice.choices([0, 1, 2], weights=[3, 8, 2])[0]
            )
            rows += [(key, *version.values(), run_ts) for version in sampled_versions]
    return _with_duplicates(dice, rows)


def _random_csv_line(dice, entity, row):
    fields = [
        "" if value is None else str(value) for value in row[: len(entity.columns)]
    ]
    if entity is PRODUCTS and dice.random() < 0.5:
        fields[2] = '"' + fields[2].replace('"', '""') + '"'
    if dice.random() < 0.4:
        fields[dice.randrange(len(fields))] = dice.choice(EDGE_CASE_CSV_FIELDS)
    variants = [
        fields,
        fields[:-1],
        [*fields, "extra", ""],
        [""],
        [" "],
        list(entity.columns),
    ]
    return ",".join(dice.choices(variants, weights=[30, 2, 2, 1, 1, 1])[0])


def _random_json_line(dice, entity, row):
    def serialize(value):
        return (
            str(value)
            if isinstance(value, Decimal)
            else json.dumps(value, ensure_ascii=dice.random() < 0.5)
        )

    fields = [
        (name, serialize(value))
        for name, value in zip(entity.columns, row)
        if dice.random() < 0.9
    ]
    if dice.random() < 0.5:
        fields.append(
            (
                dice.choice([*entity.columns, entity.key.upper()]),
                dice.choice(EDGE_CASE_JSON_VALUES),
            )
        )
    dice.shuffle(fields)
    line = "{" + ",".join(f'"{name}":{value}' for name, value in fields) + "}"
    malformed = [
        "",
        " ",
        "null",
        line[:-1],
        line + "]",
        line * 2,
        f"{line},{line}",
        f"[{line}]",
        line.replace('"', "'"),
    ]
    return dice.choice(malformed) if dice.random() < 0.3 else line


def _build_archive(dice, entities, rows, format_line):
    """Build archive rows for three files per entity, in which line 1 is empty, data and missing, respectively."""
    lines = []
    for entity in entities:
        records = (
            list({row[0]: row for row in rows[entity.name]}.values())
            if entity in ID_COUNTS
            else rows[entity.name]
        )
        for i, pattern in enumerate(FILE_NAMES):
            texts = [
                format_line(dice, entity, row)
                for row in records[i::3]
                * (4 if format_line is _random_json_line else 1)
            ]
            first_lines = [[(1, "")], [(1, format_line(dice, entity, records[0]))], []][
                i
            ]
            for line_no, text in [*first_lines, *enumerate(texts, start=2)]:
                lines.append(
                    (
                        pattern.format(entity.name),
                        line_no,
                        entity.name,
                        text,
                        RUN_TIMES[i],
                    )
                )
    dice.shuffle(lines)
    return lines
