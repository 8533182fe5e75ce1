"""Declarative data quality checks: find violations of one rule, or evaluate many rules with one scan per table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame

from tillbook.functions.text import literal, not_in
from tillbook.operators.key_counts import (
    block_number_expr,
    slot_counts_expr,
    slot_index_expr,
)
from tillbook.operators.relational import aggregate, union_all
from tillbook.session import create_local_df, materialize


def find_duplicates(df: DataFrame, column: str) -> DataFrame:
    """Return duplicated non-null values with their total and distinct row counts.

    The column is aggregated on its own first, so full rows are compared only for duplicated values.
    """
    counts = aggregate(df.filter(f"{column} IS NOT NULL"), [column], copies="count(*)")
    duplicates = df.join(materialize(counts.filter("copies > 1")), column, "left_semi")
    variants = aggregate(duplicates, df.columns, copies="count(*)")
    return aggregate(
        variants, [column], row_count="sum(copies)", variant_count="count(*)"
    )


def find_missing_values(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return each row once per null required column, with that column's name in ``column_name``."""
    has_null = " OR ".join(f"{name} IS NULL" for name in required_columns)
    null_name_exprs = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in required_columns
    )
    return df.filter(has_null).selectExpr(
        f"explode(array_compact(array({null_name_exprs}))) AS column_name", "*"
    )


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return non-null values that are not in ``accepted_values``, with their ``row_count``."""
    return aggregate(
        df.filter(not_in(column, accepted_values)), [column], row_count="count(*)"
    )


def find_orphans(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return non-null foreign keys with no match in the parent table, with their ``row_count``.

    Both sides are reduced to distinct keys first, so a hot key cannot skew the join.
    """
    key_counts = aggregate(
        child_df.filter(f"{column} IS NOT NULL"), [column], row_count="count(*)"
    )
    return key_counts.join(
        parent_df.selectExpr(f"{parent_column} AS {column}").distinct(),
        column,
        "left_anti",
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``record_count`` of each table, with a count of 0 for empty tables."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS table_name", "count(*) AS record_count")
        for name, df in tables.items()
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact counts of rows, nulls and distinct non-null values for each column."""
    stat_exprs = ", ".join(
        f"'{name}', count_if({name} IS NULL), count(DISTINCT {name})"
        for name in df.columns
    )
    return df.selectExpr(
        "count(*) AS record_count",
        f"stack({len(df.columns)}, {stat_exprs}) AS (column_name, null_count, distinct_count)",
    ).select("column_name", "record_count", "null_count", "distinct_count")


@dataclass(frozen=True)
class Rule(ABC):
    """A data quality rule for one column of a table."""

    name: ClassVar[str]

    table: str
    column: str


class RowRule(Rule):
    """A rule evaluated independently on each row."""

    @abstractmethod
    def broken(self) -> str:
        """Return the SQL predicate that matches failing rows."""


class Probe(NamedTuple):
    """A column to check and the SQL predicate that selects its rows."""

    table: str
    column: str
    condition: str
    is_parent: bool = False


class ValueRule(Rule):
    """A rule evaluated on the distinct values selected by its probes.

    ``failures`` is a SQL expression for the failure count of one value. It can reference the value's
    ``row_count`` in the tested table and its ``in_parent`` flag.
    """

    failures: ClassVar[str]

    def probes(self) -> list[Probe]:
        return [Probe(self.table, self.column, f"{self.column} IS NOT NULL")]


class NotNull(RowRule):
    """Counts one failure per row where the column is null."""

    name = "not_null"

    def broken(self) -> str:
        return f"{self.column} IS NULL"


class Unique(ValueRule):
    """Counts one failure per duplicated non-null value."""

    name = "unique"
    failures = "IF(row_count > 1, 1, 0)"


@dataclass(frozen=True)
class AcceptedValues(ValueRule):
    """Counts one failure per distinct non-null value that is not in ``accepted``."""

    name = "accepted_values"
    failures = "1"

    accepted: tuple[str, ...]

    def probes(self) -> list[Probe]:
        return [Probe(self.table, self.column, not_in(self.column, self.accepted))]


@dataclass(frozen=True)
class Relationship(ValueRule):
    """Counts one failure per row whose non-null foreign key is missing from the parent table."""

    name = "relationships"
    failures = "IF(in_parent, 0, row_count)"

    parent: str
    parent_column: str

    def probes(self) -> list[Probe]:
        return [
            *super().probes(),
            Probe(self.parent, self.parent_column, "true", is_parent=True),
        ]


class _RowCounter(RowRule):
    """Counts a table's rows in the same scan that evaluates its rules."""

    name = "row_count"

    def broken(self) -> str:
        return "true"


# Sentinel rule number for the probe whose value lists the row rules that a row violates.
_ROW_RULE_NO = -1


def run_rules(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its ``failures`` count, ``passed`` flag and the table's ``record_count``.

    Each table is scanned once regardless of the number of rules. All probed values go through a single
    aggregation, which combines duplicate values and adjacent integers before the shuffle.
    """
    row_counters = (
        _RowCounter(table, "*") for table in dict.fromkeys(rule.table for rule in rules)
    )
    rules_by_no = dict(enumerate([*rules, *row_counters]))
    blocks = aggregate(
        union_all(
            _encode_probed_values(tables[table], probes)
            for table, probes in _group_probes_by_table(rules_by_no).items()
        ),
        ["rule_no", "block_no", "text"],
        row_counts=slot_counts_expr("IF(is_parent, NULL, slot)"),
        parent_slots="bit_or(shiftleft(int(is_parent), slot))",
    )
    value_counts = (
        blocks.selectExpr(
            "rule_no",
            "text",
            "parent_slots",
            "posexplode(row_counts) AS (slot, row_count)",
        )
        .selectExpr(
            "rule_no",
            "string(text) AS text",
            "row_count",
            "getbit(parent_slots, slot) = 1 AS in_parent",
        )
        .filter("row_count > 0 OR in_parent")
    )
    failed_rules_expr = f"IF(rule_no = {_ROW_RULE_NO}, CAST(split(text, ',') AS ARRAY<INT>), array(rule_no))"
    failures_df = (
        value_counts.selectExpr(
            "rule_no", "text", f"{_failure_count_expr(rules_by_no)} AS failures"
        )
        .filter("failures > 0")
        .selectExpr(f"explode({failed_rules_expr}) AS rule_no", "failures")
    )
    rules_df = create_local_df(
        value_counts.sparkSession,
        [
            (rule_no, rule.table, rule.column, rule.name)
            for rule_no, rule in rules_by_no.items()
        ],
        "rule_no int, table_name string, column_name string, rule string",
    )
    report = rules_df.join(
        aggregate(failures_df, ["rule_no"], failures="sum(failures)"), "rule_no", "left"
    )
    return report.selectExpr(
        "table_name",
        "column_name",
        "rule",
        "coalesce(failures, 0) AS failures",
        "failures IS NULL AS passed",
        f"max(IF(rule = '{_RowCounter.name}', failures, 0)) OVER (PARTITION BY table_name) AS record_count",
    ).filter(f"rule != '{_RowCounter.name}'")


def _group_probes_by_table(
    rules: Mapping[int, Rule],
) -> dict[str, list[tuple[int, Probe]]]:
    """Group value rule probes by table, adding one combined probe per table for all its row rules."""
    probes = defaultdict(list)
    row_rule_exprs = defaultdict(list)
    for rule_no, rule in rules.items():
        if isinstance(rule, RowRule):
            row_rule_exprs[rule.table].append(f"IF({rule.broken()}, '{rule_no}', NULL)")
        else:
            for probe in rule.probes():
                probes[probe.table].append((rule_no, probe))
    for table, exprs in row_rule_exprs.items():
        probes[table].append(
            (_ROW_RULE_NO, Probe(table, f"concat_ws(',', {', '.join(exprs)})", "true"))
        )
    return probes


def _encode_probed_values(
    df: DataFrame, probes: Sequence[tuple[int, Probe]]
) -> DataFrame:
    """Return one row per probed value, in a compact encoding that is collision-free within each rule.

    Integers are encoded as a block number and ``slot``. Other values are stored as bytes in ``text`` with a null
    block number. Lowercase hex strings, such as hashed keys, are decoded to half their length and tagged with block 0.
    """
    integer_columns = {
        name
        for name, dtype in df.dtypes
        if dtype in ("tinyint", "smallint", "int", "bigint")
    }
    stack_rows = []
    for rule_no, probe in probes:
        number, text = (
            (probe.column, "NULL")
            if probe.column in integer_columns
            else ("NULL", probe.column)
        )
        stack_rows.append(
            f"IF({probe.condition}, {rule_no}, NULL), {probe.is_parent}, bigint({number}), string({text})"
        )
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (rule_no, is_parent, number, text)"
    values_df = (
        df.selectExpr(stack_expr)
        .filter("rule_no IS NOT NULL")
        .selectExpr("*", "unhex(text) AS decoded")
    )
    return values_df.selectExpr(
        "*", f"rule_no != {_ROW_RULE_NO} AND lower(hex(decoded)) = text AS is_hex"
    ).selectExpr(
        "rule_no",
        "is_parent",
        f"IF(is_hex, 0, {block_number_expr('number')}) AS block_no",
        f"coalesce({slot_index_expr('number')}, 0) AS slot",
        "IF(is_hex, decoded, binary(text)) AS text",
    )


def _failure_count_expr(rules: Mapping[int, Rule]) -> str:
    rule_nos_by_expr = defaultdict(list)
    for rule_no, rule in rules.items():
        if isinstance(rule, ValueRule):
            rule_nos_by_expr[rule.failures].append(str(rule_no))
    branches = (
        f"WHEN rule_no IN ({', '.join(rule_nos)}) THEN {expr}"
        for expr, rule_nos in rule_nos_by_expr.items()
    )
    return f"CASE WHEN rule_no = {_ROW_RULE_NO} THEN row_count {' '.join(branches)} END"
