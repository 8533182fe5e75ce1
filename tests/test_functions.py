from datetime import datetime, timezone
from decimal import Decimal
from hashlib import md5

import pytest

from tests.support import settings_of
from tillbook.functions.keys import dimension_key, surrogate_key
from tillbook.functions.measures import discount_amount, gross_amount
from tillbook.functions.text import normalize_text, literal
from tillbook.functions.times import month_label, timestamp


def evaluate(spark, *expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


@pytest.mark.parametrize(
    ("start", "hashed"),
    [
        (datetime(1900, 1, 1), "1-1900-01-01 00:00:00.000"),
        (datetime(2024, 3, 10, 2, 30), "1-2024-03-10 02:30:00.000"),
        (datetime(2024, 3, 14, 18, 5, 9, 123999), "1-2024-03-14 18:05:09.123"),
        (datetime(2024, 8, 19, 4, 15, 0, 250000), "1-2024-08-19 04:15:00.250"),
    ],
)
def test_dimension_keys_truncate_to_milliseconds_in_any_time_zone(spark, start, hashed):
    version_df = spark.sql(f"SELECT 1L AS id, {timestamp(start)} AS valid_from")
    assert (
        version_df.selectExpr(dimension_key("id")).first()[0]
        == md5(hashed.encode()).hexdigest()
    )


def test_surrogate_keys_distinguish_null_positions_and_empty_strings(spark):
    keys = evaluate(
        spark,
        surrogate_key("NULL", "'a'"),
        surrogate_key("'a'", "NULL"),
        surrogate_key("''", "'a'"),
    )
    assert len(set(keys)) == 3


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_amounts_are_exact_and_null_on_overflow(spark, ansi):
    gross_expr = gross_amount("3L", "19.99")
    with settings_of(spark, {"spark.sql.ansi.enabled": ansi}):
        amounts = evaluate(
            spark,
            gross_expr,
            discount_amount(gross_expr, "60.00"),
            gross_amount(f"{2**63 - 1}L", "19.99"),
        )
    assert amounts == [Decimal("59.97"), Decimal("-0.03"), None]


def test_month_labels(spark):
    labels = evaluate(
        spark,
        month_label(timestamp(datetime(2024, 2, 29, 23, 59))),
        month_label("NULL"),
    )
    assert labels == ["2024-02", "undated"]


def test_normalize_text_only_trims_spaces_and_lowercases_ascii(spark):
    assert evaluate(
        spark, normalize_text(literal(" O'Éa\\B\t ")), normalize_text("'  '")
    ) == ["o'Éa\\b\t", None]


def test_timestamp_rejects_timezone_aware_datetimes():
    with pytest.raises(ValueError, match="no zone"):
        timestamp(datetime(2024, 1, 1, tzinfo=timezone.utc))
