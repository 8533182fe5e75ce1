from collections import Counter

from tests.support import to_multiset
from tillbook.model import CUSTOMERS, PRODUCTS
from tillbook.operators.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    profile_columns,
    run_rules,
)
from tillbook.quality.audits import find_orphan_keys
from tillbook.quality.rules import RULES
from tillbook.session import create_local_df


def test_declared_rules_are_unique_and_match_expected_counts():
    assert len(set(RULES)) == len(RULES)
    rule_counts = Counter(rule.name for rule in RULES)
    assert rule_counts == {
        "not_null": 67,
        "unique": 19,
        "relationships": 4,
        "accepted_values": 1,
    }


def test_counts_failures_for_each_rule_type(spark):
    sales = [
        (1, "a", "ok"),
        (1, "x", "OK"),
        (1, "x", "OK"),
        (2, None, None),
        (None, "a", ""),
        (None, "b", "it's"),
    ]
    tables = {
        "sales": create_local_df(spark, sales, "id bigint, shop string, status string"),
        "shops": create_local_df(
            spark, [("a",), ("a",), ("b",), ("unused",), (None,)], "code string"
        ),
        "empty": create_local_df(spark, [], "id bigint"),
    }
    rules = [
        Unique("sales", "id"),
        NotNull("sales", "id"),
        AcceptedValues("sales", "status", ("ok", "it's")),
        Relationship("sales", "shop", "shops", "code"),
        Unique("empty", "id"),
    ]
    assert to_multiset(run_rules(tables, rules)) == Counter(
        [
            ("sales", "id", "unique", 1, False, 6),
            ("sales", "id", "not_null", 2, False, 6),
            ("sales", "status", "accepted_values", 2, False, 6),
            ("sales", "shop", "relationships", 2, False, 6),
            ("empty", "id", "unique", 0, True, 0),
        ]
    )


def test_finds_orphan_keys_per_dimension(spark):
    fact_df = create_local_df(
        spark,
        [("k1", "k1"), ("k1", "k2"), (None, "k1")],
        "customer_key string, product_key string",
    )
    dimensions = {
        CUSTOMERS: create_local_df(spark, [("k1",)], "customer_key string"),
        PRODUCTS: create_local_df(spark, [("k2",)], "product_key string"),
    }
    assert to_multiset(find_orphan_keys(fact_df, dimensions)) == Counter(
        [("product_key", "k1", 2)]
    )


def test_profile_of_empty_table_has_zero_counts(spark):
    profile_df = profile_columns(create_local_df(spark, [], "id bigint, name string"))
    assert to_multiset(profile_df) == Counter([("id", 0, 0, 0), ("name", 0, 0, 0)])
