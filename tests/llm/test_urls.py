import random
from collections import Counter

from tests.llm.corpus import rows_of, with_conflicting_columns
from tests.support import settings_of
from tillbook.llm.queries import URL_RULES
from tillbook.llm.urls import RULE_SCHEMA, apply_url_rules
from tillbook.session import create_local_df


def apply_rules(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        create_local_df(spark, [(url,) for url in urls], "url string"),
        "host",
        "rule",
        "digest",
    )
    return apply_url_rules(
        pages_df, create_local_df(spark, rules, RULE_SCHEMA), **options
    )


def test_parses_urls_and_matches_expected_rules(spark):
    long_host = "a." * 5000 + "example.org"
    long_path = "/es/" + "x" * 100_000
    expected = [
        (
            "https://A.Example.ORG/en/123?x=/es/",
            "a.example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/en/2#top", "example.org", "/en/2", "org/", "allow"),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("https://example.org?/es/", "example.org", "", None, "allow"),
        ("https://example.org:8080/es/", "example.org:8080", "/es/", None, "allow"),
        ("x://com/de/://org/", "com", "/de/://org/", "com/de/", "block"),
        ("x://com/de/://org/", "com", "/de/://org/", "com/de/", "block"),
        ("http://É..com/de/\n", "É..com", "/de/\n", "com/de/", "block"),
        (
            f"http://{long_host}{long_path}",
            long_host,
            long_path,
            "example.org/es/",
            "block",
        ),
        ("example.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result = apply_rules(spark, [url for url, *_ in expected], URL_RULES)
    assert rows_of(result, "url", "host", "path", "rule", "verdict") == Counter(
        expected
    )


def test_matches_brute_force_with_hash_collisions_and_broadcast_disabled(spark):
    rng = random.Random(0)

    def random_location(min_labels):
        host = ".".join(rng.choices("abcd", k=rng.randint(min_labels, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [(*random_location(2), rng.choice(["allow", "block"])) for _ in range(600)]
    locations = [random_location(1) for _ in range(300)]

    def match_rule(host, path):
        matching_rules = [
            (h, p, v)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        ranked = [
            (len(h + p), v == "block", len(h), h + p, v) for h, p, v in matching_rules
        ]
        return max(ranked, default=(None, "review"))[-2:]

    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        urls = [f"http://{host}{path}" for host, path in locations]
        result = apply_rules(spark, urls, rules, default="review", prefix_bytes=1)
        assert rows_of(result, "host", "path", "rule", "verdict") == Counter(
            (*loc, *match_rule(*loc)) for loc in locations
        )


def test_handles_null_mixed_case_and_conflicting_rules(spark):
    rules = [("A.test", None, "block"), (None, "/", "block"), ("b.test", "/", None)]
    rules += [("c.test", "/", "allow"), ("c.test", "/", "block")]
    result = apply_rules(
        spark, ["x://a.test", "x://b.test/", "x://c.test/", "x:///"], rules
    )
    verdicts = dict(result.select("host", "verdict").collect())
    assert verdicts == {
        "a.test": "block",
        "b.test": "allow",
        "c.test": "block",
        "": "allow",
    }


def test_handles_empty_url_and_rule_tables(spark):
    assert apply_rules(spark, [], URL_RULES).collect() == []
    assert rows_of(apply_rules(spark, ["x://a.test/"], []), "rule", "verdict") == {
        (None, "allow"): 1
    }
