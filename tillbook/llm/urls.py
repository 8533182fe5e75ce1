"""URL allowlists and blocklists, matched with joins so that they scale to any size.

Each URL is expanded into lookup expressions (a host suffix and a path prefix), only for lengths used by some rule.
Expressions are joined to rules on a SHA-256 prefix, and each match is verified against the full digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_extract, substring

from tillbook.llm.frames import ascii_lower, join_lookup, text_or_empty
from tillbook.operators.relational import aggregate

RULE_SCHEMA = "host string, path string, verdict string"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add ``host``, ``path``, the applied ``rule`` (host and path concatenated) and ``verdict`` for each ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased, and the path continues up
    to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    A rule (``RULE_SCHEMA``) matches its host and all subdomains if its path is a prefix of the URL's. The longest
    rule takes precedence; ties go to ``block``, then to the longer host. If no rule matches, the verdict is
    ``default``. A null rule path matches every path, and rules without a host or a verdict are ignored.
    """
    parsed_pages = pages.withColumns(
        {
            "host": ascii_lower(
                regexp_extract(text_or_empty("url"), HOST_AND_PATH_PATTERN, 1)
            ),
            "path": regexp_extract(text_or_empty("url"), HOST_AND_PATH_PATTERN, 2),
        }
    )
    rules = rules.select(
        ascii_lower(text_or_empty("host")).alias("suffix"),
        text_or_empty("path").alias("prefix"),
        "verdict",
    )
    rules = rules.filter("suffix != '' AND verdict IS NOT NULL").distinct()
    hashed_rules = rules.select(
        substring(_digest(), 1, prefix_bytes).alias("short_hash"),
        _digest().alias("rule_digest"),
        expr(
            "struct(length(suffix || prefix), verdict = 'block', length(suffix), suffix || prefix AS rule, verdict)"
        ).alias("precedence"),
    )
    # Aggregate to one row per short hash to prevent join fan-out. Full digests are compared after the join.
    buckets = aggregate(
        hashed_rules,
        ["short_hash"],
        entries="collect_list(struct(rule_digest, precedence))",
    )
    expressions = _expand_lookup_expressions(
        parsed_pages.select("host", "path"), rules
    ).select("host", "path", _digest().alias("digest"))
    matches = join_lookup(
        expressions, buckets, short_hash=substring("digest", 1, prefix_bytes)
    ).selectExpr(
        "host", "path", "inline(filter(entries, entry -> entry.rule_digest = digest))"
    )
    best_matches = aggregate(matches, ["host", "path"], winner="max(precedence)")
    verdicts = best_matches.select("host", "path", "winner.rule", "winner.verdict")
    pages_with_verdicts = join_lookup(
        parsed_pages, verdicts, host=col("host"), path=col("path")
    )
    return pages_with_verdicts.withColumn("verdict", coalesce("verdict", lit(default)))


def _expand_lookup_expressions(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into one row with ``suffix`` and ``prefix`` per rule shape that it is long enough to match.

    A shape is a (host label count, path length) pair, so the longest rule bounds the number of shapes.
    """
    shapes = rules.selectExpr(
        "collect_set(struct(size(split(suffix, '[.]')) AS labels, length(prefix) AS chars))"
    )
    return (
        parsed_urls.withColumn("shapes", shapes.scalar())
        .selectExpr("host", "path", "inline(shapes)")
        .filter("labels <= size(split(host, '[.]')) AND chars <= length(path)")
        .selectExpr(
            "host",
            "path",
            "substring_index(host, '.', -labels) AS suffix",
            "left(path, chars) AS prefix",
        )
    )


def _digest() -> Column:
    # Hosts never contain a question mark, so it is an unambiguous delimiter.
    return expr("unhex(sha2(suffix || '?' || prefix, 256))")
