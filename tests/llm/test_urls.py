"""Tests for hash-based URL rule matching against a brute-force scan of all rules."""

import re
from collections import Counter

import pytest

from marginflow.llm.queries import URL_RULES, url_verdicts
from marginflow.llm.urls import apply_url_rules
from tests.llm.corpora import (
    assert_preserves_columns,
    read_table_rows,
    with_conflicting_columns,
)

RULE_SCHEMA = "verdict string, host string, path string"
URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "https://example.org",
    "https://example.org?x=/es/",
    "https://WWW.Example.ORG/es/1#top",
    "https://WWW.Example.ORG/es/1#top",
    "https://example.org/ES/",
    "https://badexample.org/es/",
    "https://example.org/en/123?next=http://a.com/de/",
    "https://example.org/en/2",
    "https://example.org:8080/es/",
    "https://org/",
    "http://É.a.b.c.com/de/\nx",
    "http://.com/fr/",
    "http://a.com/fr",
    "http://ab.net/cd/e",
    *(f"http://www.site{i}.net/{i % 7}/page" for i in range(400)),
]


def brute_force_verdict(url, rules, default="allow"):
    without_scheme = (url or "").partition("://")[2]
    host, path = re.match("([^/?#]*)([^?#]*)", without_scheme).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (
            len(rule_host + rule_path),
            verdict == "block",
            len(rule_host),
            rule_host + rule_path,
            verdict,
        )
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return host, path, *max(matching_rules, default=(None, default))[-2:]


@pytest.mark.parametrize(
    ("prefix_bytes", "broadcast_bytes"), [(4, "16777216"), (1, "0")]
)
def test_verdicts_match_brute_force(spark, configure, prefix_bytes, broadcast_bytes):
    configure({"spark.marginflow.maxBroadcastBytes": broadcast_bytes})
    rules = [tuple(rule) for rule in spark.sql(URL_RULES).collect()]
    rules += [("block", f"site{i}.net", f"/{i % 5}") for i in range(0, 400, 2)]
    rules += [
        ("allow", "ab.net", "/"),
        ("block", "net", "/cd/"),
        ("allow", "a.com", ""),
        rules[0],
    ]
    invalid_rules = [
        ("block", None, "/"),
        (None, "org", "/es"),
        ("maybe", "org", "/en"),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in URLS], "url string")
    )
    rules_df = spark.createDataFrame(rules + invalid_rules, RULE_SCHEMA)
    result = apply_url_rules(
        pages, rules_df, default="block", prefix_bytes=prefix_bytes
    )
    rows = map(tuple, result.select("url", "host", "path", "rule", "verdict").collect())
    assert Counter(rows) == Counter(
        (url, *brute_force_verdict(url, rules, "block")) for url in URLS
    )
    assert_preserves_columns(result, pages, "host", "path", "rule", "verdict")


def test_empty_tables(spark):
    pages = spark.sql("SELECT 'http://a.com/de/' AS url")
    rules = spark.sql(URL_RULES)
    assert apply_url_rules(pages.limit(0), rules).isEmpty()
    assert apply_url_rules(pages, rules.limit(0)).first()[1:] == (
        "a.com",
        "/de/",
        None,
        "allow",
    )


def test_url_verdicts_on_pages_table(spark, small):
    rules = spark.sql(URL_RULES).collect()
    pages = read_table_rows(small, "pages", "page_id", "url")
    expected = {(page_id, *brute_force_verdict(url, rules)) for page_id, url in pages}
    assert set(map(tuple, url_verdicts(spark, small).collect())) == expected
