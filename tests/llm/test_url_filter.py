"""Test URL classification against a brute-force reference that checks every rule for every URL."""

import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from ratelane.llm import url_filter
from ratelane.llm.queries import URL_RULES
from ratelane.sources.scratch import create_local_df
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    uses_python_workers,
)

RULE_SCHEMA = "host string, path string, verdict string"
EXTRA_RULES = [
    ("Shop.ORG", "/ca", "block"),
    ("org", "/cart/x", "allow"),
    ("ü.org", None, "block"),
]
# Synthetic URL components.
HOSTS = [
    "example.com",
    "WWW.Example.COM",
    "a.www.example.com",
    "notexample.com",
    "com",
    "x.net",
    "a.shop.org",
    "ü.org",
]
EDGE_CASE_HOSTS = [
    "Ü.org",
    "example.com:80",
    "me@example.com",
    "example.com.",
    "",
    "..net",
    "a." * 3000 + "net",
]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/",
    "/es/1?x=/fr/",
    "?/en/",
    "#/en/",
    "/fr/a://a.com/",
    "/cart/x",
    "/es/\n" * 999,
]


def reference_url_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (
            len(domain + prefix),
            len(domain),
            verdict == "block",
            domain + prefix,
            verdict,
        )
        for domain, prefix, verdict in (
            (domain.lower(), prefix or "", verdict) for domain, prefix, verdict in rules
        )
        if (host == domain or host.endswith("." + domain)) and path.startswith(prefix)
    ]
    return (
        url,
        host,
        path,
        *(max(matching_rules)[3:] if matching_rules else (None, "allow")),
    )


@pytest.mark.parametrize("prefix_bytes", [4, 0])
def test_longest_matching_rule_applies_despite_prefix_collisions(
    spark, monkeypatch, prefix_bytes
):
    monkeypatch.setattr(url_filter, "PREFIX_BYTES", prefix_bytes)
    urls = [
        f"http://{host}{path}" for host, path in product(HOSTS + EDGE_CASE_HOSTS, PATHS)
    ]
    urls += [None, None, "", "example.com/en/", "://net/es/", urls[3]]
    rules = [*URL_RULES, *URL_RULES, *EXTRA_RULES, ("net", "/fr/", "allow")]
    pages = documents(spark, [(url,) for url in urls], "url string").withColumn(
        "verdict", F.lit(1)
    )
    invalid_rules = [(None, "/", "block"), ("com", "/en/longest/", None)]
    result = url_filter.classify_urls(
        pages, create_local_df(spark, rules + invalid_rules, RULE_SCHEMA)
    )
    rows = result.collect()
    actual = Counter(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    )
    assert actual == Counter(reference_url_verdict(url, rules) for url in urls)
    assert_extra_columns_preserved(rows)
    assert not uses_python_workers(result)


def test_empty_tables(spark):
    pages = documents(spark, [("http://a.com/",)], "url string")
    rules = create_local_df(spark, URL_RULES, RULE_SCHEMA)
    assert url_filter.classify_urls(pages.limit(0), rules).collect() == []
    [row] = url_filter.classify_urls(pages, rules.limit(0), default="block").collect()
    assert (row.rule, row.verdict) == (None, "block")
