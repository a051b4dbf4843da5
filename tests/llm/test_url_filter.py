"""Tests for URL filter rules on synthetic URLs."""

import random

import pytest
from pyspark.sql.functions import lit, xxhash64

from starmart.llm import url_filter
from starmart.llm.queries import URL_RULES
from starmart.llm.url_filter import build_index, classify_urls
from tests.helpers import assert_rows, executed_plan, create_df

RULE_SCHEMA = "host string, path string, verdict string"
LONG_HOST = "a." * 20_000 + "com"
LONG_PATH = "/de/" + "x" * 100_000

CASES = [
    (
        "https://WWW.Example.ORG/es/1?q=/en#top",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("https://example.org/en/10", "example.org", "/en/10", "example.org/en/1", "block"),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("https://example.org?/es/", "example.org", "", None, "allow"),
    ("x://com/de/://org/", "com", "/de/://org/", "com/de/", "block"),
    ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
    ("://.com/de/\n", ".com", "/de/\n", "com/de/", "block"),
    (f"http://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "com/de/", "block"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def pages(spark, urls):
    pages_df = create_df(
        spark, [(None, url) for url in urls], "page_id bigint, url string"
    ).coalesce(2)
    return pages_df.withColumns(
        {name: lit(0) for name in ("host", "path", "rule", "keys")}
    )


def test_edge_case_urls_match_longest_rule_without_shuffle(spark):
    classified_df = classify_urls(
        pages(spark, [case[0] for case in CASES]),
        build_index(create_df(spark, URL_RULES, RULE_SCHEMA)),
    )
    assert_rows(classified_df, [(None, *case[1:]) for case in CASES])
    assert "Exchange" not in executed_plan(classified_df)


@pytest.mark.parametrize("colliding", [False, True])
def test_sharded_index_matches_brute_force_despite_hash_collisions(
    spark, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(url_filter, "_digest", lambda rule: xxhash64(rule) % 5)
    rng = random.Random(2)

    def generate_host_and_path():
        return ".".join(rng.choices("abc", k=rng.randint(1, 4))), "/" + "".join(
            rng.choices("x/", k=3)
        )

    urls = [generate_host_and_path() for _ in range(300)]
    expected = []
    rules = {
        (host, path[: rng.randint(0, 4)]): rng.choice(["allow", "block"])
        for host, path in urls[:60]
    }
    for host, path in urls:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                None,
                host,
                path,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "block"),
            )
        )

    index = build_index(
        create_df(
            spark, [(*rule, verdict) for rule, verdict in rules.items()], RULE_SCHEMA
        ),
        300,
    )
    assert len(index.shards) > 2
    assert_rows(
        classify_urls(
            pages(spark, ["s://" + "".join(url) for url in urls]), index, "block"
        ),
        expected,
    )


def test_handles_malformed_and_conflicting_rules(spark):
    rules = [
        ("A", None, "allow"),
        ("a", "", "block"),
        ("b", "x", "block"),
        (None, "/", "block"),
        ("c", "/", None),
    ]
    classified_df = classify_urls(
        pages(spark, ["s://a", "s://b/x", "s://c/"]),
        build_index(create_df(spark, rules, RULE_SCHEMA)),
    )
    assert_rows(
        classified_df.select("rule", "verdict"),
        [("a", "block"), ("b/x", "block"), (None, "allow")],
    )


def test_empty_index_allows_all_and_oversized_index_raises(spark):
    classified_df = classify_urls(
        pages(spark, ["s://a/"]), build_index(create_df(spark, [], RULE_SCHEMA))
    )
    assert_rows(classified_df, [(None, "a", "/", None, "allow")])
    with pytest.raises(ValueError, match="bytes on each executor"):
        build_index(create_df(spark, URL_RULES, RULE_SCHEMA), max_bytes=50)
