"""Tests for URL rules and path templates, using synthetic sites."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import collect_multiset, with_conflicting_columns
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.urls import (
    MIN_BRANCH_URLS,
    MIN_Z_SCORE,
    PRIOR_WEIGHT,
    UrlRule,
    classify_urls,
)
from tillhouse.operators import joins


def table(spark, rows):
    return spark.createDataFrame(rows, "url string, bad boolean")


def test_longest_matching_rule_wins_and_malformed_urls_get_a_verdict(spark):
    cases = [
        (
            "https://A.Example.COM/en/1?x#y",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/1", "badexample.com", "/en/1", "com/", "allow"),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        ("http://example.com?to=ftp://a.net/es/", "example.com", "", None, "allow"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        *[("x://net/fr/a\nb", "net", "/fr/a\nb", "net/fr/", "block")] * 2,
        ("http://a.org" + "/ab" * 30_000, "a.org", "/ab" * 30_000, None, "allow"),
        *[(url, "", "", None, "allow") for url in (None, "", "example.com/en/1")],
    ]
    classified = classify_urls(
        with_conflicting_columns(table(spark, [(case[0], None) for case in cases])),
        URL_RULES,
    )
    assert collect_multiset(
        classified, "url", "host", "path", "rule", "verdict"
    ) == Counter(cases)


def test_templates_propagate_labels_to_unlabelled_urls(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "SALTS", 3)
    sections = ["news", "sport", "arts"]
    rows = [
        (f"http://a.org/{section}/{n}", n % 10 == 0)
        for section in sections
        for n in range(30)
    ]
    rows += [(f"http://a.org/tag/{letter * 3}", True) for letter in "ghijklmnop"]
    rows += [
        ("http://a.org/about", True),
        *((f"http://b.org/tag/{n}", False) for n in range(9)),
    ]
    expected = {
        "http://a.org/tag/unseen": ("/tag/*", "block"),
        "http://a.org/tag/spared": ("/tag/*", "allow"),
        "http://a.org/news/777": ("/*/{n}", "allow"),
        "http://a.org/travel/1": ("/*/{n}", "allow"),
        "http://a.org/contact": ("/*", "allow"),
        "http://b.org/tag/50": ("/tag/{n}", "allow"),
        **{f"http://c.org/{n}f3a9c0de45b6a7f8e9": ("/{id}", "allow") for n in range(3)},
    }
    urls = table(spark, rows + [(url, None) for url in expected])
    classified = classify_urls(urls, [UrlRule("allow", "a.org", "/tag/sp")]).filter(
        "bad IS NULL"
    )
    assert {
        row.url: (row.template, row.verdict) for row in classified.collect()
    } == expected


@pytest.mark.parametrize("depth", [5, 2_000])
def test_branches_are_distinguished_at_any_depth(spark, depth):
    prefix = "/x" * depth
    slugs = [letter * 3 for letter in "ghijklmnop"]
    rows = [
        (f"http://a.org{prefix}/{branch}/{slug}", branch == "spam")
        for branch in ("spam", "news")
        for slug in slugs
    ]
    expected = {
        f"http://a.org{prefix}/spam/unseen": (f"{prefix}/spam/*", "block"),
        f"http://a.org{prefix}/news/unseen": (f"{prefix}/news/*", "allow"),
    }
    classified = classify_urls(
        table(spark, rows + [(url, None) for url in expected])
    ).filter("bad IS NULL")
    assert {
        row.url: (row.template, row.verdict) for row in classified.collect()
    } == expected


def reference_templates(rows, depth, template, purity):
    """Recursively yield the expected template and purity for each of a node's ``(segments, bad)`` rows."""
    bad_count = sum(label for _, label in rows)
    purity = (bad_count + PRIOR_WEIGHT * purity) / (len(rows) + PRIOR_WEIGHT)
    children = defaultdict(list)
    for segments, label in rows:
        if len(segments) == depth:
            yield segments, (template, pytest.approx(purity))
            continue
        labels = [is_bad for path, is_bad in rows if path[depth] == segments[depth]]
        bad_rate = bad_count / len(rows)
        variance = (
            len(labels) * bad_rate * (1 - bad_rate) * (1 - len(labels) / len(rows))
        )
        is_significant = (
            variance > 0
            and abs(sum(labels) - bad_rate * len(labels)) >= MIN_Z_SCORE * variance**0.5
        )
        is_literal = len(labels) >= MIN_BRANCH_URLS and (
            is_significant or len(labels) == len(rows)
        )
        children[segments[depth] if is_literal else "*"].append((segments, label))
    for segment, child_rows in children.items():
        yield from reference_templates(
            child_rows, depth + 1, f"{template}/{segment}", purity
        )


def test_template_tree_matches_recursive_reference(spark):
    rng = random.Random(0)
    paths = [tuple(rng.choices("ghij", k=3)) for _ in range(500)]
    rows = [
        (
            path,
            rng.random() < (0.9 if path[0] == "g" or path[1:] == ("h", "i") else 0.1),
        )
        for path in paths
    ]
    classified = classify_urls(
        table(spark, [("http://a.org/" + "/".join(path), bad) for path, bad in rows])
    )
    actual = {
        tuple(row.path[1:].split("/")): (row.template, row.purity)
        for row in classified.collect()
    }
    assert actual == dict(
        reference_templates(rows, 0, "", sum(bad for _, bad in rows) / len(rows))
    )


def test_equal_length_rules_prefer_longer_host_then_block(spark):
    rules = [
        UrlRule("block", "org", "/ab"),
        UrlRule("allow", "a.org", "/"),
        UrlRule("allow", "org", "/ab"),
    ]
    classified = classify_urls(
        table(spark, [("http://a.org/ab", None), ("http://b.org/ab", None)]), rules
    )
    assert collect_multiset(classified, "rule", "verdict") == Counter(
        [("a.org/", "allow"), ("org/ab", "block")]
    )


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(table(spark, [])).collect() == []
