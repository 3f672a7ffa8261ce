"""Tests for URL filtering. All hosts and paths are synthetic."""

from __future__ import annotations

import re

from clicksieve.llm import jobs
from clicksieve.llm.url_filter import Rule, TemplateSettings, judge_urls
from tests.llm.support import (
    assert_no_python_udfs,
    collect_by_id,
    read_sample_rows,
    with_conflicting_columns,
)


def pages(spark, labelled_urls):
    rows = [(page_id, *row) for page_id, row in enumerate(labelled_urls)]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "HTTP://WWW.Example.NET/en/A?x=/de/#f": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?to=http://a.org/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "://magnet/": ("magnet", "/", None, "allow"),
        "x://É.org/fr/a\nb": ("É.org", "/fr/a\nb", "org/fr/", "allow"),
        "x://example.com/de/"
        + "a/"
        * 50_000: ("example.com", "/de/" + "a/" * 50_000, "example.com/de/", "block"),
    }
    verdicts_df = judge_urls(
        pages(spark, [(url, None) for url in expected]),
        jobs.URL_RULES,
        TemplateSettings(levels=2),
    )
    assert_no_python_udfs(verdicts_df)
    assert collect_by_id(verdicts_df, "host", "path", "rule", "verdict") == dict(
        enumerate(expected.values())
    )


def test_templates_propagate_labels_to_unlabelled_urls(spark):
    slugs = [first + second for first in "ghij" for second in "klmno"]
    labelled = [
        (f"http://a.test/{locale}/{i}.html", False)
        for locale in ("en", "fr")
        for i in range(20)
    ]
    labelled += [(f"http://b.test/shop/{slug}", True) for slug in slugs]
    labelled += [(f"http://b.test/news/{slug}", False) for slug in slugs]
    labelled += [("http://b.test/shop/terms", False)] * 6 + [
        ("http://c.test/once", True)
    ]
    labelled += [(f"http://b.test/unrated/{i}", None) for i in range(5)]
    expected = {
        "http://a.test/fr/999.html": ("/*/{n}.html", "allow"),
        "http://b.test/shop/unseen": ("/shop/*", "block"),
        "http://b.test/shop/excused": ("/shop/*", "allow"),
        "http://b.test/shop/terms": ("/shop/terms", "allow"),
        "http://b.test/news/unseen": ("/news/*", "allow"),
        "http://b.test/unrated/77": ("/unrated/{n}", "allow"),
        "http://c.test/once": ("/*", "allow"),
        "http://d.test/shop/unseen": ("/*/*", "allow"),
    }
    pages_df = pages(spark, [(url, None) for url in expected] + labelled)
    actual = collect_by_id(
        judge_urls(pages_df, [Rule("allow", "b.test", "/shop/ex")]),
        "template",
        "verdict",
    )
    assert [actual[i] for i in range(len(expected))] == list(expected.values())


def test_distinguishes_path_branches_at_any_depth(spark):
    slugs = [first + second for first in "ghij" for second in "klmno"]
    prefixes = ["/a/b/c/d/e", "/a/b/c/d/e" + "/f" * 2000]
    verdicts = {"bad": "block", "good": "allow"}
    branches = [
        (f"{prefix}/{segment}", verdict)
        for prefix in prefixes
        for segment, verdict in verdicts.items()
    ]
    unlabelled = [(f"http://a.test{branch}/unseen", None) for branch, _ in branches]
    labelled = [
        (f"http://a.test{branch}/{slug}", verdict == "block")
        for branch, verdict in branches
        for slug in slugs
    ]
    actual = collect_by_id(
        judge_urls(pages(spark, unlabelled + labelled)), "template", "verdict"
    )
    assert [actual[i][1] for i in range(4)] == ["block", "allow"] * 2
    assert (
        actual[0][0] == "/a/b/c/d/e/bad/*"
        and actual[2][0] == "/a/b/c/d/e/*" + "/f" * 1999 + "/bad/*"
    )


def test_handles_duplicate_rows_tied_rules_and_empty_input(spark):
    page_df = pages(spark, [("http://a.test/", None)])
    verdicts_df = judge_urls(
        page_df.union(page_df), [Rule("block", "a.test"), Rule("allow", "a.test")]
    )
    assert [row["verdict"] for row in verdicts_df.collect()] == ["block"] * 2
    assert judge_urls(pages(spark, [])).count() == 0


def test_job_applies_rules_and_blocks_unwanted_hosts(spark, samples):
    actual = collect_by_id(
        jobs.url_verdicts(spark, str(samples / "sf0.1")), "rule", "verdict"
    )
    rules = {
        "example.net/en/": "allow",
        "example.com/de/": "block",
        "org/fr/": "allow",
        "net/": "block",
    }
    blocked_by_label = {True: [], False: []}
    for page in read_sample_rows(samples / "sf0.1", "pages"):
        rule, verdict = actual[page["page_id"]]
        assert rule == next((name for name in rules if f".{name}" in page["url"]), None)
        if rule:
            assert verdict == rules[rule]
        else:
            blocked_by_label[
                bool(re.search(jobs.BLOCKED_KEYWORDS_PATTERN, page["url"]))
            ].append(verdict == "block")
    assert (
        sum(blocked_by_label[True]) > len(blocked_by_label[True]) / 2
        and sum(blocked_by_label[False]) < len(blocked_by_label[False]) / 50
    )
