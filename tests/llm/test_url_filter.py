"""Tests for URL rules and learned path templates. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from moodmill.llm.url_filter import SITE_RULES, Rule, filter_urls, url_filter_query
from moodmill.plans.projection import literal_table
from tests.comparison import assert_rows, collect_rows
from tests.llm.made_up import with_conflicting_columns

LONG_PATH = "/a" * 20_000
CASES = {
    "https://WWW.Example.ORG/es/1?x#y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/19": ("example.org", "/en/19", "example.org/en/1", "block"),
    "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://example.org?u=http://a.com/de/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "://com/de/#/fr/": ("com", "/de/", "com/de/", "block"),
    "x://É.com/fr/\nx": ("É.com", "/fr/\nx", "com/fr/", "allow"),
    "http://telecom/de/": ("telecom", "/de/", None, "allow"),
    "file:///de/": ("", "/de/", None, "allow"),
    f"http://deep.test{LONG_PATH}": ("deep.test", LONG_PATH, None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_pages_df(spark, rows):
    pages_df = literal_table(spark, rows, "page_id long, url string, bad boolean")
    return with_conflicting_columns(pages_df)


def test_longest_matching_rule_takes_precedence(spark):
    rows = [(n, url, None) for n, url in enumerate(CASES)]
    rows += [rows[0], (None, *rows[1][1:])]
    result_df = filter_urls(make_pages_df(spark, rows), SITE_RULES).drop(
        "template", "purity"
    )
    assert_rows(result_df, [(n, *CASES[url]) for n, url, _ in rows])


def test_ties_resolve_to_block_and_unknown_verdict_raises(spark):
    pages_df = make_pages_df(spark, [(1, "http://a.test/bc", None)])
    tied_rules = [Rule("allow", "a.test", "/"), Rule("block", "test", "/bc")]
    assert_rows(
        filter_urls(pages_df, tied_rules).select("rule", "verdict"),
        [("test/bc", "block")],
    )
    with pytest.raises(ValueError, match="deny"):
        filter_urls(pages_df, [Rule("deny", "test", "/")])


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_template_generalisation_merging_and_purity_smoothing(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("moodmill.plans.lookup.MAX_BROADCAST_ROWS", broadcast_rows)
    groups = [
        # (URL pattern, labels, expected template, expected verdict)
        ("a.test/tag/{name}/p{n}", [True] * 19 + [False, None], "/tag/*/p*", "block"),
        ("a.test/label/{name}/p{n}", [True] * 3 + [False], "/tag/*/p*", "block"),
        ("a.test/mixed/{name}/p{n}", [True] * 11 + [False] * 8, "/mixed/*/p*", "allow"),
        ("a.test/news/{n}.html", [False] * 20 + [True], "/news/*.html", "allow"),
        ("a.test/new/0000{n}a-1b2c-4d5e", [None] * 5, "/new/*a-*b*c-*d*e", "allow"),
        ("a.test/file/12ab34c{n}-1b2c-4d5e", [None] * 5, "/file/*", "allow"),
        ("b.test/tag/{name}/p{n}", [True, None, None], "/tag/*/p*", "allow"),
        ("c.test", [True] * 9, "/", "block"),
    ]
    rows, expected = [], []
    for pattern, labels, *outcome in groups:
        for label in labels:
            page_id = len(rows)
            url = "https://" + pattern.format(n=page_id, name="x" * (page_id + 1))
            rows.append((page_id, url, label))
            expected.append((page_id, *outcome))
    result_df = filter_urls(make_pages_df(spark, rows), is_unwanted=F.col("bad"))
    assert_rows(result_df.select("page_id", "template", "verdict"), expected)
    assert_rows(result_df.where("page_id = 0").select("purity"), [(22.5 / 25.5,)])


def test_similar_branches_merge_despite_larger_dissimilar_siblings(spark):
    branches = {
        "hot": (1000, 0, "/hot/*", "block"),
        "mixed": (201, 199, "/mixed/*", "allow"),
    }
    branches |= {
        f"small-{letter}": (10, 2, "/small-j/*", "block") for letter in "abcdefghij"
    }
    rows, expected = [], []
    for name, (n_unwanted, n_wanted, *outcome) in branches.items():
        for label in [True] * n_unwanted + [False] * n_wanted:
            expected.append((len(rows), *outcome))
            rows.append((len(rows), f"https://a.test/{name}/{len(rows)}", label))
    result_df = filter_urls(make_pages_df(spark, rows), is_unwanted=F.col("bad"))
    assert_rows(result_df.select("page_id", "template", "verdict"), expected)


def test_url_filter_query_on_sample_pages(spark, large_sample_dir):
    rows = collect_rows(
        url_filter_query(spark, large_sample_dir), "host", "rule", "verdict"
    )
    learned_verdicts = {(host, verdict) for host, rule, verdict in rows if rule is None}
    assert len(rows) == 2500 and {verdict for _, verdict in learned_verdicts} == {
        "allow",
        "block",
    }
    assert all("-" in host for host, verdict in learned_verdicts if verdict == "block")


def test_empty_input(spark):
    assert filter_urls(make_pages_df(spark, []), SITE_RULES).isEmpty()
