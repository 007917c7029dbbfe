"""Tests for the URL filter. The URLs are synthetic."""

from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import queries, url_filter
from riskloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    GlobAutomaton,
    Rule,
    classify_urls,
    site_rule,
    suspect_host_rules,
)
from tests.llm.brute_force import glob_matches
from tests.llm.corpus import assert_rows_equal, table
from tests.support import physical_plan, collect_sorted_tuples

PAGE_SCHEMA = "page_id long, url string"
GLOBS = st.lists(
    st.sampled_from(["a", "b", "/", "é", "*", "**", "?", "\\*", "\\?"]), max_size=7
).map("".join)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(GLOBS, max_size=40),
    st.lists(st.text("ab/é*?x😀", max_size=8), max_size=20),
    st.integers(0, 130),
)
def test_automaton_finds_first_match_across_machine_word_boundaries(
    globs, texts, padding
):
    globs = ["z" * padding, *globs]
    expected = [
        next((i for i, glob in enumerate(globs) if glob_matches(glob, text)), -1)
        for text in texts
    ]
    assert GlobAutomaton(globs).first_match(texts).tolist() == expected


def test_site_rules_match_subdomains_and_prefer_longest_match(spark):
    long_path = "/es/" + "x" * 20_000
    cases = [
        (
            "https://WWW.Example.com/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "https://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("https://example.com?/en/", "example.com", "", None, ALLOW),
        ("https://a.org/x.net/es/", "a.org", "/x.net/es/", None, ALLOW),
        ("x://net/fr/://b.com/\n", "net", "/fr/://b.com/\n", "net/fr/", BLOCK),
        (f"http://É.net{long_path}", "É.net", long_path, "net/es/", BLOCK),
        ("http://big-casino.org", "big-casino.org", "", "*casino*", BLOCK),
        ("http://big-casino.com/", "big-casino.com", "/", "com/", ALLOW),
        ("http://news.org/casino", "news.org", "/casino", None, ALLOW),
        *[(url, "", "", None, ALLOW) for url in (None, None, "", "example.com/en/")],
    ]
    classified_df = classify_urls(
        table(spark, [(None, case[0]) for case in cases], PAGE_SCHEMA),
        [*suspect_host_rules(), *queries.SITE_RULES],
    )
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases
    )
    assert "Exchange" not in physical_plan(classified_df)


def test_tie_breaking_default_verdict_and_literal_wildcards(spark):
    pages_df = table(
        spark, enumerate(["http://a.b/*", "http://a.b/x", "http://c.d/"]), PAGE_SCHEMA
    )
    rules = [
        Rule("first", ".a.?/*", ALLOW),
        Rule("second", "**x", BLOCK),
        site_rule(BLOCK, "A.b", "/*"),
    ]
    classified_df = classify_urls(pages_df, rules, default=BLOCK)
    assert collect_sorted_tuples(classified_df, "page_id", "rule", "verdict") == [
        (0, "A.b/*", BLOCK),
        (1, "first", ALLOW),
        (2, None, BLOCK),
    ]


def test_handles_empty_input_and_empty_rules(spark):
    assert (
        classify_urls(table(spark, [], PAGE_SCHEMA), queries.SITE_RULES).collect() == []
    )
    assert collect_sorted_tuples(
        classify_urls(table(spark, [(1, "http://a/")], PAGE_SCHEMA), []),
        "rule",
        "verdict",
    ) == [(None, ALLOW)]


def test_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="verdict"):
        Rule("typo", "**", "deny")


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(
            st.sampled_from([".a", ".b", ".a.b/", "/", "*", "**", "?", "\\."]),
            max_size=4,
        ).map("".join)
    ),
    st.lists(
        st.lists(st.sampled_from([".a", ".b", ".a.b/", "/", "."]), max_size=4).map(
            "".join
        ),
        max_size=30,
    ),
)
def test_grouping_globs_by_site_preserves_matches(globs, urls):
    expected = [
        next((i for i, glob in enumerate(globs) if glob_matches(glob, url)), len(globs))
        for url in urls
    ]
    with mock.patch.object(url_filter, "AUTOMATON_CHARS", 8):
        assert url_filter.GlobSet(globs).first_match(urls).tolist() == expected


def test_large_rule_set_prefers_longest_match_across_passes(spark):
    rules = [site_rule(BLOCK, f"site{i}.org", "/") for i in range(400_000)]
    rules += [site_rule(ALLOW, "www.site7.org", "/en/"), site_rule(ALLOW, "org", "/")]
    cases = [
        ("http://www.site7.org/en/a", "www.site7.org/en/", ALLOW),
        ("http://www.site7.org/de/a", "site7.org/", BLOCK),
        ("http://site399999.org/", "site399999.org/", BLOCK),
        ("http://site400000.org/", "org/", ALLOW),
        ("http://site7.com/", None, ALLOW),
    ]
    classified_df = classify_urls(
        table(spark, [(1, case[0]) for case in cases], PAGE_SCHEMA), rules
    )
    assert_rows_equal(classified_df.select("url", "rule", "verdict"), cases)
