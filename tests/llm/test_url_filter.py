"""Test site rules and the URL term blocklist. All URLs are synthetic test data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests.builders import make_df
from tests.comparison import assert_same_table, collect_sorted_rows, run_sql
from tests.llm.corpus import with_conflicting_columns
from zonewatt.llm import queries
from zonewatt.llm.url_filter import (
    DEFAULT_TERM_BLOCKLIST,
    SiteRule,
    TermBlocklist,
    classify_urls,
)

# Maps each URL to its expected host, path, rule and verdict.
CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.com/en/porn": ("", "", None, "block"),
    "HTTP://WWW.Example.COM/en/a?b#c": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.b.example.com/en/": (
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://notexample.com/en/porn": ("notexample.com", "/en/porn", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "http://ÉX.net/fr/a\nb": ("Éx.net", "/fr/a\nb", "net/fr/", "block"),
    "http://internet/es/": ("internet", "/es/", None, "allow"),
    "http://essex.org/sex-education/sex": (
        "essex.org",
        "/sex-education/sex",
        None,
        "allow",
    ),
    "http://a.org/casino?q=Poker": ("a.org", "/casino", None, "block"),
    "http://a.org/free-live-music": ("a.org", "/free-live-music", None, "allow"),
    "http://livesexcams.org": ("livesexcams.org", "", None, "block"),
    "http://a.org/%70orn2": ("a.org", "/%70orn2", None, "block"),
    "http://a.org/?" + "x=1&" * 50_000 + "warez": ("a.org", "/", None, "block"),
}


def test_site_rules_take_precedence_over_term_blocklist(spark):
    pages = make_df(spark, "url string", [(url,) for url in [*CASES, *CASES]])
    classified_df = classify_urls(
        with_conflicting_columns(pages, "host", "verdict", "soft_terms"),
        queries.SITE_RULES,
    )
    actual = collect_sorted_rows(
        classified_df, "url", "host", "path", "rule", "verdict"
    )
    assert len(actual) == 2 * len(CASES)
    assert {row[0]: row[1:] for row in actual} == CASES


def test_equal_length_rules_prefer_longer_host_then_block(spark):
    rules = [
        ("block", "org", "/ab"),
        ("allow", "a.org", "/"),
        ("allow", "b"),
        ("block", "b"),
    ]
    pages = make_df(spark, "url string", [("x://a.org/ab",), ("x://b",)])
    classified_df = classify_urls(
        pages, [SiteRule(*rule) for rule in rules], TermBlocklist(frozenset(), {})
    )
    assert collect_sorted_rows(classified_df, "rule", "verdict") == [
        ("a.org/", "allow"),
        ("b", "block"),
    ]


@settings(deadline=None)
@given(
    st.sets(st.text("ab", min_size=1, max_size=3), min_size=1),
    st.text("ab/", max_size=14),
)
def test_automaton_matches_brute_force_segmentation(terms, url):
    def can_segment(text):
        suffixes = (text[len(term) :] for term in terms if text.startswith(term))
        return not text or any(map(can_segment, suffixes))

    expected = [
        term
        for word in url.split("/")
        for start in range(len(word))
        for term in terms
        if word.startswith(term, start)
        and can_segment(word[:start])
        and can_segment(word[start + len(term) :])
    ]
    assert sorted(TermBlocklist(frozenset(terms), {}).find(url)) == sorted(expected)


def test_two_word_term_matches_any_separator():
    assert DEFAULT_TERM_BLOCKLIST.hits("a.org/Payday_Loans")["strict_terms"] == [
        "payday-loans"
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert classify_urls(no_docs.withColumnRenamed("text", "url")).collect() == []


def test_rejects_unknown_verdict(no_docs):
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(no_docs, [SiteRule("deny", "com")])


def test_site_rule_verdicts_match_reference_sql(spark, small_tables):
    classified_df = queries.url_verdicts(spark, small_tables)
    rule_verdict = when(col("rule").isNotNull(), col("verdict")).alias("verdict")
    assert_same_table(
        classified_df.select("page_id", "host", "path", "rule", rule_verdict).toArrow(),
        run_sql(queries.SITE_RULE_VERDICTS_SQL, small_tables),
    )
