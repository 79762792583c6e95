"""Tests for URL filter rules and alias resolution. All URLs and pages are synthetic."""

import re

from pyspark.sql.functions import lit

from bronzemill.llm import judge_urls, queries, rule_table
from tests.support import assert_rows_equal, get_query_plan, run_duckdb

PAGES_SCHEMA = "url string, html string"
EXPECTED_ACTIONS = dict.fromkeys(queries.ALLOWED_URLS, "allow") | dict.fromkeys(
    queries.BLOCKED_URLS, "block"
)


def expected_rule_result(url):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )

    def matches_url(rule):
        domain, _, prefix = rule.partition("/")
        return f".{host}".endswith(f".{domain}") and path.startswith(f"/{prefix}")

    rule = max(filter(matches_url, EXPECTED_ACTIONS), key=len, default=None)
    return host, path, rule, EXPECTED_ACTIONS.get(rule, "allow")


def canonical_link_html(target_url):
    return f'<head><LINK href="{target_url}" rel=canonical></head>'


def test_applies_longest_matching_rule_including_edge_case_urls(spark, frame):
    urls = [
        None,
        None,
        "",
        "example.org/es/",
        "://",
        "x:///es/",
        "http://bare.org",
        "http://org/",
        "http://notorg/",
    ]
    urls += [
        "HTTP://É.Example.ORG/es/x?a#b",
        "http://example.org/ES/",
        "http://badexample.org/es/",
    ]
    urls += ["http://a.example.org/en/12"] * 2 + [
        "http://port.com:80/de/",
        "http://q.com?/de/",
        "a?b=c://x.com/de/\n",
    ]
    urls += [f"http://{'a.' * 5000}com/de/{'b' * 50_000}"]
    pages_df = frame(PAGES_SCHEMA, [(url, None) for url in urls]).withColumns(
        {"key": lit("mine"), "rule": lit(1)}
    )
    result_df = judge_urls(
        pages_df, rule_table(spark, queries.ALLOWED_URLS, queries.BLOCKED_URLS)
    )
    assert_rows_equal(
        result_df.select("host", "path", "rule", "verdict", "key"),
        [(*expected_rule_result(url), "mine") for url in urls],
    )


def test_block_rule_propagates_to_aliases_unless_one_is_allowlisted(spark, frame):
    meta_refresh = "<meta content='0; URL=//hop.net/a/c' http-equiv=Refresh>"
    cases = [
        ("https://hop.net/a/b/start", canonical_link_html("../c"), "block", "bad.net/"),
        (
            "https://hop.net/a/c",
            "x" * 200_000 + canonical_link_html("http://bad.net/never-crawled"),
            "block",
            "bad.net/",
        ),
        ("http://www.hop.net:80/a/c/?utm_source=x#top", None, "block", "bad.net/"),
        ("https://hop.net/a/c?page=2", "", "allow", None),
        ("https://hop.net/rooted", canonical_link_html("/a/./c"), "block", "bad.net/"),
        ("https://refresh.net/", meta_refresh, "block", "bad.net/"),
        ("https://short.net/1", None, "block", "bad.net/"),
        (
            "https://quiet.net/",
            f"<!-- {meta_refresh} --><script>{meta_refresh}</script>",
            "allow",
            None,
        ),
        (
            "https://bad.net/thief",
            canonical_link_html("https://good.net/story"),
            "block",
            None,
        ),
        (
            "https://mirror.net/story",
            canonical_link_html("https://bad.net/thief"),
            "allow",
            "good.net/",
        ),
        ("https://both.net/", None, "allow", None),
    ]
    rules_df = rule_table(
        spark, allow=["good.net/", "both.net/"], block=["bad.net/", "both.net/"]
    )
    redirects_df = frame(
        "url string, target string",
        [("https://short.net/1", "https://refresh.net"), (None, None)],
    )
    result_df = judge_urls(
        frame(PAGES_SCHEMA, [case[:2] for case in cases]), rules_df, redirects_df
    )
    assert_rows_equal(
        result_df.select("url", "verdict", "alias_rule"),
        [(url, *expected) for url, _, *expected in cases],
    )


def test_empty_pages_and_rules_return_no_rows(spark, frame):
    assert judge_urls(frame(PAGES_SCHEMA), rule_table(spark)).collect() == []


def test_sample_report_matches_reference_without_python_udfs(spark, sample_dir):
    pages = run_duckdb(sample_dir, "SELECT page_id, url FROM pages")[1]
    report_df = queries.url_filter_report(spark, sample_dir).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert_rows_equal(
        report_df, [(page_id, *expected_rule_result(url)) for page_id, url in pages]
    )
    assert "Python" not in get_query_plan(report_df)
