"""Tests for URL rules and block propagation across aliases. All URLs are synthetic."""

import random
from dataclasses import astuple
from itertools import pairwise
from urllib.parse import urljoin, urlsplit

import pytest

from millrace.llm.jobs import URL_RULES
from millrace.llm.url_filter import UrlRule, extract_alias_links, filter_urls
from tests.llm.texts import find_connected_components, with_conflicting_columns
from tests.support import assert_rows_equal

LINKS_SCHEMA = "source string, target string"
RULES_SCHEMA = "verdict string, host string, path string"


@pytest.fixture(params=["list", "table"])
def given(request, frame):
    """Return a function that converts rules to the input type under test: list or DataFrame."""
    return (
        list
        if request.param == "list"
        else lambda rules: frame(RULES_SCHEMA, *map(astuple, rules))
    )


def test_longest_matching_rule_takes_precedence(frame, given):
    long_path = "/de/" + "x/" * 100_000
    expected = [
        (
            "https://WWW.Example.ORG/es/1?a#b",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/15",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://myexample.org/es/1", "myexample.org", "/es/1", "org/", "allow"),
        ("http://example.org?x=/es/", "example.org", "", None, "allow"),
        ("http://Ä.com/DE/", "Ä.com", "/DE/", None, "allow"),
        ("http://a.com:443/de/", "a.com:443", "/de/", None, "block"),
        ("http://a.com/fr/?to=http://b.com/de/", "a.com", "/fr/", "com/fr/", "allow"),
        (f"x://a.com{long_path}", "a.com", long_path, "com/de/", "block"),
        ("a.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        frame("url string", *(row[:1] for row in expected)), "host", "node", "page"
    )
    result_df = filter_urls(pages_df, given(URL_RULES), frame(LINKS_SCHEMA))
    assert_rows_equal(
        result_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert_rows_equal(result_df.select("node", "page").distinct(), [("node", "page")])


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(frame, given):
    rules = [
        UrlRule("block", "bad.net"),
        UrlRule("block", "good.net"),
        UrlRule("allow", "good.net"),
    ]
    pages_df = frame(
        "page_id int, url string, html string",
        (1, "http://a.net/x/1", '<link rel="canonical" href="../2">'),
        (
            2,
            "https://A.net/2#top",
            "<meta http-equiv=refresh content='0; URL=//hop.net'>",
        ),
        (3, "http://good.net/", '<link href="http://a.net/2" rel=canonical>'),
        (
            4,
            "http://a.net/2?other",
            '<!-- <link rel="canonical" href="http://bad.net/"> -->',
        ),
        (5, "http://b.net/", '<link rel="canonical" href="http://c.net/">'),
        (6, None, '<link rel="canonical" href="http://bad.net/z">'),
    )
    redirects_df = frame(
        LINKS_SCHEMA, ("http://hop.net/", "http://bad.net/z"), (None, "http://b.net/")
    )
    result_df = filter_urls(
        pages_df, given(rules), extract_alias_links(pages_df).union(redirects_df)
    )
    blocked = [(page_id, "block", "https://bad.net/z") for page_id in (1, 2)]
    allowed = [(page_id, "allow", None) for page_id in (3, 4, 5, 6)]
    assert_rows_equal(
        result_df.select("page_id", "verdict", "blocked_alias"), blocked + allowed
    )


def compute_expected_verdicts(
    urls: list[str], rules: list[UrlRule], links: list[tuple]
) -> list[tuple]:
    def match_rule(url: str) -> UrlRule | None:
        parts = urlsplit(url)
        matches = [
            rule
            for rule in rules
            if f".{parts.netloc}".endswith(f".{rule.host}")
            and parts.path.startswith(rule.path)
        ]
        return min(
            matches, key=lambda rule: (-len(rule.name), rule.verdict), default=None
        )

    component_by_url = find_connected_components(urls, links)
    first_blocked = {}
    for url in sorted(urls):
        if match_rule(url) and match_rule(url).verdict == "block":
            first_blocked.setdefault(component_by_url[url], url)

    def classify_url(url: str) -> tuple:
        if rule := match_rule(url):
            return url, rule.name, rule.verdict, None
        alias = first_blocked.get(component_by_url[url])
        return url, None, "block" if alias else "allow", alias

    return list(map(classify_url, urls))


def test_verdicts_match_reference_on_chain_cycle_and_star_graphs(frame, given):
    rng = random.Random(0)
    hosts = rng.choices(
        ["a.net", "b.net", "good.net", "www.bad.net"], [46, 46, 5, 3], k=5_000
    )
    urls = [f"https://{host}/{rng.choice('xyz')}/{i}" for i, host in enumerate(hosts)]
    rules = [
        UrlRule("block", "bad.net"),
        UrlRule("allow", "bad.net", "/x/"),
        UrlRule("allow", "good.net"),
        UrlRule("block", "good.net", "/z/1"),
    ]
    chain = urls[:150]
    star = urls[150:900]
    remaining_urls = urls[1_500:]
    cycles = [urls[start : start + 12] for start in range(900, 1_500, 12)]
    links = [*pairwise(chain), *((url, star[0]) for url in star)]
    links += [link for cycle in cycles for link in pairwise([*cycle, cycle[0]])]
    links += [tuple(rng.choices(remaining_urls, k=2)) for _ in range(1_400)]
    # Every third URL has no page row and serves only as an intermediate node in the link graph.
    expected = [
        row
        for i, row in enumerate(compute_expected_verdicts(urls, rules, links))
        if i % 3
    ]
    pages_df = frame("url string", *(row[:1] for row in expected))
    result_df = filter_urls(
        pages_df, given(rules), frame(LINKS_SCHEMA, *links, *links[::9])
    )
    assert_rows_equal(
        result_df.select("url", "rule", "verdict", "blocked_alias"), expected
    )
    assert 500 < sum(alias is not None for *_, alias in expected) < 2_000


def test_link_targets_resolve_against_base_url(frame):
    hrefs = ["https://b.net/y", "//b.net/y", "/y?a=1", "y/z", "?page=2", "#part"]
    cases = [
        (base, href)
        for base in ("http://a.net/d/e?q=/1#f", "http://a.net")
        for href in hrefs
    ]
    pages_with_alias = [
        (base, f'<LINK REL="Canonical" HREF="{href}" />') for base, href in cases
    ]
    html_without_alias = [
        None,
        "",
        "<link " * 50_000,
        '<link rel="stylesheet" href="/s.css">',
    ]
    pages_df = frame(
        "url string, html string",
        *pages_with_alias,
        *(("http://a.net/", html) for html in html_without_alias),
    )
    assert_rows_equal(
        extract_alias_links(pages_df),
        [(base, urljoin(base, href)) for base, href in cases],
    )


def test_no_pages_and_no_rules(frame, given):
    assert filter_urls(frame("url string"), given([]), frame(LINKS_SCHEMA)).count() == 0


def test_skewed_rule_table_too_large_to_broadcast(spark, frame):
    ids_df = spark.range(200_000)
    domain_rules_df = ids_df.selectExpr(
        "'block'", "'Site' || id || '.net'", "string(null)"
    )
    path_rules_df = ids_df.selectExpr(
        "if(id % 2 = 0, 'block', 'allow')", "'hot.net'", "'/u/' || id"
    )
    rules_df = (
        domain_rules_df.union(path_rules_df)
        .union(path_rules_df)
        .toDF("verdict", "host", "path")
    )
    expected = [
        ("http://www.site199999.net/a", "site199999.net/", "block"),
        ("http://site200000.net/a", None, "allow"),
        ("http://hot.net/u/1234/x", "hot.net/u/1234", "block"),
        ("http://a.b.hot.net/u/12345", "hot.net/u/12345", "allow"),
        ("http://hot.net/u/", None, "allow"),
    ]
    result_df = filter_urls(
        frame("url string", *(row[:1] for row in expected)),
        rules_df,
        frame(LINKS_SCHEMA),
    )
    assert_rows_equal(result_df.select("url", "rule", "verdict"), expected)


def test_rejects_rule_table_with_invalid_rows(frame):
    rules_df = frame(
        RULES_SCHEMA,
        ("deny", "a.net", "/"),
        ("block", None, "/"),
        ("block", "a.net", None),
    )
    with pytest.raises(ValueError, match="2 URL rules"):
        filter_urls(frame("url string"), rules_df, frame(LINKS_SCHEMA))
