"""Rule-based URL filtering, with blocks propagated through redirects and canonical links.

A blocked page is often reachable under other URLs. Redirects and canonical links group these
aliases into connected components. Blocking any URL blocks its entire component, except for URLs
that a rule explicitly allows.

Small rule lists are compiled into a single expression. Published blocklists with millions of
entries are passed as a DataFrame instead and matched by joining on domains and path prefixes.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.execution import (
    MeasuredCheckpoint,
    CheckpointScope,
    checkpoint_with_metrics,
    eager_shuffle_cleanup,
)
from millrace.functions.columns import let, named
from millrace.llm.components import connected_components
from millrace.operators.joins import aggregate_for_skew_join

# Captures the host, path and query after the first "://".
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Also matches comments and scripts so that tags inside them are skipped.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+))"
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule's identifier in the output: its lowercase host followed by its path."""
        return self.host.lower() + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the host and path. The host must be lowercase."""
        in_domain = F.concat(F.lit("."), host).endswith(f".{self.host.lower()}")
        return in_domain & path.startswith(self.path)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame,
    links: DataFrame,
    *,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` to every row.

    ``rules`` is a list, or a DataFrame of any size with the ``UrlRule`` fields as columns. In a
    DataFrame, a null path defaults to ``/``, and a missing host or a verdict other than allow or
    block raises an error.

    ``links`` has two columns holding pairs of alias URLs: crawler redirects, the output of
    ``extract_alias_links``, or both. These URLs do not have to appear in ``pages``.

    The longest matching rule takes precedence, and allow wins ties. A URL with no matching rule is
    blocked if any of its aliases is blocked, and allowed otherwise. ``blocked_alias`` holds the
    first such alias. Alias matching ignores the scheme, user info, default port and fragment.

    Existing columns with the same names are overwritten. A URL that is null or has no ``://`` gets
    an empty host and path, no rule and no aliases. URLs are never truncated, duplicate rows get
    the same result, and empty input produces empty output.
    """
    matcher = _RuleTable(rules) if isinstance(rules, DataFrame) else _RuleList(rules)
    blocked = _find_blocked_aliases(links, matcher).for_join()
    normalized_url = _normalize_url(F.col("url"))
    df = pages.select(
        F.struct(*map(named, pages.columns)).alias("page"), named(url).alias("url")
    )
    with_rules = matcher.decide(df, own=F.col("url"), by_address=normalized_url)
    joined = with_rules.join(blocked, normalized_url == blocked.node, "left")

    host, path = _parse_host_and_path(F.col("url"))
    blocked_alias = F.coalesce(
        "blocked_alias", _address_if_blocked(normalized_url, "by_address")
    )
    with_aliases = joined.select("page", "url", "own", blocked_alias.alias("alias"))
    alias_verdict = F.when(F.isnull("alias"), "allow").otherwise("block")
    page = (
        F.col("page")
        .withField("host", host)
        .withField("path", path)
        .withField("rule", F.col("own.rule"))
        .withField("verdict", F.coalesce("own.verdict", alias_verdict))
        .withField("blocked_alias", F.when(F.isnull("own"), F.col("alias")))
    )
    return with_aliases.select(page.alias("page")).select("page.*")


def extract_alias_links(
    pages: DataFrame, *, url: str = "url", html: str = "html"
) -> DataFrame:
    """Extract the ``source`` and ``target`` of each canonical link and meta refresh redirect.

    Relative targets are resolved against the page's URL. Null HTML produces no links.
    """
    tags = F.array_remove(
        F.regexp_extract_all(named(html), F.lit(_HEAD_TAG_PATTERN), 1), ""
    )
    page_tags = pages.select(named(url).alias("source"), F.explode(tags).alias("tag"))
    tag = F.col("tag")
    redirect = F.regexp_extract(
        _extract_attribute(tag, "content"), r"""(?i)url\s*=\s*['"]?([^'"]*)""", 1
    )
    is_canonical = F.lower(_extract_attribute(tag, "rel")) == "canonical"
    is_redirect = F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
    reference = F.when(is_canonical, _extract_attribute(tag, "href")).when(
        is_redirect, redirect
    )
    references = page_tags.select(
        "source", F.trim(F.regexp_replace(reference, "&amp;", "&")).alias("to")
    )
    target = _resolve_url(F.col("source"), F.col("to")).alias("target")
    return references.filter("to != ''").select("source", target)


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|\S*)""", 1)
    return F.regexp_replace(value, """^["']""", "")


def _resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base`` to an absolute URL (RFC 3986, section 5)."""

    def prepend_base(prefix_pattern: str) -> Column:
        return F.concat(F.regexp_extract(base, prefix_pattern, 0), reference)

    origin_pattern = "^[^/]*//[^/?#]*"
    base_dir = F.regexp_extract(F.regexp_extract(base, _URL_PATTERN, 2), "^/(.*/)", 1)
    return (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), prepend_base("^[^/]*"))
        .when(reference.startswith("/"), prepend_base(origin_pattern))
        .when(reference.startswith("?"), prepend_base("^[^?#]*"))
        .when(reference.startswith("#"), prepend_base("^[^#]*"))
        .otherwise(
            F.concat(
                F.regexp_extract(base, origin_pattern, 0),
                F.lit("/"),
                base_dir,
                reference,
            )
        )
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _normalize_url(url: Column) -> Column:
    """Normalize a URL so that equivalent forms compare equal. Return null if it has no host."""

    def resolve_segment(segments: Column, segment: Column) -> Column:
        parent = F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0)))
        appended = F.when(segment == ".", segments).otherwise(
            F.array_append(segments, segment)
        )
        return F.when(segment == "..", parent).otherwise(appended)

    host, path = _parse_host_and_path(url)
    authority = F.regexp_replace(host, r"^.*@|\.?(:(80|443))?$", "")
    relative_path = F.substr(path, F.lit(2))
    resolved_segments = F.aggregate(
        F.split(relative_path, "/"), F.array().cast("array<string>"), resolve_segment
    )
    normalized_path = F.when(
        path.contains("/."), F.array_join(resolved_segments, "/")
    ).otherwise(relative_path)
    query = F.regexp_extract(url, _URL_PATTERN, 3)
    return F.when(
        host != "",
        F.concat(F.lit("https://"), authority, F.lit("/"), normalized_path, query),
    )


class _RuleList:
    """Matches URLs by evaluating the rules in order on each row, without a shuffle."""

    def __init__(self, rules: Sequence[UrlRule]):
        self._rules = rules

    def decide(self, df: DataFrame, **urls: Column) -> DataFrame:
        """Add a ``rule`` and ``verdict`` struct for each named URL, or null if no rule matches."""
        decisions = {name: _match_rule(url, self._rules) for name, url in urls.items()}
        return df.withColumns(decisions)


class _RuleTable:
    """Matches URLs using joins, so the cost per URL does not grow with the number of rules.

    For each of a URL's domain suffixes, look up the path lengths that have rules, then join on the
    URL's path prefixes of those lengths. A host's rules are never collected, regardless of count.
    """

    def __init__(self, rules: DataFrame):
        path = F.coalesce("path", F.lit("/")).alias("path")
        normalized = rules.select(
            "verdict", F.lower("host").alias("host"), path
        ).distinct()
        is_valid = F.col("verdict").isin("allow", "block") & (F.col("host") != "")
        self._rules = checkpoint_with_metrics(normalized, valid=F.count_if(is_valid))
        if invalid_count := self._rules.count - self._rules.figures["valid"]:
            raise ValueError(
                f"{invalid_count} URL rules lack a host or a verdict of allow or block"
            )
        lengths = self._rules.rows.select("host", F.length("path").alias("length"))
        self._lengths = checkpoint_with_metrics(lengths.distinct())

    def decide(self, df: DataFrame, **urls: Column) -> DataFrame:
        """Add a ``rule`` and ``verdict`` struct for each named URL, or null if no rule matches."""
        lookup_urls = df.select(
            F.explode(F.array_distinct(F.array(*urls.values()))).alias("asked")
        )
        decisions = checkpoint_with_metrics(self._decisions(lookup_urls))
        for name, url in urls.items():
            matches = decisions.for_join().toDF("asked", name)
            df = df.join(matches, url == F.col("asked"), "left").drop("asked")
        return df

    def _decisions(self, urls: DataFrame) -> DataFrame:
        host, path = _parse_host_and_path(F.col("asked"))
        parsed = urls.select("asked", host.alias("host"), path.alias("path"))
        depths = F.sequence(F.lit(1), F.size(F.split("host", r"\.")))
        domains = parsed.withColumn("depth", F.explode(depths)).withColumn(
            "host", F.expr("substring_index(host, '.', -depth)")
        )
        candidates = domains.join(self._lengths.for_join(), "host")
        prefixes = candidates.select(
            "asked", "host", F.left("path", "length").alias("path")
        )
        matches = prefixes.join(self._rules.for_join(), ["host", "path"])
        rule = F.concat("host", "path")
        rank = F.struct(-F.length(rule), "verdict", rule)
        return matches.groupBy("asked").agg(
            F.min_by(F.struct(rule.alias("rule"), "verdict"), rank)
        )


def _match_rule(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the highest-priority matching rule, or null."""
    ranked = sorted(rules, key=lambda rule: (-len(rule.name), rule.verdict, rule.name))

    def find_first_match(parts: Column) -> Column:
        matches = (
            F.when(
                rule.fits(parts[0], parts[1]),
                F.struct(
                    F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
                ),
            )
            for rule in ranked
        )
        return F.coalesce(
            *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
        )

    return let(F.array(*_parse_host_and_path(url)), find_first_match)


def _address_if_blocked(url: Column, decision_col: str) -> Column:
    return F.when(F.col(decision_col)["verdict"] == "block", url)


def _find_blocked_aliases(
    links: DataFrame, matcher: _RuleList | _RuleTable
) -> MeasuredCheckpoint:
    """Map each URL (``node``) in a component with blocked URLs to the first blocked one."""
    endpoints = [_normalize_url(named(name)) for name in links.columns]
    with eager_shuffle_cleanup(links.sparkSession), CheckpointScope(
        links.sparkSession
    ) as scope:
        nodes = connected_components(links.select(*endpoints), scope).rows
        with_rules = matcher.decide(nodes, own=F.col("node"))
        first_blocked = F.min(_address_if_blocked(F.col("node"), "own")).alias(
            "blocked_alias"
        )
        blocked = aggregate_for_skew_join(
            with_rules, ["component"], first_blocked
        ).filter("blocked_alias IS NOT NULL")
        return checkpoint_with_metrics(
            nodes.join(blocked, "component").select("node", "blocked_alias")
        )
