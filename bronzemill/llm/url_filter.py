"""URL allowlist and blocklist filtering, with rules propagated to a page's aliases.

Redirects and canonical links form a graph of URLs that refer to the same page. A block on one URL
propagates to the other URLs in its connected component.
Implemented entirely with built-in Spark functions.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    greatest,
    inline,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from bronzemill.llm.components import connected_components
from bronzemill.llm.expressions import let, extract_matches
from bronzemill.llm.frames import checkpoint_to_storage, aggregate_by_key, enrich_by_key

ALLOW, BLOCK = "allow", "block"

_COMMENT_OR_SCRIPT_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script\s*>|\z))"
)
_CANONICAL_LINK_PATTERN = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*\shref\s*=\s*["']?\s*([^"'\s>]+)"""
_META_REFRESH_PATTERN = r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""
# Tracking query parameters, which do not affect page identity.
_TRACKING_PARAM_PATTERN = r"^(?:utm_\w*|gclid|fbclid|msclkid)(?:=|$)"


def rule_table(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Rules such as ``example.org/es/`` as the table that ``judge_urls`` takes."""
    rows = [
        struct(lit(host), lit(slash + path), lit(verdict))
        for verdict, rules in ((ALLOW, allow), (BLOCK, block))
        for host, slash, path in (rule.partition("/") for rule in rules)
    ]
    rules = array(*rows).cast("array<struct<host:string,path:string,verdict:string>>")
    return spark.range(1, numPartitions=1).select(inline(rules))


def judge_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page's ``url`` as allowed or blocked using ``rules`` (``host``, ``path``, ``verdict``).

    A rule matches its host and all subdomains by path prefix. The longest match takes precedence,
    with ties resolved in favour of allow. An unmatched page is blocked if one of its aliases is
    explicitly blocked and none is explicitly allowed. Aliases come from canonical links and meta
    refreshes in ``html`` and from ``redirects`` (``url``, ``target``), and need not have been crawled.
    URLs that differ only in scheme, ``www.``, default port, trailing slash, tracking parameters or
    fragment are also aliases.

    Adds ``host``, ``path``, ``rule`` (null if none matches), ``verdict``, ``alias_group`` (the minimum
    normalised URL among the aliases) and ``alias_rule`` (the rule inherited from an alias, if any).

    A URL that is null or lacks ``://`` has an empty host and path, no aliases, and is allowed. Null
    HTML has no links, and long HTML is not truncated. A rule without a path matches every path, and one
    without a host or verdict is ignored. Pages with the same URL get the same verdict. Empty input
    returns no rows. Existing columns with the same names as the added columns are overwritten.
    """
    url = coalesce(col("url"), lit(""))
    links = pages.select(
        url.alias("url"),
        explode_outer(_extract_link_targets(col("html"))).alias("target"),
    )
    if redirects is not None:
        links = links.unionByName(redirects.select(url.alias("url"), "target"))
    links = checkpoint_to_storage(
        links.withColumn("target", _resolve_link(col("url"), col("target")))
    )

    urls = links.select(
        explode(array_compact(array("url", "target"))).alias("url")
    ).distinct()
    edges = links.where(col("target").isNotNull()).select(
        _normalize_url(col("url")), _normalize_url(col("target"))
    )
    components = connected_components(edges.toDF("page", "target"))
    urls_with_rules = checkpoint_to_storage(
        urls.join(_find_best_matching_rules(urls, rules), "url", "left")
        .withColumn("node", _normalize_url(col("url")))
        .join(components, "node", "left")
        .select(
            "url", "rule", "allowed", coalesce("component", "node").alias("alias_group")
        )
    )
    matched_urls = urls_with_rules.where(col("rule").isNotNull())
    group_verdicts = aggregate_by_key(
        matched_urls, "alias_group", F.max(struct("allowed", "rule")).alias("inherited")
    )
    url_verdicts = urls_with_rules.join(
        group_verdicts, "alias_group", "left"
    ).withColumnRenamed("url", "key")

    def build_output_columns(match: Column) -> dict[str, Column]:
        is_allowed = coalesce(
            match["allowed"], match["inherited"]["allowed"], lit(True)
        )
        return {
            "host": _extract_host(url),
            "path": _path(url),
            "rule": match["rule"],
            "verdict": when(is_allowed, ALLOW).otherwise(BLOCK),
            "alias_group": match["alias_group"],
            "alias_rule": when(match["rule"].isNull(), match["inherited"]["rule"]),
        }

    return enrich_by_key(pages, url, url_verdicts, build_output_columns)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_host(url: Column) -> Column:
    return _ascii_lower(regexp_extract(url, r"://([^/?#]*)", 1))


def _path(url: Column) -> Column:
    return regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)


def _normalize_url(url: Column) -> Column:
    """Strip URL components that do not affect page identity. Return null if there is no host."""
    host = regexp_replace(
        _extract_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
    )
    parameters = split(regexp_extract(url, r"://[^?#]*\??([^#]*)", 1), "&")
    non_tracking_params = F.filter(
        parameters,
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(non_tracking_params, "&"), lit(""))
    host_and_path = concat(host, regexp_replace(_path(url), r"/\z", ""))
    return when(host != "", concat_ws("?", host_and_path, query))


def _extract_link_targets(html: Column) -> Column:
    def extract_targets(markup: Column) -> Column:
        targets = concat(
            extract_matches(markup, _CANONICAL_LINK_PATTERN, 1),
            extract_matches(markup, _META_REFRESH_PATTERN, 1),
        )
        return transform(
            targets, lambda target: replace(target, lit("&amp;"), lit("&"))
        )

    return let(regexp_replace(html, _COMMENT_OR_SCRIPT_PATTERN, ""), extract_targets)


def _resolve_link(base_url: Column, link: Column) -> Column:
    """Resolve a link to an absolute URL. Return null if it does not point to another web page."""
    origin = regexp_extract(base_url, r"(?s)^.*?://[^/?#]*", 0)
    link_path, query_and_fragment = regexp_extract(link, r"^[^?#]*", 0), regexp_extract(
        link, r"(?s)[?#].*", 0
    )
    base_dir = regexp_extract(
        concat(lit("/"), substring(_path(base_url), 2, 2**31 - 1)), r"(?s)^.*/", 0
    )
    merged_path = when(link_path == "", _path(base_url)).otherwise(
        concat(base_dir, link_path)
    )
    path = when(link.startswith("/"), link_path).otherwise(merged_path)
    return (
        when(link.rlike(r"^[A-Za-z][\w+.-]*://"), link)
        .when(link.startswith("//"), concat(lit("https:"), link))
        .when(
            (origin != "") & ~link.rlike(r"^(?:#|[A-Za-z][\w+.-]*:|\z)"),
            concat(origin, _remove_dot_segments(path), query_and_fragment),
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    return array_join(
        aggregate(split(path, "/"), array().cast("array<string>"), apply_segment), "/"
    )


def _find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``rule`` and ``allowed`` for each matched URL, using an equi-join on host suffixes."""
    valid_rules = rules.where(
        (col("host") != "") & col("verdict").isin(ALLOW, BLOCK)
    ).select(
        _ascii_lower(col("host")).alias("suffix"),
        coalesce("path", lit("")).alias("prefix"),
        (col("verdict") == ALLOW).alias("allowed"),
    )
    max_labels = valid_rules.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1

    def get_host_suffixes(host: Column) -> Column:
        label_counts = sequence(lit(1), lit(max_labels))
        return transform(
            label_counts, lambda n: call_function("substring_index", host, lit("."), -n)
        )

    url = col("url")
    rule = concat("suffix", "prefix")
    urls_by_suffix = urls.withColumn(
        "suffix", explode(array_distinct(let(_extract_host(url), get_host_suffixes)))
    )
    matches = urls_by_suffix.join(valid_rules, "suffix").where(
        _path(url).startswith(col("prefix"))
    )
    best_match = F.max(struct(length(rule), "allowed", rule.alias("rule")))
    return matches.groupBy("url").agg(
        best_match["rule"].alias("rule"), best_match["allowed"].alias("allowed")
    )
