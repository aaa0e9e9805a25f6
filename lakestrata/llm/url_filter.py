"""URL filter with redirect equivalence.

Rules allow or block a host with all its subdomains, from a path on; the longest
fitting rule decides.  A URL that no rule fits shares the fate of its aliases: URLs
joined by redirects, canonical links or differing only in what does not select
another page are one connected component.  If a rule blocks one of them, the others
are blocked too, unless a rule explicitly allows one.  Aliases count whether or not they
are pages of the table themselves.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.common import discard, lowered, stored
from lakestrata.operators.components import min_label_components

#: (verdict, host and path): the policy of the ready-made job.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]

CANONICAL = r"(?i)<link\s[^>]*?rel\s*=\s*[\"']?canonical[\"']?[^>]*>"
REFRESH = r"(?i)<meta\s[^>]*?http-equiv\s*=\s*[\"']?refresh[\"']?[^>]*>"
BASE = r"(?i)<base\s[^>]*>"
HREF = r"(?i)\shref\s*=\s*[\"']?\s*([^\"'\s>]+)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return lowered(F.regexp_extract(url, r"://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def normal_form(url: Column) -> Column:
    """The URL without scheme, leading ``www.``, closing slash, fragment and campaign parameters."""
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    telling = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.startswith("utm_")), "&")
    return F.concat(
        F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), "/+$", ""), F.lit("?"), telling
    )


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it stands there."""
    return F.transform(F.array(value), use)[0]


def _without_dots(url: Column) -> Column:
    """The URL with ``.`` and ``..`` in its path followed; a last one leaves the folder, so an empty part follows it."""
    path = F.regexp_replace(F.regexp_replace(url_path(url), "^/", ""), r"(^|/)(\.\.?)$", "$1$2/")
    walked = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), lambda done, part: (
        F.when(part == ".", done)
        .when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .otherwise(F.concat(done, F.array(part)))
    ))
    return F.concat(
        F.regexp_extract(url, "^([^:/?#]+://[^/?#]*)", 1), F.lit("/"), F.array_join(walked, "/"),
        F.regexp_extract(url, "^[^?#]*(.*)$", 1),
    )


def resolved(target: Column, base: Column) -> Column:
    """The absolute URL that a link ``target`` means on a page at ``base``; null if it leads to no host."""

    def joined(target: Column, base: Column) -> Column:
        site, path = F.regexp_extract(base, "^([^:/?#]+://[^/?#]*)", 1), url_path(base)
        return (
            F.when(target.rlike("^[a-zA-Z][a-zA-Z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.regexp_extract(base, "^([^:/?#]+:)//", 1), target))
            .when(target.startswith("/"), F.concat(site, target))
            .when(target.startswith("?"), F.concat(site, path, target))
            .when(target.startswith("#"), F.concat(F.regexp_extract(base, "^([^#]*)", 1), target))
            .otherwise(F.concat(site, F.coalesce(F.nullif(F.regexp_extract(path, "^(.*/)", 1), F.lit("")), F.lit("/")), target))
        )

    def checked(full: Column) -> Column:
        dotted = url_path(full).rlike(r"/\.\.?(/|$)")
        return F.when(full.rlike("^[^:/?#]+://[^/?#]"), F.when(dotted, _without_dots(full)).otherwise(full))

    plain = F.regexp_replace(target, "(?i)&(amp|#0*38|#x0*26);", "&")
    return _bind(base, lambda b: _bind(_bind(plain, lambda t: joined(t, b)), checked))


def links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Redirect and canonical-link edges that pages declare, as (``url``, ``target``) with absolute targets.

    The declared links are written first, so pages are searched once and only links are resolved.
    """
    canonical = F.regexp_extract(F.regexp_extract(html, CANONICAL, 0), HREF, 1)
    refresh = F.regexp_extract(F.regexp_extract(html, REFRESH, 0), r"(?i)[;,\s\"']url\s*=\s*[\"']?\s*([^\"'\s>]+)", 1)
    base = F.regexp_extract(F.regexp_extract(html, BASE, 0), HREF, 1)
    declared = pages.select(
        F.col(url).alias("url"), F.explode(F.array(canonical, refresh)).alias("target"), base.alias("base")
    )
    declared = stored(declared.where("url IS NOT NULL AND target != ''"), "declared-links")
    start = F.when(F.col("base") == "", F.col("url")).otherwise(F.coalesce(resolved(F.col("base"), F.col("url")), "url"))
    found = stored(declared.select("url", resolved(F.col("target"), start).alias("target")), "page-links")
    discard(declared)
    return found.where("target IS NOT NULL")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct ``url`` (with ``host`` and ``path``) that a rule fits, the longest such ``rule`` and its verdict.

    Each host is looked up with all its parent domains, so rules are found by equality however many
    there are.  Of equally long rules the one with the longer host wins.
    """
    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    parts = rules.select(
        "verdict", "rule", F.substring_index("rule", "/", 1).alias("_domain"),
        F.expr("substr(rule, length(substring_index(rule, '/', 1)) + 1)").alias("_from"),
    )
    return (
        urls.select("url", "path", F.explode(parents).alias("_domain"))
        .join(parts, "_domain")
        .where(F.col("path").startswith(F.col("_from")))
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule").alias("n"), F.length("_domain").alias("m"), "rule", "verdict")).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def judge(
    pages: DataFrame,
    rules: DataFrame,
    edges: DataFrame,
    page_id: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """One row per page: id, ``host``, ``path``, the ``rule`` that fits (or null) and the ``verdict``.

    ``rules`` has ``verdict`` (allow or block) and ``rule`` (host and path, like ``net/es/``); ``edges``
    has ``url`` and ``target``.  A null URL, or one without ``://``, has an empty host and path, fits
    no rule, has no alias and is allowed.  Pages that share a URL get the same verdict.
    """
    value = F.coalesce(F.col(url), F.lit(""))
    own = pages.select(value.alias("url")).distinct()
    real = F.contains("url", F.lit("://"))
    edges = edges.select("url", "target").distinct().join(own.where(real), "url", "left_semi").checkpoint()
    every = own.unionByName(edges.select(F.col("target").alias("url"))).distinct()
    every = every.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = match_rules(every, rules)
    known_by = every.where(real).select("url", normal_form(F.col("url")).alias("name")).unionByName(
        edges.select("url", normal_form(F.col("target")).alias("name"))
    )
    groups = min_label_components(known_by, every.select("url"), node="url", ident="name")
    ruled = ruled.checkpoint()
    fate = (
        groups.join(ruled, "url")
        .groupBy("group_id")
        .agg(F.max(F.col("verdict") == "allow").alias("_allowed"), F.max(F.col("verdict") == "block").alias("_blocked"))
    )
    shared = F.when(F.col("_blocked") & ~F.col("_allowed"), "block").otherwise("allow")
    verdicts = (
        every.join(groups, "url").join(ruled, "url", "left").join(fate, "group_id", "left")
        .select("url", "host", "path", "rule", F.coalesce("verdict", shared).alias("verdict"))
    )
    return pages.select(F.col(page_id), value.alias("url")).join(verdicts, "url").select(
        page_id, "host", "path", "rule", "verdict"
    )
