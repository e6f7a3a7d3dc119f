"""Judge urls by lists of rules and, where no rule fits, by their host's reputation.

A host's reputation is the share of its pages that turned out good.  Most hosts have few
pages, so each share is shrunk: a host's beta prior is centred on its registered domain,
the domain's on its public suffix, the suffix's on all pages.  How strongly a level is
shrunk comes from how much its members differ beyond chance (the moments of the
beta-binomial distribution).  A host passes if its share lies above a limit with high
posterior probability.

Only counts per host are joined back to the pages, so a host with much of all pages costs
one row in every partial sum, and Spark may split its side of that join.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sagebrush.llm.batches import read_table
from sagebrush.session import materialize

ALLOW, BLOCK = "allow", "block"
#: Sections that are listed by hand: (verdict, host and path).
SECTION_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)
#: Public suffixes of more than one label under which anyone may register a domain.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "or.jp",
                 "co.kr", "com.br", "com.cn", "com.mx", "com.tr", "co.in", "co.za")
#: A host passes if at least this share of its pages is good ...
LEAST_GOOD = 0.5
#: ... with at least this posterior probability.
CONFIDENCE = 0.95
#: Pages that a prior counts for: its range, and its value where no member has two pages.
STRENGTHS, DEFAULT_STRENGTH = (1.0, 10_000.0), 10.0

_RESULTS = ("host", "path", "rule", "verdict", "good_share_bound")


def url_host(url: Column) -> Column:
    """The host with A-Z in lower case; empty for null or without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """The path, without query and fragment; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def registered_domain(host: Column, long_suffixes: Sequence[str] = LONG_SUFFIXES) -> Column:
    """The part of ``host`` that its owner registered: one label more than the public suffix."""
    labels = F.split(host, r"\.")
    long = F.array_join(F.slice(labels, -2, 2), ".").isin(*long_suffixes)
    size = F.when(long, 3).otherwise(2)
    return F.when(F.size(labels) <= size, host).otherwise(F.array_join(F.slice(labels, -size, size), "."))


def prose_page(html: Column, least_words: int = 20, most_signs: float = 0.1) -> Column:
    """Whether a page's text is prose: enough words, few of them beside runs of signs as
    in menus, tables and shouted adverts.  Null for null."""
    text = F.regexp_replace(html, r"(?s)<(script|style|nav|footer)\b.*?</\1>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    signs = F.regexp_count(text, F.lit(r"[#*$%|{}]+|!!+"))
    return (words >= least_words) & (signs <= words * most_signs)


def _shrunk(groups: DataFrame) -> DataFrame:
    """``groups`` with ``strength``, how many pages their prior counts for, and ``mean``, the
    posterior mean.  Each has ``pages``, ``good`` and ``centre``, its prior's mean."""
    chance = F.col("centre") * (1 - F.col("centre"))
    surplus = F.pow(F.col("good") - F.col("pages") * F.col("centre"), 2) - F.col("pages") * chance
    surplus, pairs = groups.agg(F.sum(surplus), F.sum(F.col("pages") * (F.col("pages") - 1) * chance)).first()
    least, most = STRENGTHS
    strength = DEFAULT_STRENGTH
    if pairs:
        strength = min(max(pairs / surplus - 1, least), most) if surplus > 0 else most
    mean = (F.col("good") + strength * F.col("centre")) / (F.col("pages") + strength)
    return groups.withColumns({"strength": F.lit(strength), "mean": mean})


def host_reputations(outcomes: DataFrame, long_suffixes: Sequence[str] = LONG_SUFFIXES,
                     confidence: float = CONFIDENCE) -> DataFrame:
    """``host``, ``pages``, ``good`` and ``good_share_bound`` of every host of ``outcomes``,
    which holds a row per page with ``host`` and ``good``.

    A page without outcome (null) does not count; a host with no other pages gets its
    domain's share.  The bound follows from the posterior's mean and variance by
    Cantelli's inequality, which holds for every distribution.
    """
    domain = registered_domain(F.col("host"), long_suffixes)
    hosts = materialize(outcomes.groupBy("host").agg(
        F.count("good").alias("pages"), F.count_if("good").alias("good"))
        .select("*", domain.alias("domain")), "hosts")
    suffix = F.regexp_extract("domain", r"^[^.]*\.(.*)$", 1).alias("suffix")
    totals = F.sum("pages").alias("pages"), F.sum("good").alias("good")
    domains = hosts.groupBy("domain", suffix).agg(*totals)
    suffixes = domains.groupBy("suffix").agg(*totals)
    pages, good = suffixes.agg(*totals).first()
    centre = ((good or 0) + 1) / ((pages or 0) + 2)
    suffixes = _shrunk(suffixes.withColumn("centre", F.lit(centre)))
    domains = _shrunk(domains.join(suffixes.select("suffix", F.col("mean").alias("centre")), "suffix"))
    hosts = _shrunk(hosts.join(domains.select("domain", F.col("mean").alias("centre")), "domain"))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("pages") + F.col("strength") + 1))
    bound = F.greatest(F.lit(0.0), F.col("mean") - math.sqrt(confidence / (1 - confidence)) * deviation)
    return hosts.select("host", "pages", "good", bound.alias("good_share_bound"))


def rules_of_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host`` and ``rules``, the rules for it and for the domains above it, longest first,
    for each ``host`` that has any.  If a rule is listed with both verdicts, it blocks."""
    listed = (rules.groupBy("rule").agg(F.max("verdict").alias("verdict"))
              .select(F.regexp_extract("rule", r"^[^/]*", 0).alias("above"),
                      F.struct((-F.length("rule")).alias("order"), "rule",
                               F.regexp_extract("rule", r"^[^/]*(.*)$", 1).alias("path"), "verdict").alias("entry")))
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return (hosts.select("host", F.explode(above).alias("above")).join(listed, "above")
            .groupBy("host").agg(F.sort_array(F.collect_list("entry")).alias("rules")))


def judge_urls(pages: DataFrame, rules: DataFrame, good: Column, url: str = "url",
               least_good: float = LEAST_GOOD) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the longest that fits, or null),
    ``good_share_bound`` and ``verdict``, the rule's or else the host's.

    ``rules`` has ``rule`` (host and path) and ``verdict``; a rule fits its host and all
    hosts below it if the path starts with the rule's.  ``good`` tells a page's outcome.
    Urls that are null or no urls share the empty host.  Repeated rows stay; columns of
    ``pages`` named like a result are replaced.
    """
    outcomes = pages.select(url_host(F.col(url)).alias("host"), good.alias("good"))
    known = host_reputations(outcomes)
    known = materialize(known.join(rules_of_hosts(known, rules), "host", "left")
                        .select("host", "good_share_bound", "rules"), "reputations")
    kept = [c for c in pages.columns if c not in _RESULTS]
    source = pages.select(*kept, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    fits = F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"]))
    found = source.join(known, "host", "left").withColumn("fit", F.get(fits, F.lit(0)))
    own = F.when(F.col("good_share_bound") >= least_good, ALLOW).otherwise(BLOCK)
    return found.select(*kept, "host", "path", F.col("fit.rule").alias("rule"), "good_share_bound",
                        F.coalesce("fit.verdict", own).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str,
                  rules: Iterable[tuple[str, str]] = SECTION_RULES) -> DataFrame:
    """Whether to keep each page by its url, with host, path and the rule that decided.

    A page's outcome is whether its own text is prose.
    """
    listed = spark.createDataFrame(list(rules), "verdict string, rule string")
    judged = judge_urls(read_table(spark, root, "pages"), listed, prose_page(F.col("html")))
    return judged.select("page_id", "host", "path", "rule", "verdict", "good_share_bound")
