"""Rules for urls and reputations of hosts.  All hosts are made up."""

import pytest
from pyspark.sql import functions as F

from sagebrush.llm.host_reputation import (host_reputations, judge_urls, prose_page, registered_domain, url_host,
                                           url_path)

RULES = [("allow", "com/"), ("block", "shop.com/en/"), ("allow", "www.shop.com/en/"), ("block", "net/es/"),
         ("allow", "net/fr/"), ("block", "net/fr/")]
URLS = [
    ("https://WWW.Shop.com/en/1?x=/y", "www.shop.com", "/en/1", "www.shop.com/en/", "allow"),
    ("http://m.shop.com/en/#top", "m.shop.com", "/en/", "shop.com/en/", "block"),
    ("http://workshop.com/en/", "workshop.com", "/en/", "com/", "allow"),
    ("http://shop.com?a=/en/", "shop.com", "", None, "allow"),
    ("http://a.net/es/://b.com/", "a.net", "/es/://b.com/", "net/es/", "block"),
    ("http://a.net/fr/", "a.net", "/fr/", "net/fr/", "block"),
    ("http://É.net/de", "É.net", "/de", None, "allow"),
    ("no url", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
    ("://", "", "", None, "allow"),
]


def test_rules_and_parts_of_urls(spark):
    rows = [(i, url, "old", 1) for i, (url, *_) in enumerate(URLS * 2)]
    pages = spark.createDataFrame(rows, "page_id int, url string, host string, rule int")
    rules = spark.createDataFrame(RULES, "verdict string, rule string")
    found = judge_urls(pages, rules, F.lit(True)).orderBy("page_id").collect()
    assert [(r["url"], r["host"], r["path"], r["rule"], r["verdict"]) for r in found] == URLS * 2
    assert judge_urls(pages.limit(0), rules, F.lit(True)).collect() == []
    assert {r["rule"] for r in judge_urls(pages, rules.limit(0), F.lit(True)).collect()} == {None}


def test_shares_are_shrunk_to_the_domain(spark):
    groups = [("a.good.org", 1, 0), ("b.good.org", 400, 390), ("a.bad.org", 1, 0), ("b.bad.org", 400, 10),
              ("c.bad.org", 300, 5), ("new.bad.org", 0, 0), ("x.fair.co.uk", 50, 48)]
    rows = [(host, i < good) for host, pages, good in groups for i in range(pages)]
    rows += [("new.bad.org", None)]
    outcomes = spark.createDataFrame(rows, "host string, good boolean")
    found = {r["host"]: r for r in host_reputations(outcomes).collect()}
    assert {(host, found[host]["pages"], found[host]["good"]) for host in found} == set(groups)
    bound = {host: row["good_share_bound"] for host, row in found.items()}
    # One bad page does not condemn a host of a good domain as it does one of a bad domain.
    assert bound["a.good.org"] > bound["a.bad.org"]
    assert bound["b.good.org"] > 0.9 and bound["x.fair.co.uk"] > 0.5
    assert max(bound[h] for h in ("a.bad.org", "b.bad.org", "c.bad.org", "new.bad.org")) < 0.5


@pytest.mark.parametrize("html, prose", [
    ("<script>" + "a b " * 50 + "</script><p>short", False),
    ("<p>" + "one two three " * 10 + "&amp; four</p>", True),
    ("<p>" + "home | news | " * 10 + "</p>", False),
    ("", False), (None, None)])
def test_prose(spark, html, prose):
    page = spark.createDataFrame([(html,)], "html string")
    assert page.select(prose_page(F.col("html"))).first()[0] is prose


def test_domains(spark):
    hosts = ["a.b.example.org", "a.shop.co.uk", "co.uk", "org", ""]
    found = spark.createDataFrame([(h,) for h in hosts], "host string").select(registered_domain(F.col("host")))
    assert [r[0] for r in found.collect()] == ["example.org", "shop.co.uk", "co.uk", "org", ""]
    line = spark.createDataFrame([("http://a\n.org/b\nc?d",)], "url string").select(url_host(F.col("url")), url_path(F.col("url")))
    assert tuple(line.first()) == ("a\n.org", "/b\nc")
