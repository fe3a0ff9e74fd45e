"""Verdicts on URLs equal those of a plain loop over rules and list; filters miss no key."""

import itertools
import re

import pytest
from pyspark.sql import functions as F

from wardline.llm.bloom import bloom_filter, in_filter, without_keys
from wardline.llm.url_filter import PAGE_RULES, canonical_url, judge_pages, judge_urls


@pytest.mark.parametrize(
    "page,others",
    [
        ("http://a.example/", ["https://A.Example", "http://a.example:80", "http://a.example.:443/#top", "http://me@a.example/./"]),
        ("http://a.example/a", ["http://a.example/%61", "http://a.example/x/../a"]),
        ("http://a.example/a%2Fb?q=%7E", ["http://a.example/a%2fb?q=~#x"]),
    ],
)
def test_spellings_of_one_page(page, others):
    assert {canonical_url(u) for u in others} == {canonical_url(page)}


def test_different_pages_stay_apart():
    urls = ["http://a.example/", "http://a.example/a", "http://a.example/about", "http://a.example/a/", "http://a.example/A", "http://a.example/a?x"]
    urls += ["http://a.example:8080/a", "http://b.a.example/a", "http://a.example/a%2Fb", "http://a.example/a/b", "http://a.example/%zz"]
    assert len({canonical_url(u) for u in urls}) == len(urls)
    assert [canonical_url(u) for u in (None, "", "a.example", "http://", "http:///a")] == [None] * 5


def _plain(url, rules, listed):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    if fits:
        best = max(fits, key=lambda r: len(r[0] + r[1]))
        return host, path, best[0] + best[1], best[2]
    return host, path, None, "block" if canonical_url(url) in listed else "allow"


def test_rules_then_list(spark):
    hosts = ["net", "x.net", "notnet", "example.net", "www.Example.net", "example.com", "org", "a.org", "b.example.org", "site.test", "sub.site.test"]
    paths = ["", "/", "/en/", "/en/1?x", "/de/#a", "/de", "/fr/x", "/a", "/about", "/%61", "?u=http://v.net/", "/a/../a"]
    urls = [f"http://{h}{p}" for h, p in itertools.product(hosts, paths)] + [None, "", "no scheme", "x://u?://v.net/", "http://site.test:80/a"] * 3
    unwanted = ["https://SITE.test/a", "https://SITE.test/a", "http://site.test/%61", "http://a.org/a", "http://net/", None, ""]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("clash")).repartition(3)
    listed = spark.createDataFrame([(u,) for u in unwanted], "url string")
    want = [_plain(u, PAGE_RULES, {canonical_url(x) for x in unwanted} - {None}) for u in urls]
    assert [tuple(r)[1:] for r in judge_pages(pages, listed).orderBy("page_id").collect()] == want
    assert sum(w[3] == "block" for w in want if not w[2]) > 5
    assert {r.verdict for r in judge_urls(pages, [], listed.limit(0)).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), PAGE_RULES, listed).collect() == []


def test_filter_misses_no_key(spark):
    keys = spark.range(5000).select(F.xxhash64("id").alias("key"))
    others = spark.range(5000, 25000).select(F.xxhash64("id").alias("key"))
    assert keys.where(in_filter(keys)("key")).count() == 5000
    assert others.where(in_filter(keys)("key")).count() < 1000
    assert keys.where(in_filter(keys, max_bytes=64)("key")).count() == 5000
    assert not bloom_filter(keys.limit(0)).any()


def test_dropping_rows_by_key(spark):
    rows = spark.range(1000).select(F.when(F.col("id") % 9 > 0, F.col("id") % 300).alias("k"), F.lit("text").alias("t")).checkpoint()
    unwanted = spark.range(0, 300, 3).select(F.col("id").alias("k"))
    left = without_keys(rows, unwanted.union(unwanted), "k")
    assert left.columns == ["k", "t"] and sorted(left.select("k").collect(), key=repr) == sorted(rows.where("k IS NULL OR k % 3 > 0").select("k").collect(), key=repr)
    assert without_keys(rows, unwanted.limit(0), "k").count() == 1000
