"""URL verdicts against trying every rule on every URL."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from lakestrata.llm import jobs, url_filter

# Made-up URLs, some of them deliberately malformed.
URLS = [
    "https://www.example.com/en/1.html", "http://example.com/en/", "http://example.com/en", "http://EXAMPLE.com/EN/2",
    "http://a.b.net/es/1?x=://net/fr/", "http://net/fr/", "http://mynet/fr/", "ftp://x.net#/es/", "http://x.net?/es/", "x.net/es/", "", None,
    "http://example.com:80/en/", "http://shop-ads.org", "http://loads.org/ads/", "http://user@www.example.com/en/%20é",
    "http://a.org/b\nc://d.com/", "http://ads.example.com/fr/", "http://ads.example.com", "https://www.example.com/en/1.html",
    "http://spam_farm.org/", "http://spam-farm.org/q?u=1", "://com/",
]


def expected(url, rules):
    """Host, path, rule and verdict by comparing the URL with each rule in turn."""
    rest = re.split("://", url or "", maxsplit=1)[1:]
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest[0]).groups() if rest else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for rule, verdict in rules.items():
        name, start = rule.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    if fits:
        return (host, path, *max(fits)[1:])
    unwanted = set(re.findall(r"[a-z0-9_]+", host)) & set(url_filter.UNWANTED_HOST_WORDS)
    return host, path, None, "block" if unwanted else "allow"


def test_verdicts(spark):
    df = spark.createDataFrame([(n, u, "x") for n, u in enumerate(URLS)], "page_id long, url string, host string")
    df = df.unionByName(df.limit(1))
    rules = url_filter.rule_table(df, jobs.URL_RULES).unionByName(url_filter.unwanted_sites(df))
    got = url_filter.judge_urls(df, rules).collect()
    assert len(got) == len(URLS) + 1
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == expected(r.row.url, jobs.URL_RULES), r.row.url
    assert url_filter.judge_urls(df.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(df, rules.limit(0), default="block").collect()} == {"block"}


def test_patterns(spark):
    cases = {
        "/private*key": (["a.org/private/my.key"], ["a.org/x/private.key", "a.org/Private-key"]),
        "shop*.net/a": (["shop7.net/abc", "x.shop.net/a"], ["myshop.net/a", "shop.x/y.net/a"]),
        "a+b.org": (["a+b.org", "a+b.org/x"], ["aab.org/", "a+b.org.uk/"]),
        "*": (["any.org", ""], []),
        "*^ads^*": (["my-ads.org", "ads"], ["loads.org", "a.org/ads"]),
    }
    rows = [(rule, target, n == 0) for rule, both in cases.items() for n in (0, 1) for target in both[n]]
    df = spark.createDataFrame(rows, "rule string, target string, fits boolean")
    wrong = df.where(F.regexp_like("target", url_filter.rule_pattern(F.col("rule"))) != F.col("fits"))
    assert wrong.collect() == []
    words = df.select("rule", url_filter.rule_words(F.col("rule"))).distinct().collect()
    assert {r[0]: r[1] for r in words} == {
        "/private*key": [], "shop*.net/a": ["net"], "a+b.org": ["a", "b", "org"], "*": [], "*^ads^*": ["ads"]}
