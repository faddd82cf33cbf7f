"""URL rules against a plain reading of them, over the pages and odd URLs."""

import os
import re
from urllib.parse import quote

from creditrisk.llm.urls import SITE_RULES, judge_urls, page_url_verdicts, site_rule, word_rule

ODD = [None, "", "no scheme", "http://", "x://COM/", "http://Www.Example.COM/en/x?y#z", "http://example.com", "http://example.com?/en/", "http://notexample.com/en/", "http://a.net/es/1", "http://a.net/es", "http://a.net:80/es/", "a\nb://n\net/fr/://", "http://x.org/com/", "http://net/fr/" + quote("é" * 5000), "http://cheap-pills.org/", "http://pillsbury.org/"]


def by_hand(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for rule in SITE_RULES:
        site, slash, start = rule.name.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith(slash + start):
            fits.append((len(rule.name), rule.name, rule.verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def compare(rows, urls):
    for r in rows:
        host, path, rule, verdict = by_hand(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule), urls[r.page_id]
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")


def test_odd_urls(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(ODD)], "page_id long, url string, host string")
    rows = judge_urls(pages).collect()
    compare(rows, ODD)
    assert [r.verdict for r in sorted(rows)[-2:]] == ["block", "allow"]
    assert judge_urls(pages.where("false")).collect() == []


def test_given_pages(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()}
    rows = page_url_verdicts(spark, folder).collect()
    assert len(rows) == len(urls)
    compare(rows, urls)


def test_many_rules(spark):
    rules = [site_rule("block", f"site{i}.example/") for i in range(20_000)] + [word_rule("block", "bad")]
    pages = spark.createDataFrame([(1, "http://a.site777.example/x"), (2, "http://site777x.example/"), (3, "http://very-bad.org/")], "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {1: ("site777.example/", "block"), 2: (None, "allow"), 3: (None, "block")}
