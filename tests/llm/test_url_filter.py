"""URL filters against a plain comparison of every URL with every rule."""

import random

from pricelake.llm import url_filter

PARTS = ["com", "net", "example.com", "www.example.com", "a.example.com", "xexample.com", "EXAMPLE.com", "example.com.", "", "b.net", "com.net"]
PATHS = ["", "/", "/en/", "/en", "/en/x", "/EN/", "/es/a?b", "/fr/#c", "?q=://x/en/", "/en/\ny", "/es/é"]


def judge(url, rules):
    head, mark, rest = (url or "").partition("://")
    host = rest
    for c in "/?#":
        host = host.partition(c)[0]
    path = rest[len(host) :].partition("?")[0].partition("#")[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, _, verdict, rule = max(fits, default=(0, 0, "allow", None))
    return host, path, rule, verdict


def test_every_url_gets_the_verdict_of_its_longest_rule(spark):
    rng = random.Random(0)
    urls = [f"{scheme}{h}{p}" for scheme in ("http://", "://", "") for h in PARTS for p in PATHS] + [None, "", "://"]
    pages = [(i, u) for i, u in enumerate(urls + rng.choices(urls, k=50))]
    rules = [*url_filter.RULES, ("a.example.com", "/", "block"), ("com", "/e", "allow")]
    got = url_filter.judge_urls(
        spark.createDataFrame(pages, "page_id bigint, url string"), spark.createDataFrame(rules, "host string, path string, verdict string")
    ).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: judge(u, rules) for i, u in pages}
    assert len(got) == len(pages)


def test_empty_tables(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id bigint, url string")
    assert [tuple(r) for r in url_filter.judge_urls(pages, rules).collect()] == [(1, "a.com", "/", None, "allow")]
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
