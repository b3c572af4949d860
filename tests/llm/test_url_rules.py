"""URL rules against a plain loop over all rules."""

import re

import pytest

from cairn.llm import urlrules

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"),
         ("block", "example.net", "/en/private"), ("allow", "example.net", "/en/private"), ("allow", "a.example.net", "/"),
         ("block", None, "/"), ("allow", "example.net:8080", ""), ("block", "", "/x")]
# Made-up URLs, some of them malformed.
URLS = [None, "", "no scheme", "http://", "http://net", "http://NET/", "https://Www.Example.net/en/1?x=/de/", "http://example.net/en/private/2#top",
        "http://a.example.net/en/1", "http://b.a.example.net/", "http://notexample.net/en/", "http://example.com/de/", "http://m.example.com/de",
        "http://example.com?/de/", "x://example.org/fr/\n1", "http://example.net./en/", "http://.net/", "http://example.net:8080/en/", "http:///x1",
        "http://ünï.example.org/fr/", "http://é/", "a://b://c.net/"]


def expected(url, rules=RULES, default="allow"):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h) + len(p), h, p, verdict) for verdict, h, p in rules
            if h is not None and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[1] + max(fits)[2], max(fits)[3]) if fits else (host, path, None, default)


def test_verdicts_match_a_loop_over_all_rules(spark):
    rows = [(i, url, "other") for i, url in enumerate(URLS)] + [(None, URLS[6], "other")]
    rows += [(1000 + i, "https://www.example.net/en/hot", "x") for i in range(500)]  # one host fills several ranges
    pages = spark.createDataFrame(rows + rows[:3], "page_id long, url string, rule string").repartition(5)
    got = urlrules.judge_urls(pages, spark.createDataFrame(RULES, "verdict string, host string, path string"))
    want = [(i, *expected(url)) for i, url, _ in rows + rows[:3]]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("n_pages, n_rules", [(0, 1), (2, 0), (0, 0)])
def test_empty_tables(spark, n_pages, n_rules):
    pages = spark.createDataFrame([("a", "http://x.net/")] * n_pages, "page_id string, url string")
    rules = spark.createDataFrame(RULES[:n_rules], "verdict string, host string, path string")
    assert [tuple(r) for r in urlrules.judge_urls(pages, rules).collect()] == [("a", "x.net", "/", None, "allow")] * n_pages


def test_page_filter(spark, sf001):
    got = urlrules.judged_pages(spark, sf001).collect()
    urls = dict(map(tuple, spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url").collect()))
    assert len(got) == len(urls)
    for row in got:
        assert tuple(row)[1:] == expected(urls[row["page_id"]], urlrules.PAGE_RULES)
