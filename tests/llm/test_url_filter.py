import re

from casascope.llm.jobs import URL_RULES
from casascope.llm.url_filter import judge_urls

# Made-up URLs around the rules' edges.
URLS = [
    None, "", "no scheme/en/", "http://", "http://com", "http://com/", "HTTP://WWW.Example.COM/en/a?x=/fr/", "https://a.example.com/en/",
    "https://a.example.com/en", "https://example.com/EN/", "https://www.example.com/en/x#y", "https://x.www.example.com/en/",
    "https://notexample.com/en/", "https://a.b.net/es/1", "https://net/fr/", "https://a.net/de/", "https://a.org/en/", "ftp://a.net?/es/",
    "x://y://example.com/en/", "https://ÉCOLE.com/", "https://a..com/" + "p/" * 20_000, "https://" + "a." * 5000 + "net/es/", "http://a.com\n/en/",
]


def brute_force(url, rules):
    found = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_verdicts_equal_brute_force(spark):
    rules = [*URL_RULES, ("org", "", "block"), ("a.org", "/e", "allow")]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS + URLS[:9])], "page_id long, url string, verdict string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = judge_urls(pages, table).collect()
    assert len(found) == len(URLS) + 9
    for row in found:
        assert (row.host, row.path, row.rule, row.verdict) == brute_force(row.url, rules), row.url


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert judge_urls(pages, rules, default="block").first().verdict == "block"
    assert judge_urls(pages.limit(0), rules).count() == 0
