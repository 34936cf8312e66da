import re

from cadence.llm.url_rules import judge_urls

RULES = [("com", "/", "allow"), ("a.com", "/en/", "block"), ("www.a.com", "/en/", "allow"), ("a.com", "/en/x/", "allow"), ("net", "", "block"), ("net", "/fr/", "allow")]
URLS = [
    None, "", "a.com/en/", "http://a.com", "http://A.com/en/x", "https://b.a.com/en/x/y?q=/z", "https://www.a.com/en/x/1", "x://www.a.com/en/",
    "http://ba.com/en/#://net/", "http://net", "http://q.net/fr/", "http://q.net?/fr/", "http://org/en/", "http://.com/", "http://a.com/en/", "http://a.com/en/",
    "://é.Net/É",
]


def brute_force(url):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.S)
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_longest_fitting_rule_wins(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").selectExpr("*", "'kept' AS domain", "'old' AS rule")
    rules = spark.createDataFrame([*RULES, (None, "/", "block")], "host string, path string, verdict string")
    found = judge_urls(pages, rules, spread=3).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {i: brute_force(u) for i, u in enumerate(URLS)}
    assert len(found) == len(URLS) and {r.domain for r in found} == {"kept"}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}
