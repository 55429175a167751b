"""URL rules against a plain-Python reading of the same rules."""

from __future__ import annotations

from payscreen.llm import url_rules

PLACES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block", "a-b.net/X_y": "block"}
URLS = [
    None, "", "no scheme", "http://example.org", "http://example.org/", "HTTPS://WWW.Example.ORG/en/12?x#y", "http://example.org/en/2",
    "http://badexample.org/es/1", "http://shop.example.org/es/1", "http://x.com/fr/1", "http://x.com/FR/1", "http://x.com/de/#a", "http://x.com/de",
    "http://a.com?u=http://b.org/", "http://a-b.net/X_y9", "http://q.a-b.net/x_y", "http://org/", "http://best.casino.com/fr/1", "http://best-casino.com/en",
    "http://x.org:80/es/", "://org/\n/a", "http://x.com/fr/1", "http://com/de/fr/",
]


def _expected(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, rest = rest[:end].lower(), rest[end:]
    path = rest[: min([rest.find(c) for c in "?#" if c in rest] or [len(rest)])]
    fits = [p for p in PLACES if (host == (h := p.split("/")[0]) or host.endswith("." + h)) and path.startswith(p[len(h):])]
    return host, path, max(fits, key=len, default=None)


def test_the_longest_fitting_place_decides(spark):
    rules = [url_rules.place_rule(v, p) for p, v in PLACES.items()]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS * 2)], "n int, url string, token string")
    out = url_rules.judge(pages, rules).collect()
    assert sorted(r.page.n for r in out) == list(range(2 * len(URLS)))
    for r in out:
        host, path, rule = _expected(r.page.url)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, PLACES.get(rule, "allow")), r.page.url


def test_place_rules_outrank_words(spark):
    rules = [url_rules.place_rule("allow", "com/fr/"), url_rules.word_rule("block", "casino")]
    pages = spark.createDataFrame([(u,) for u in ("http://best.casino.com/fr/1", "http://best-casino.com/en", "http://casinos.com/")], "url string")
    assert {r.page.url[7:15]: r.verdict for r in url_rules.judge(pages, rules).collect()} == {"best.cas": "allow", "best-cas": "block", "casinos.": "allow"}


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([("http://a.b/c",)], "url string")
    assert url_rules.judge(pages, [], default="block").first().verdict == "block"
    assert url_rules.judge(pages.limit(0), [url_rules.place_rule("allow", "b/")]).count() == 0
