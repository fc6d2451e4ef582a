import re

from carelake.llm.urls import BLOCKED_WORDS, SITE_RULES, judge_urls, site_rule, word_rule

URLS = [
    "http://a.example.org/es/1", "https://example.org/en/15", "https://example.org/en/2", "http://EXAMPLE.org/ES/", "http://org/x", "http://forg/x", "http://a.org",
    "https://b.com/fr/?q=1", "https://b.com/de/x#y", "https://b.com/de", "https://free-bets.example.net/en", "https://Casino-win.example.com/fr/1", "https://m.casinos.net/",
    "http://x.net/cheap/pills", "http://x.net/cheap/red/pills", "http://x.net/?casino", "no scheme casino", "", None, "://", "http://x.com\\Q/de/", "http://b.com/de/\n", "http://b.com/de/x#y",
]


def by_hand(url):
    _, mark, rest = (url or "").partition("://")
    host = re.match("[^/?#]*", rest)[0] if mark else ""
    path = re.match("[^?#]*", rest[len(host):])[0] if mark else ""
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, a) for a, h, p in SITE_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    words = " ".join(re.findall("[a-z0-9]+", (host + path).lower()))
    blocked = any(f" {phrase} " in f" {words} " for phrase in BLOCKED_WORDS)
    return (host, path, max(fits)[1], max(fits)[2]) if fits else (host, path, None, "block" if blocked else "allow")


def test_equals_checking_every_rule(spark):
    pages = spark.createDataFrame([(i, u, "kept", None) for i, u in enumerate(URLS)], "page_id long, url string, word string, verdict string")
    rules = [site_rule(*rule) for rule in SITE_RULES] + [word_rule(phrase) for phrase in BLOCKED_WORDS]
    rows = judge_urls(pages, rules).collect()
    assert len(rows) == len(URLS)
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict) == by_hand(URLS[row.page_id]), row
        assert row.word == "kept"
    assert judge_urls(pages.limit(0), rules).count() == 0
