from __future__ import annotations

import re

from menucast.llm.url_filter import BLOCKED, Automaton, judge_urls, page_url_verdicts

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
URLS = [
    None, "", "no scheme/x", "://", "http://", "https://WWW.Example.ORG/en/12?x#y", "http://example.org/en/2", "http://myexample.org/es/a",
    "http://a.org", "http://a.org/", "http://org/", "http://b.com/fr/x", "http://b.com/x/c.com/de/", "http://x.com#/de/", "http://b.com/de/" + "é" * 3000,
    "http://casino.net/", "http://b.com/de", "http://É.com/de/", "x://b.com/a://c.org/es/", "http://free-bets.org/x", "http://user@b.com/de/*+",
]


def brute(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fits = []
    for rule in RULES:
        name, slash, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + start):
            fits.append(rule)
    rule = max(fits, key=len, default=None)
    blocked = any(re.fullmatch(re.escape(p).replace(r"\*", ".*"), host + path, re.S) for p in BLOCKED)
    return host, path, rule, RULES[rule] if rule else "block" if blocked else "allow"


def test_verdicts_match_plain_matching(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").selectExpr("*", "0 as host", "1 as verdict")
    assert {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages).collect()} == {i: brute(u) for i, u in enumerate(URLS)}
    assert judge_urls(pages.limit(0)).count() == 0


def test_many_patterns_span_words():
    patterns = [f"*part{i}*end{i}" for i in range(40)] + ["", "*", "a+c", "+"]
    texts = [b"xpart7--end7", b"part39end39", b"part1end2", b"", b"abc", b"a/c", b"xpart7end7x"]
    found = Automaton.of(patterns).match(texts)
    for text, row in zip(texts, found, strict=True):
        for pattern, fits in zip(patterns, row, strict=True):
            expression = re.escape(pattern).replace(r"\*", ".*").replace(r"\+", "[^/]*")
            assert fits == bool(re.fullmatch(expression, text.decode())), (text, pattern)


def test_thousands_of_rules(spark):
    rules = [(f"site{i % 1700}.{'net' if i % 3 else 'org'}", f"/part{i}/"[:i % 9 + 1], "allow" if i % 2 else "block") for i in range(5000)]
    blocked = [f"*bad{i}*" for i in range(1000)]
    urls = [f"http://{'www.' * (i % 2)}site{i * 7}.{'net' if i % 5 else 'org'}/part{i * 7}/bad{i * 30}" for i in range(300)]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules, blocked).collect()
    ranked = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    for row in found:
        host, path = row["host"], row["path"]
        fits = next((r for r in ranked if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])), None)
        other = "block" if any(b.strip("*") in host + path for b in blocked) else "allow"
        assert (row["rule"], row["verdict"]) == ((fits[0] + fits[1], fits[2]) if fits else (None, other))
    assert {r["rule"] is None for r in found} == {True, False}


def test_pages_match_plain_matching(spark, odd):
    urls = {r[0]: r[1] for r in spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url").collect()}
    assert {r["page_id"]: tuple(r)[1:] for r in page_url_verdicts(spark, odd).collect()} == {i: brute(u) for i, u in urls.items()}
