"""Url verdicts against a plain loop over all rules."""

import random

from tillroll.llm.url_rules import SITE_RULES, Rule, judge_urls

SCHEMA = "page_id long, url string, host int, rule double"


def expected(url, rules, default="allow"):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = path = ""
    if rest:
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("#")[0].split("?")[0]
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.host + r.path), len(r.host)), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else default


URLS = [None, "", "no scheme", "http://", "://x.com", "http://Example.COM/en/1?x=http://a.net/es/", "http://example.com",
        "http://www.example.com/en/", "https://www.example.com?q#/en/", "http://a.b.www.example.com/en/x#y", "http://net/es/",
        "http://notexample.com/en/", "http://a.net/fr/2", "http://a.net/de/2", "http://ÉÀ.com/en/", "http://x.com:80/",
        "http://a..com/", "http://com/" + "long/" * 20_000]


def run(spark, urls, rules, **more):
    rows = spark.createDataFrame([(i, u, 1, 0.5) for i, u in enumerate(urls)], SCHEMA).repartition(3)
    return {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(rows, rules, **more).collect()}


def test_site_rules(spark):
    assert run(spark, URLS, SITE_RULES) == {i: expected(u, SITE_RULES) for i, u in enumerate(URLS)}


def test_many_nested_rules_in_several_passes(spark):
    draw = random.Random(3)
    labels = ["a", "b", "c-d", "c"]

    def host():
        return ".".join(draw.choice(labels) for _ in range(draw.randint(1, 4)))

    rules = list({(h, p): Rule(draw.choice(["allow", "block"]), h, p)
                  for h, p in ((host(), draw.choice(["/", "/x/", "/x/y", "/y"])) for _ in range(150))}.values())
    urls = [f"http://{host()}{draw.choice(['', '/', '/x/', '/x/y/z', '/yy'])}" for _ in range(400)]
    want = {i: expected(u, rules) for i, u in enumerate(urls)}
    assert run(spark, urls, rules) == want
    got = run(spark, urls, rules, rules_at_once=20)
    assert {i: v[2] and len(v[2]) for i, v in got.items()} == {i: v[2] and len(v[2]) for i, v in want.items()}


def test_no_rules_and_no_pages(spark):
    assert run(spark, ["http://a.com/"], [], default="block") == {0: ("a.com", "/", None, "block")}
    assert judge_urls(spark.createDataFrame([], SCHEMA), SITE_RULES).collect() == []
