"""Decisions carried over to aliases, against a plain union-find over random made-up links."""

import random

from paddock.llm import url_filter

RULES = "host string, path string, verdict string"


def judged(spark, pages, rules):
    rows = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(pages)], "page_id long, url string, html string")
    found = url_filter.judge_urls(rows, spark.createDataFrame(rules, RULES)).collect()
    return {r.page_id: (r.rule, r.verdict) for r in found}


def test_random_links_match_union_find(spark):
    rng = random.Random(6)
    address = lambda n: f"https://h{n}.net/p/{n}"
    links = [(rng.randrange(120), rng.randrange(120)) for _ in range(90)]
    pages = [(address(a), f'<link rel="canonical" href="{address(b)}">') for a, b in links] + [(address(n), None) for n in range(120)]
    rules = {n: rng.choice(["allow", "block", "block"]) for n in rng.sample(range(120), 25)}
    group = {n: n for n in range(120)}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = judged(spark, pages, [(f"h{n}.net", "/", v) for n, v in rules.items()])
    for i, n in enumerate([a for a, _ in links] + list(range(120))):
        known = {v for m, v in rules.items() if group[m] == group[n]}
        wanted = rules.get(n) or ("block" if known == {"block"} else "allow")
        assert found[i] == (f"h{n}.net/" if n in rules else None, wanted)


def test_relative_links_and_missing_addresses(spark):
    link = lambda href: f"<link rel=canonical href='{href}'>"
    pages = [("https://a.net", link("index.html")), ("https://b.net/x/y/z", link("../bad/./q")), ("https://c.net/x", link("../../bad")),
             ("https://d.net/bad", link("?page=2")), ("no address", link("https://e.net/bad")), (None, None), ("also none", None), ("://", link("https://e.net/bad"))]
    rules = [("a.net", "/index", "block"), ("b.net", "/x/bad/q", "block"), ("c.net", "/bad", "block"), ("e.net", "/", "block"), ("d.net", "/bad", "block")]
    found = judged(spark, pages, rules)
    assert [found[i][1] for i in range(len(pages))] == ["block"] * 4 + ["allow"] * 4
