"""Verdicts on addresses against a loop over all rules."""

from __future__ import annotations

import random

from inboxlens.llm.url_filter import SITE_RULES, judge_urls, split_url

# Invented addresses with unusual spellings.
ODD = [None, "", "example.org/es/", "http://", "https://EXAMPLE.org", "http://a.example.org/es/x?q#f", "x://b.example.org/en/12",
       "x://notexample.org/es/", "x://com/fr/", "x://a.com/fr?/", "x://a.com?/de/", "x://shop.com/de/#/fr/", "x://org", "x://a.org./",
       "x://user@Ünï.COM/fr/é", "a://b://c.com/de/", "x://.com/de/", "x://a..org/", "x://" + "a." * 2000 + "com/de/" + "p" * 5000]


def judge(url: str | None, rules) -> tuple[str, str, str | None, str]:
    host, path = split_url(url)
    fits = [(len(r), len(h), r, v) for r, v in rules for h, _, p in [r.partition("/")]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_split_url():
    assert split_url("HTTP://A.Com:80/P/q?x#y") == ("a.com:80", "/P/q")
    assert split_url("x://h#a/b") == ("h", "") and split_url("h/a") == ("", "") and split_url(None) == ("", "")


def test_same_verdicts_as_a_loop_over_all_rules(spark):
    rng = random.Random(8)
    host = lambda: ".".join(rng.choices(["a", "b", "org", "com"], k=rng.randrange(1, 4)))
    path = lambda: "".join(rng.choices(["/x", "/y", "/", "z"], k=rng.randrange(3)))
    many = {f"{host()}/{path().lstrip('/')}": rng.choice(["allow", "block"]) for _ in range(300)}
    urls = ODD + [f"http://{host()}{'/' + path().lstrip('/')}" for _ in range(500)]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for rules in (SITE_RULES, tuple(many.items()), ()):
        got = sorted(map(tuple, judge_urls(pages.repartition(3), rules).collect()))
        expected = [(i, *judge(u, rules)) for i, u in enumerate(urls)]
        assert got == expected
    assert judge_urls(pages.limit(0), SITE_RULES).count() == 0
