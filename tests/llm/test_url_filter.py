"""Rules and terms for web addresses; all addresses are invented."""

from __future__ import annotations

import random
import re
from urllib.parse import unquote

from starlathe.llm.url_filter import SOFT_TERMS, STRICT_TERMS, count_terms, filter_urls, split_address, term_finder, url_filter_job

RULES = {"org/": "allow", "shop.org/": "block", "shop.org/en/1": "allow", "com/de/": "block"}


def test_addresses_rules_and_terms(spark):
    cases = {
        "http://Shop.ORG/en/12?x": ("shop.org", "/en/12", "shop.org/en/1", "allow"),
        "http://www.shop.org/en/2": ("www.shop.org", "/en/2", "shop.org/", "block"),
        "http://workshop.org/casino": ("workshop.org", "/casino", "org/", "allow"),
        "http://a.com/de": ("a.com", "/de", None, "allow"),
        "http://a.com/de/#x": ("a.com", "/de/", "com/de/", "block"),
        "http://org": ("org", "", None, "allow"),
        "a://b://c/d": ("b:", "//c/d", None, "allow"),
        "x.org/casino": ("", "", None, "block"),
        "http://essex.net/sexton": ("essex.net", "/sexton", None, "allow"),
        "http://a.net/FREE%20Spins": ("a.net", "/FREE%20Spins", None, "block"),
        "http://free.net/free/free": ("free.net", "/free/free", None, "allow"),
        "http://free_bets.net": ("free_bets.net", "", None, "block"),
        "http://É.net/%zz%ff": ("É.net", "/%zz%ff", None, "allow"),
        "http://a.net/" + "long/" * 50_000 + "porn": ("a.net", "/" + "long/" * 50_000 + "porn", None, "block"),
        "": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://a.net/win": ("a.net", "/win", None, "allow"),
    }
    rows = [(i, url, "clash") for i, url in enumerate(cases)] + [(None, None, None), (2, "http://workshop.org/casino", "clash")]
    got = sorted(map(tuple, filter_urls(spark.createDataFrame(rows, "page_id long, url string, host string").coalesce(1), RULES).collect()), key=str)
    want = [(i, *cases[url]) for i, url, _ in rows]
    assert [r[:5] for r in got] == sorted(want, key=str)
    assert filter_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0


def test_terms_equal_a_search_for_each():
    rng = random.Random(3)
    words = ["porn", "adult", "x", "free", "sex", "sex chat", "chat", "spins", "essex", "news", "loan", "é"]
    urls = ["http://" + "".join(rng.choice(words).replace(" ", "+") + rng.choice(["-", "", "/", "%20", "_", "."]) for _ in range(6)) for _ in range(2000)]

    def different(url: str, terms) -> int:
        text = " " + re.sub(r"[\W_]+", " ", unquote(url).lower()) + " "
        return sum(f" {t} " in text for t in terms)

    strict, soft = count_terms(urls, term_finder(STRICT_TERMS, SOFT_TERMS))
    assert strict == [different(u, STRICT_TERMS) for u in urls]
    assert soft == [different(u, SOFT_TERMS) for u in urls]
    assert count_terms(["http://porn"], term_finder([], [])) == ([0], [0])


def test_whole_tables(spark, sf_small, odd_tables):
    for folder in (sf_small, odd_tables):
        pages = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
        got = url_filter_job(spark, folder).collect()
        assert {r.page_id for r in got} == set(pages)
        assert all((r.host, r.path) == split_address(pages[r.page_id]) for r in got)
        for r in got:
            if r.host.endswith(".example.org") and r.path.startswith(("/es/", "/en/1")):
                assert r.verdict == "block" and r.rule == "example.org" + ("/es/" if r.path[1] == "e" and r.path[2] == "s" else "/en/1")
            elif r.host.endswith(".org"):
                assert (r.rule, r.verdict) == ("org/", "allow")
