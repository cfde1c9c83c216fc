"""Which web pages to take, judged by their addresses alone.

Rules for hosts and paths decide first, the longest that fits.  Where none fits, the
words of the address do: an Aho-Corasick automaton finds all terms of a vocabulary in one
pass.  A strict term is enough to block a page; of soft terms, which also occur in decent
addresses, it takes several different ones.  A term counts only between the ends of
words, so "sex" is not found in "essex"; marks between words are all alike, so "free bets"
is found in "free-bets" and "free%20bets".

Rules and vocabulary are settings that every worker holds; pages are never shuffled.  A
null address, or one without "://", has neither host nor path, so no rule fits it; a null
address is allowed.  Repeated rows are judged one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starlathe.llm.arrow import map_batches, record_batch
from starlathe.sources.tables import Tables

#: Terms of which one blocks a page.
STRICT_TERMS = (
    # adult content
    "porn", "porno", "pornography", "xxx", "hentai", "hardcore sex", "sex cams", "sex chat", "sex tube", "sex videos", "adult x",
    "adult cams", "adult chat", "adult dating", "adult videos", "escort girls", "escorts", "milf", "nsfw", "nudes", "strip chat",
    "camgirls", "x rated",
    # gambling
    "casino", "casinos", "online slots", "slot machines", "sports betting", "sportsbook", "free spins", "betting tips",
    # medicines, loans and goods sold by spam
    "viagra", "cialis", "levitra", "payday loan", "payday loans", "replica watches", "essay writing service",
    # link farms and harmful downloads
    "link farm", "spam farm", "warez", "keygen", "crackz", "torrents",
)
#: Terms of which several different ones block a page.
SOFT_TERMS = (
    "sex", "sexy", "nude", "naked", "adult", "erotic", "fetish", "dating", "hot", "girls", "webcam", "cams", "escort", "strip",
    "bet", "bets", "betting", "poker", "slots", "roulette", "jackpot", "bonus", "win", "winner", "lottery", "gambling", "odds",
    "cheap", "discount", "free", "pills", "pharmacy", "meds", "steroids", "weight loss", "replica", "loan", "loans", "credit",
    "forex", "bitcoin", "profit", "earn money", "get rich", "ads", "track", "tracker", "clicks", "popunder", "affiliate", "referral",
    "spam", "seo", "backlinks", "crack", "serial", "torrent", "hack", "cheats",
)
#: Different soft terms that block a page.
SOFT_NEEDED = 2

VERDICTS = "page_id long, host string, path string, rule string, verdict string, n_strict int, n_soft int"

_ADDRESS = re.compile(r".*?://([^/?#]*)([^?#]*)", re.DOTALL)
_MARKS = re.compile(r"[\W_]+")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def split_address(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path of an address; both empty without "://"."""
    found = _ADDRESS.match(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


class Rules:
    """Verdicts for hosts with all their subdomains and for the paths that begin with a prefix."""

    def __init__(self, rules: dict[str, str]):
        self.by_host: dict[str, list[tuple[str, str]]] = {}
        for rule in sorted(rules, key=len, reverse=True):
            host, slash, path = rule.partition("/")
            self.by_host.setdefault(host, []).append((slash + path, rule))

    def longest(self, host: str, path: str) -> str | None:
        """The longest rule that fits."""
        best = None
        while host:
            fits = next((rule for start, rule in self.by_host.get(host, ()) if path.startswith(start)), None)
            best = max(best, fits, key=lambda rule: len(rule or ""))
            host = host.partition(".")[2]
        return best


def term_finder(strict: Sequence[str], soft: Sequence[str]) -> ahocorasick.Automaton:
    """An automaton that gives for each term its number and whether it is strict."""
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(dict.fromkeys([*strict, *soft])):
        automaton.add_word(f" {term} ", (number, term in strict))
    if len(automaton):
        automaton.make_automaton()
    return automaton


def count_terms(urls: list[str | None], automaton: ahocorasick.Automaton) -> tuple[list[int], list[int]]:
    """Different strict and different soft terms in each address."""
    counts = np.zeros((2, len(urls)), int)
    texts = [f" {_MARKS.sub(' ', unquote(url or '').lower()).strip()} " for url in urls]
    ends = np.cumsum([len(text) for text in texts])
    seen = set()
    # Two spaces part neighbouring addresses and no term has two in a row, so none reaches across.
    for last, (number, strict) in automaton.iter("".join(texts)) if len(automaton) else ():
        page = int(np.searchsorted(ends, last, "right"))
        if (page, number) not in seen:
            seen.add((page, number))
            counts[0 if strict else 1, page] += 1
    return counts[0].tolist(), counts[1].tolist()


def filter_urls(pages: DataFrame, rules: dict[str, str], strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS,
                soft_needed: int = SOFT_NEEDED) -> DataFrame:
    """Judge ``pages`` (page_id, url): host, path, the rule that decided or null, and the
    verdict, "allow" or "block", with the number of different terms found.

    ``rules`` gives a verdict for each host and path, such as ``{"example.org/shop/": "block"}``.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, terms = Rules(rules), term_finder(strict, soft)
        for batch in batches:
            urls = batch.column("url").to_pylist()
            n_strict, n_soft = count_terms(urls, terms)
            places = [split_address(url) for url in urls]
            fits = [known.longest(*place) for place in places]
            verdicts = [rules[rule] if rule else "block" if a or b >= soft_needed else "allow" for rule, a, b in zip(fits, n_strict, n_soft)]
            yield record_batch(VERDICTS, [batch.column("page_id"), [h for h, _ in places], [p for _, p in places], fits, verdicts, n_strict, n_soft])

    return pages.selectExpr("cast(page_id as long) page_id", "url").transform(map_batches, judge, VERDICTS)


def url_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to take each page, by a few rules for hosts and else by the words of its address."""
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    return filter_urls(Tables(spark, tables_dir).pages, rules)
