"""The main text of web pages, found by a conditional random field over their blocks.

A page is cut into blocks, the stretches of text between block elements.  Each block
has features: the elements around it, what their classes and ids hint at, its length,
how much of it is links, how it ends.  A linear-chain field, trained on labelled pages,
weighs them together with the label of the block before, and the best row of labels
(Viterbi) says which blocks are the article.

Markup may be broken: unclosed elements end where HTML ends them, and a "<" that
begins no tag is text.  Null and empty pages, and pages without an article, have the
empty text.  Every row gives one row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starlathe.llm.arrow import map_batches, record_batch
from starlathe.llm.labelled_pages import labelled_pages
from starlathe.sources.tables import Tables

TEXTS = "page_id long, url string, text string, n_chars long"

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*)>""", re.DOTALL)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

#: Elements whose content is no markup and not text of the page, up to their closing tag.
RAW = frozenset("script style noscript title textarea iframe".split())
#: Elements with markup that is not text of the page; they end with their parent at the latest.
SILENT = frozenset("template select button svg object".split())
#: Elements that stand within a line; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr q s samp small "
                   "span strike strong sub sup time tt u var wbr "
                   "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
                   "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics annotation annotation-xml".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag of the same row closes.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",),
          "button": ("button",), "select": ("select",)}
#: Elements that tell something of the blocks within.
TELLING = frozenset("article main section nav header footer aside form ul ol table figure blockquote pre h1 h2 h3 h4 h5 h6 p li td address dialog".split())

#: What words in classes, ids and roles hint at.
HINTS = {
    "advert": ("ad", "ads", "advert", "adverts", "advertisement", "adsense", "banner", "promo", "promotion", "sponsor", "sponsored"),
    "menu": ("nav", "navbar", "navigation", "menu", "menubar", "breadcrumb", "breadcrumbs", "pager", "pagination", "tabs", "toolbar", "skip"),
    "edge": ("header", "masthead", "logo", "footer", "foot", "copyright", "legal", "contentinfo", "sidebar", "side", "aside", "complementary", "widget"),
    "notice": ("cookie", "cookies", "consent", "gdpr", "notice", "popup", "modal", "overlay", "alert", "newsletter", "subscribe", "subscription", "signup", "login", "paywall"),
    "comment": ("comment", "comments", "commentlist", "disqus", "reply", "replies", "respond", "discussion", "reviews"),
    "more": ("related", "recommended", "recommendations", "share", "sharing", "social", "tags", "teaser", "popular", "trending", "more"),
    "main": ("article", "content", "post", "entry", "story", "body", "main", "text", "maincontent"),
}
_HINT_OF = {word: hint for hint, words in HINTS.items() for word in words}


@dataclass
class Block:
    text: str
    features: list[str]
    main: bool = False  # as labelled; false in other pages


@dataclass
class _Element:
    tag: str
    features: tuple[str, ...] = ()
    main: bool = False
    silent: bool = False  # itself or an element around it


@dataclass
class _Reader:
    """Collects the blocks of a page."""

    blocks: list[Block] = field(default_factory=list)
    open: list[_Element] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    in_link: int = 0

    def _silent(self) -> bool:
        return bool(self.open) and self.open[-1].silent

    def text(self, text: str) -> None:
        if self._silent():
            return
        self.parts.append(text)
        if self.in_link:
            self.linked += len(text)

    def end_block(self) -> None:
        text = " ".join(unescape("".join(self.parts)).split())
        if text:
            self.blocks.append(Block(text, self._features(text), bool(self.open) and self.open[-1].main))
        self.parts, self.linked = [], 0

    def _features(self, text: str) -> list[str]:
        words, links = text.count(" ") + 1, self.linked / max(len(text), 1)
        found = {f for e in self.open for f in e.features}
        found.add("words:" + ("few" if words < 4 else "some" if words < 12 else "many" if words < 30 else "most"))
        found.add("links:" + ("none" if not links else "some" if links < 0.5 else "most"))
        found.add("ends" if text[-1] in ".!?:;…。！？\"'”»" else "open")
        if "©" in text[:200]:
            found.add("copyright")
        return sorted(found)

    def start(self, tag: str, attributes: str) -> None:
        if tag in SILENT or self._silent():  # the block around goes on behind it
            for other in CLOSES.get(tag, ()):
                self._close(other, within=("ul", "ol", "dl", "table"))
            if tag not in EMPTY and tag not in INLINE and not attributes.endswith("/"):
                self.open.append(_Element(tag, main=bool(self.open) and self.open[-1].main, silent=True))
            return
        if tag == "br":
            self.text(" ")
        if tag not in INLINE:
            self.end_block()
            self._close("p", within=("table", "article", "section", "div"))
        for other in CLOSES.get(tag, ()):
            self._close(other, within=("ul", "ol", "dl", "table"))
        if tag == "a":
            self.in_link = 1
        if tag in EMPTY or tag in INLINE:
            return
        features = [f"in:{tag}"] if tag in TELLING else []
        for names in _NAMES.findall(attributes) if attributes else ():
            features += [f"hint:{_HINT_OF[w]}" for w in re.split(r"[^a-z]+", names.lower()) if w in _HINT_OF]
        inherited = bool(self.open) and self.open[-1].main
        self.open.append(_Element(tag, tuple(features), "data-main" in attributes or inherited and "data-other" not in attributes))

    def end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = 0
        if tag not in INLINE:
            if tag not in SILENT and not (self._silent() and any(e.silent and e.tag == tag for e in self.open)):
                self.end_block()
            self._close(tag)

    def _close(self, tag: str, within: tuple[str, ...] = ()) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page in order."""
    reader, at = _Reader(), 0
    while found := _TAG.search(html, at):
        reader.text(html[at:found.start()])
        at = found.end()
        closing, tag, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag in RAW and not closing:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
        elif closing:
            reader.end(tag)
        else:
            reader.start(tag, attributes)
    reader.text(html[at:])
    reader.end_block()
    return reader.blocks


@dataclass
class BlockLabeler:
    """A linear-chain conditional random field with the labels other (0) and main (1)."""

    weights: dict[str, float]  # of each feature, for main against other
    steps: np.ndarray  # steps[a, b]: score of label b after label a
    first: np.ndarray

    def label(self, blocks: list[Block]) -> list[int]:
        """The best row of labels."""
        if not blocks:
            return []
        (oo, om), (mo, mm) = self.steps.tolist()
        weight, came = self.weights.get, []
        other, main = self.first.tolist()
        for i, block in enumerate(blocks):
            if i:
                came.append((int(main + mo > other + oo), int(main + mm > other + om)))
                other, main = max(other + oo, main + mo), max(other + om, main + mm)
            main += sum([weight(f, 0.0) for f in block.features])
        labels = [int(main > other)]
        for before in reversed(came):
            labels.append(before[labels[-1]])
        return labels[::-1]

    @classmethod
    def train(cls, pages: list[list[Block]], rounds: int = 500, pull: float = 0.002) -> BlockLabeler:
        """Fit to labelled ``pages`` by gradient ascent on their likelihood; ``pull`` keeps weights small."""
        pages = [p for p in pages if p]
        names = {f: i for i, f in enumerate(sorted({f for p in pages for b in p for f in b.features}))}
        length = max(map(len, pages))
        x = np.zeros((len(pages), length, len(names)))
        y, real = np.zeros((len(pages), length), int), np.zeros((len(pages), length), bool)
        for i, page in enumerate(pages):
            for t, block in enumerate(page):
                x[i, t, [names[f] for f in block.features]] = 1
                y[i, t], real[i, t] = block.main, True
        both = real[:, 1:]
        seen = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)], float)
        begun = np.array([(y[:, 0] == a).sum() for a in (0, 1)], float)
        weights, steps, first = np.zeros(len(names)), np.zeros((2, 2)), np.zeros(2)
        speed = [np.full_like(v, 1e-6) for v in (weights, steps, first)]
        for _ in range(rounds):
            score = np.stack([np.zeros(y.shape), x @ weights], axis=2)
            ahead, back = np.zeros(score.shape), np.zeros(score.shape)
            ahead[:, 0] = score[:, 0] + first
            for t in range(1, length):
                ahead[:, t] = np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1) + score[:, t]
            for t in range(length - 2, -1, -1):
                later = np.logaddexp.reduce(steps + (score[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
                back[:, t] = np.where(real[:, t + 1, None], later, 0)
            last = real.sum(axis=1) - 1
            total = np.logaddexp.reduce(ahead[np.arange(len(pages)), last], axis=1)
            likely = np.exp(ahead + back - total[:, None, None]) * real[:, :, None]
            pairs = np.exp(ahead[:, :-1, :, None] + steps + (score[:, 1:] + back[:, 1:])[:, :, None, :] - total[:, None, None, None])
            slopes = (np.einsum("pt,ptf->f", (y - likely[:, :, 1]) * real, x) - pull * len(pages) * weights,
                      seen - (pairs * both[:, :, None, None]).sum(axis=(0, 1)) - pull * len(pages) * steps,
                      begun - likely[:, 0].sum(axis=0) - pull * len(pages) * first)
            for value, slope, pace in zip((weights, steps, first), slopes, speed):
                pace += slope ** 2
                value += 0.5 * slope / np.sqrt(pace)
        return cls({f: float(weights[i]) for f, i in names.items()}, steps, first)


@lru_cache(maxsize=1)
def trained_labeler() -> BlockLabeler:
    """The labeler fitted to the example pages."""
    return BlockLabeler.train([page_blocks(html) for html in labelled_pages()])


def main_text(html: str | None, labeler: BlockLabeler) -> str:
    """The article of a page, one line for each block."""
    blocks = page_blocks(html or "")
    return "\n".join(b.text for b, label in zip(blocks, labeler.label(blocks)) if label)


def extract_main_text(pages: DataFrame, labeler: BlockLabeler) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length of every row of ``pages`` (page_id, url, html)."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, labeler) for html in batch.column("html").to_pylist()]
            yield record_batch(TEXTS, [batch.column("page_id"), batch.column("url"), texts, list(map(len, texts))])

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").transform(map_batches, extract, TEXTS)


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of each page."""
    return extract_main_text(Tables(spark, tables_dir).pages, trained_labeler())
