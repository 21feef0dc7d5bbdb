"""Extract the main text of web pages from flat blocks.

A page is cut at its block tags into a flat list of text blocks. Each is described by its words, its link
density (share of words inside links), the same two figures of the blocks before and after it, and the
part of the page its markup names. A decision tree grown from the small labelled table below tells the
article from everything round it.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from terralayer.llm.decision_tree import Node, decide, grow
from terralayer.sources.tables import load

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead title tr ul".split()
)
_VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SILENT_TAGS = frozenset(
    "script style head title template noscript iframe object svg canvas audio video button select "
    "textarea option datalist".split()
)
_SURROUNDING_TAGS = frozenset("nav aside menu dialog".split())
_ARTICLE_TAGS = frozenset("article main".split())
#: Words in class, id and role attributes that name a part round the article.
_SURROUNDING_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
    "contentinfo cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice notices pager pagination popup promo promoted promotion related reply replies respond share sharing "
    "sidebar signup skip social sponsor sponsored subscribe toolbar widget widgets".split()
)
#: Words that go with those in ids; an id with any other word is taken for a title's.
_COMPANIONS = frozenset(
    "area bar bottom box buttons container form inner left links list main posts reader right section site top user wrapper".split()
)
#: Words that tell that an element has such a part beside its text, as in "post-with-sidebar".
_BESIDE = frozenset("has no with without".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NAME = re.compile(r"[a-z]+")

#: Start tags that end an open element of the second kinds, unless one of the third lies between.
_IMPLIED_ENDS = (
    ("li", ("li",), ("ul", "ol", "menu")),
    ("dt dd", ("dt", "dd"), ("dl",)),
    ("tr tbody tfoot thead", ("tr",), ("table",)),
    ("td th", ("td", "th"), ("table", "tr")),
)
_ENDS = {tag: (ended, walls) for tags, ended, walls in _IMPLIED_ENDS for tag in tags.split()}
#: A paragraph ends before these.
_ENDS_PARAGRAPH = _BLOCK_TAGS - frozenset("body caption head html legend tbody td tfoot th thead title tr".split())
_PARAGRAPH_WALLS = ("button", "caption", "object", "table", "td", "th")


def _names_surroundings(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    """Whether class, id or role name a part round the article. Ids of headings and sections are often made
    from a title's words, so an id counts only if all of its words fit, and on a heading not at all."""
    for attribute, value in attributes:
        if attribute not in ("class", "id", "role"):
            continue
        for name in (value or "").lower().split():
            words = set(_NAME.findall(name))
            if words.isdisjoint(_SURROUNDING_NAMES) or words & _BESIDE:
                continue
            if attribute != "id" or (tag not in _HEADINGS and words <= _SURROUNDING_NAMES | _COMPANIONS):
                return True
    return False


SURROUNDING, UNNAMED, ARTICLE = -1, 0, 1
#: part, words, link density, words before, density before, words after, density after, main text?
LABELLED_BLOCKS = (
    (SURROUNDING, 1, 1.00, 0, 0.00, 1, 1.00, False),
    (SURROUNDING, 3, 1.00, 2, 1.00, 4, 1.00, False),
    (SURROUNDING, 8, 0.00, 1, 1.00, 9, 0.00, False),
    (SURROUNDING, 12, 0.00, 80, 0.00, 0, 0.00, False),
    (SURROUNDING, 45, 0.00, 60, 0.00, 30, 0.00, False),
    (SURROUNDING, 90, 0.05, 70, 0.00, 40, 0.00, False),
    (SURROUNDING, 25, 0.30, 25, 0.30, 25, 0.30, False),
    (SURROUNDING, 6, 0.00, 12, 0.00, 70, 0.00, False),
    (SURROUNDING, 60, 0.00, 30, 0.00, 0, 0.00, False),
    (SURROUNDING, 200, 0.00, 50, 0.00, 90, 0.00, False),
    (SURROUNDING, 2, 0.50, 2, 0.50, 60, 0.00, False),
    (SURROUNDING, 15, 0.00, 60, 0.00, 55, 0.00, False),
    (SURROUNDING, 35, 0.10, 4, 0.00, 45, 0.00, False),
    (SURROUNDING, 110, 0.00, 0, 0.00, 3, 1.00, False),
    (SURROUNDING, 20, 0.00, 90, 0.10, 100, 0.00, False),
    (ARTICLE, 1, 0.00, 50, 0.00, 60, 0.00, True),
    (ARTICLE, 2, 0.00, 3, 0.00, 2, 0.00, True),
    (ARTICLE, 5, 0.00, 40, 0.00, 0, 0.00, True),
    (ARTICLE, 9, 0.00, 4, 1.00, 3, 1.00, True),
    (ARTICLE, 14, 0.90, 12, 0.80, 16, 0.00, True),
    (ARTICLE, 18, 0.00, 2, 0.00, 6, 0.00, True),
    (ARTICLE, 40, 0.60, 30, 0.00, 10, 0.00, True),
    (ARTICLE, 1, 0.00, 1, 0.00, 0, 0.00, True),
    (ARTICLE, 7, 0.00, 9, 0.00, 40, 0.00, True),
    (ARTICLE, 10, 0.00, 1, 1.00, 30, 0.00, True),
    (ARTICLE, 60, 0.00, 8, 0.00, 70, 0.05, True),
    (ARTICLE, 120, 0.10, 60, 0.00, 12, 0.00, True),
    (ARTICLE, 3, 1.00, 60, 0.00, 50, 0.00, True),
    (ARTICLE, 25, 0.20, 30, 0.00, 0, 0.00, True),
    (ARTICLE, 1, 1.00, 1, 1.00, 1, 1.00, True),
    (ARTICLE, 4, 1.00, 3, 1.00, 12, 0.00, True),
    (ARTICLE, 12, 0.90, 10, 0.90, 11, 0.80, True),
    (ARTICLE, 30, 0.70, 12, 1.00, 25, 0.60, True),
    (ARTICLE, 40, 0.50, 60, 0.00, 20, 0.60, True),
    (ARTICLE, 5, 0.00, 2, 1.00, 3, 1.00, True),
    (ARTICLE, 6, 0.00, 80, 0.00, 0, 0.00, True),
    (ARTICLE, 4, 0.00, 6, 0.00, 5, 0.00, True),
    (ARTICLE, 8, 0.10, 4, 1.00, 4, 0.50, True),
    (UNNAMED, 1, 1.00, 1, 1.00, 1, 1.00, False),
    (UNNAMED, 2, 1.00, 0, 0.00, 9, 0.00, False),
    (UNNAMED, 6, 1.00, 70, 0.00, 80, 0.00, False),
    (UNNAMED, 1, 1.00, 55, 0.00, 4, 0.00, False),
    (UNNAMED, 3, 0.00, 2, 1.00, 0, 0.00, False),
    (UNNAMED, 10, 0.00, 5, 1.00, 0, 0.00, False),
    (UNNAMED, 4, 1.00, 3, 1.00, 12, 0.00, False),
    (UNNAMED, 12, 0.90, 10, 0.90, 11, 0.80, False),
    (UNNAMED, 30, 0.70, 12, 1.00, 25, 0.60, False),
    (UNNAMED, 40, 0.50, 60, 0.00, 20, 0.60, False),
    (UNNAMED, 5, 0.00, 2, 1.00, 3, 1.00, False),
    (UNNAMED, 6, 0.00, 80, 0.00, 0, 0.00, False),
    (UNNAMED, 4, 0.00, 6, 0.00, 5, 0.00, False),
    (UNNAMED, 8, 0.10, 4, 1.00, 4, 0.50, False),
    (UNNAMED, 7, 0.00, 3, 1.00, 60, 0.00, True),
    (UNNAMED, 9, 0.00, 50, 0.00, 70, 0.00, True),
    (UNNAMED, 3, 0.00, 45, 0.00, 55, 0.05, True),
    (UNNAMED, 20, 0.00, 25, 0.00, 30, 0.00, True),
    (UNNAMED, 35, 0.10, 8, 0.00, 40, 0.00, True),
    (UNNAMED, 60, 0.00, 1, 1.00, 1, 1.00, True),
    (UNNAMED, 80, 0.05, 70, 0.00, 5, 0.00, True),
    (UNNAMED, 150, 0.20, 90, 0.00, 60, 0.10, True),
    (UNNAMED, 22, 0.00, 40, 0.00, 0, 0.00, True),
    (UNNAMED, 50, 0.00, 60, 0.00, 1, 1.00, True),
    (UNNAMED, 35, 0.00, 50, 0.00, 3, 0.00, True),
    (UNNAMED, 28, 0.00, 4, 1.00, 6, 0.00, True),
    (UNNAMED, 45, 0.05, 2, 0.00, 0, 0.00, True),
)


@dataclass
class Block:
    text: str
    link_words: int
    part: int
    #: Elements around the block whose names are those of surroundings, and the form it is in, or 0.
    named: int = 0
    form: int = 0

    @property
    def words(self) -> int:
        return self.text.count(" ") + 1

    @property
    def link_density(self) -> float:
        return self.link_words / self.words


class _Blocks(HTMLParser):
    """Collects the text blocks of a page. Paragraphs, list items and table cells left open end where the next
    begins, other open elements with the element around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, tuple[int, int, bool], bool]] = []
        self._forms = 0
        self._forms_with_article: set[int] = set()
        self._depth: Counter[str] = Counter()
        self._silent = 0
        self._text: list[str] = []
        self._linked: list[str] = []

    def _place(self) -> tuple[int, int, bool]:
        """The part, the named elements around, and whether a tag says that this is no article."""
        return self._open[-1][1] if self._open else (UNNAMED, 0, False)

    def _named(self, tag: str, attributes: list[tuple[str, str | None]]) -> tuple[int, int, bool]:
        inside, named, settled = self._place()
        if settled or tag in _SURROUNDING_TAGS or (tag in ("header", "footer") and inside != ARTICLE):
            return SURROUNDING, named, True
        if tag not in ("body", "html", *_ARTICLE_TAGS) and _names_surroundings(tag, attributes):
            return SURROUNDING, named + 1, False
        return ARTICLE if tag in _ARTICLE_TAGS else inside, named, False

    def end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            part, named, _ = self._place()
            form = self._forms if self._depth["form"] else 0
            self.blocks.append(Block(text, len("".join(self._linked).split()), part, named, form))
        self._text, self._linked = [], []

    def page_blocks(self) -> list[Block]:
        """The blocks without those of mere forms. A form that holds an article or most words is the page's own.

        A wrapper such as "content-sidebar-wrap" may hold the article, but so may a list of comments or related
        pages. The articles with the fewest named elements around them are the page's."""
        words = Counter()
        for block in self.blocks:
            words[block.form] += block.words
        own = {0, *self._forms_with_article, *(form for form, n in words.items() if 2 * n > words.total())}
        blocks = [block for block in self.blocks if block.form in own]
        least = min((block.named for block in blocks if block.part == ARTICLE), default=0)
        for block in blocks:
            if block.part == ARTICLE and block.named > least:
                block.part = SURROUNDING
        return blocks

    def _end_implied(self, ended: tuple[str, ...], walls: tuple[str, ...]) -> None:
        """End the innermost open element of these kinds, unless a wall is open inside it."""
        if any(self._depth[tag] for tag in ended):
            for name, _, _ in reversed(self._open):
                if name in ended:
                    return self.handle_endtag(name)
                if name in walls:
                    return None
        return None

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self.end_block()
            if tag in _ENDS_PARAGRAPH:
                self._end_implied(("p",), _PARAGRAPH_WALLS)
            if tag in _ENDS:
                self._end_implied(*_ENDS[tag])
        elif tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            silent = tag in _SILENT_TAGS
            self._open.append((tag, self._named(tag, attrs), silent))
            if tag == "form" and not self._depth["form"]:
                self._forms += 1
            elif tag in _ARTICLE_TAGS and self._depth["form"]:
                self._forms_with_article.add(self._forms)
            self._depth[tag] += 1
            self._silent += silent

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._depth[tag]:
            if self._open[-1][0] == "form":
                self.end_block()
            name, _, silent = self._open.pop()
            self._depth[name] -= 1
            self._silent -= silent
            if name == tag:
                break

    def handle_data(self, data):
        if not self._silent:
            self._text.append(data)
            self._linked.append(data if self._depth["a"] else " ")


@cache
def block_tree() -> Node:
    table = np.array(LABELLED_BLOCKS, float)
    return grow(table[:, :-1], table[:, -1].astype(bool))


def main_text(html: str | None) -> str:
    """The blocks of the article in page order, one a line; empty if the page has none."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    blocks, edge = page.page_blocks(), (0, 0.0)
    figures = [edge, *((b.words, b.link_density) for b in blocks), edge]
    kept = [
        block.text for i, block in enumerate(blocks)
        if decide(block_tree(), (block.part, *figures[i + 1], *figures[i], *figures[i + 2]))
    ]
    return "\n".join(kept)


@F.pandas_udf(StringType())
def extracted_text(html: pd.Series) -> pd.Series:
    """The main text of each page."""
    return html.map(main_text).astype(object)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page. A null or empty page has an empty text."""
    pages = load(spark, base_dir, "pages")
    return pages.select("page_id", "url", extracted_text("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
