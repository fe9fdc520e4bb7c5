"""Main text of web pages, from the container that a host's pages agree on.

Pages of one host share a template, so their articles stand in the same kind of
container. Each page scores its containers by the text in them and votes for the
best with all that belongs to its article around it, known by its path of tags and
classes without their numbers. The path with
most votes on a host is used to extract all its pages again. A page that has no
such container falls back on its own best one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.llm.url_rules import url_host
from starmart.sources.tables import read_source
from starmart.workspace import shared_dir

# Hosts whose winning paths are sent to all tasks; more hosts are joined by a shuffle.
MOST_SENT_HOSTS = 100_000

# Longer attributes aren't kept in memory.
MOST_REMEMBERED = 200

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/><]*)"
    r"(?P<attributes>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>", re.DOTALL)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their content isn't markup.
RAW = frozenset("script style textarea title noscript iframe template".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split())
# Elements that hold one block of text and belong to the container around them.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote ul ol dl table tbody thead tr td th figcaption".split())
# An opening tag ends an open element of the same group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
ROOTS = frozenset("html body main article".split())
UNWANTED = frozenset("nav footer aside button select label legend dialog menu svg object".split())


def _names(words: str) -> re.Pattern:
    return re.compile(rf"(?:^|[\s_-])(?:{words})(?:$|[\s_-])", re.IGNORECASE)


# Names of elements that are no part of an article, unless most of the page's text stands in them.
DOUBTFUL_NAMES = _names(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|newsletter|"
    r"subscribe|sidebar|widget|menu|nav\w*|breadcrumbs?|footer|header|masthead|share|sharing|"
    r"social|related|recommended|login|signup|search|complementary|contentinfo")
# Readers' comments may be longer than the article.
COMMENT_NAMES = _names("comments?|disqus|replies")
ARTICLE_HEAD = _names("(?:entry|post|article|story|content)[_-]?head(?:er|ing)?")


class Names(NamedTuple):
    """What an element's attributes say: its classes without numbers, and whether a name fits one of the lists."""

    classes: str
    head: bool
    comments: bool
    doubtful: bool


@lru_cache(maxsize=1 << 14)
def _described(attributes: str) -> Names:
    names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in NAMES.finditer(attributes)}
    return Names(".".join(sorted(re.sub(r"\d+", "", names.get("class", "")).split())), *(
        any(map(listed.search, names.values())) for listed in (ARTICLE_HEAD, COMMENT_NAMES, DOUBTFUL_NAMES)))


class Block(NamedTuple):
    text: str
    place: int
    linked: int


class Element(NamedTuple):
    """An open element: its tag, its place and that of its container, and the innermost doubtful element around."""

    tag: str
    place: int
    container: int
    wanted: bool
    doubt: int


class Places:
    """The containers of a page by path. Elements with equal tags and classes in the same place share one.

    Each is known by its parent and a key made from the names on its path, so deeply nested pages take no long texts.
    """

    def __init__(self):
        self.parent, self.tag, self.key, self.known = [-1], [""], [0], {}

    def within(self, parent: int, tag: str, classes: str) -> int:
        name = f"{tag}.{classes}"
        if (place := self.known.get((parent, name))) is None:
            place = self.known[parent, name] = len(self.parent)
            self.parent.append(parent)
            self.tag.append(tag)
            self.key.append(xxhash.xxh64_intdigest(name, self.key[parent]))
        return place


class Doubts:
    """Elements whose names speak against them, judged once the whole page is read."""

    def __init__(self):
        self.parent, self.comments, self.size, self.headed = [-1], [False], [0], [False]

    def add(self, parent: int, comments: bool) -> int:
        self.parent.append(parent)
        self.comments.append(comments)
        self.size.append(0)
        self.headed.append(False)
        return len(self.parent) - 1

    def left_out(self, all_text: int) -> list[bool]:
        """Comments go, unless the page's main heading is among them; other elements go if they hold a minor part of the text."""
        for i in range(len(self.parent) - 1, 0, -1):
            self.size[self.parent[i]] += self.size[i]
            self.headed[self.parent[i]] |= self.headed[i]
        out = [False] * len(self.parent)
        for i in range(1, len(out)):
            comments = self.comments[i] and not self.headed[i]
            if comments and not out[self.parent[i]]:
                all_text -= self.size[i]
            out[i] = out[self.parent[i]] or comments
        for i in range(1, len(out)):
            out[i] = out[i] or out[self.parent[i]] or 2 * self.size[i] < all_text
        return out


class Page:
    """The blocks of text of a page in order, without those in unwanted elements."""

    def __init__(self, html: str | None):
        self.places, self.doubts = Places(), Doubts()
        found = self._read(html or "")
        out = self.doubts.left_out(sum(len(block.text) for block, _ in found))
        self.blocks = [block for block, doubt in found if not out[doubt]]

    def _opened(self, tag: str, attributes: str, around: Element, in_article: bool) -> Element:
        # Pages repeat the same short attributes over and over.
        names = (_described if len(attributes) < MOST_REMEMBERED else _described.__wrapped__)(attributes)
        doubt = around.doubt
        if tag not in ROOTS and not names.head and (names.comments or names.doubtful or tag == "form"):
            doubt = self.doubts.add(doubt, names.comments)
        if tag in ("h1", "main"):
            self.doubts.headed[doubt] = True
        # The head of an article belongs to it; that of a page doesn't.
        wanted = around.wanted and tag not in UNWANTED and not (tag == "header" and not in_article and not names.head)
        if tag in INLINE:
            return Element(tag, around.place, around.container, wanted, doubt)
        place = self.places.within(around.place, tag, names.classes)
        return Element(tag, place, around.container if tag in TEXT_BLOCKS else place, wanted, doubt)

    def _read(self, html: str) -> list[tuple[Block, int]]:
        at = 0
        stack = [Element("", 0, 0, True, 0)]
        open_tags = Counter()
        blocks: list[tuple[Block, int]] = []
        parts: list[str] = []
        linked = 0

        def close_block() -> None:
            nonlocal linked
            if parts:
                if text := " ".join("".join(parts).split()):
                    blocks.append((Block(text, stack[-1].container, linked), stack[-1].doubt))
                    self.doubts.size[stack[-1].doubt] += len(text)
                parts.clear()
            linked = 0

        def pop_to(tags: set[str], stop: frozenset[str] = ROOTS) -> None:
            if not any(open_tags[tag] for tag in tags):
                return
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in tags:
                    open_tags.subtract(e.tag for e in stack[depth:])
                    del stack[depth:]
                    return
                if stack[depth].tag in stop:
                    return

        def add(text: str) -> None:
            nonlocal linked
            if stack[-1].wanted and text:
                parts.append(unescape(text))
                if any(e.tag == "a" for e in stack[-3:]):
                    linked += len(text)

        while found := MARKUP.search(html, at):
            add(html[at:found.start()])
            at = found.end()
            tag = (found["tag"] or "").lower()
            if not tag:
                continue
            if tag not in INLINE:
                close_block()
            elif tag == "br":
                parts.append(" ")
            if found["end"]:
                pop_to({tag}, frozenset() if tag in ROOTS else ROOTS)
            elif tag in RAW:
                close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(html, at)
                at = close.end() if close else len(html)
            elif tag not in VOID:
                if tag not in INLINE:
                    pop_to({"p"}, ROOTS | {"td", "th", "button"})
                    if tag in CLOSES:
                        pop_to(CLOSES[tag], ROOTS | {"ul", "ol", "dl", "table", "select"})
                stack.append(self._opened(tag, found["attributes"], stack[-1], open_tags["article"] > 0))
                open_tags[tag] += 1
        add(html[at:])
        close_block()
        return blocks

    def best_container(self) -> int | None:
        """Place of the article around the container with most text outside links.

        Half of a container's text counts for the container around it.
        """
        scores: dict[int, float] = {}
        for block in self.blocks:
            score = len(block.text) - 2 * block.linked
            around = self.places.parent[block.place]
            scores[block.place] = scores.get(block.place, 0) + score
            if around > 0:
                scores[around] = scores.get(around, 0) + score / 2
        if not scores:
            return None
        return self.whole_article(max(scores, key=lambda place: (scores[place], self.places.key[place])))

    def whole_article(self, place: int) -> int:
        """The outermost container that adds text of the article to that in ``place``.

        That is the article element, if there is one. Otherwise headings, leads and further sections stand in the
        containers around, up to the main element or the first one that adds mostly links.
        """
        parent, tag = self.places.parent, self.places.tag
        text, linked = [0] * len(parent), [0] * len(parent)
        for block in self.blocks:
            text[block.place] += len(block.text)
            linked[block.place] += block.linked
        for i in range(len(parent) - 1, 0, -1):
            text[parent[i]] += text[i]
            linked[parent[i]] += linked[i]
        article, at = None, place
        while at > 0:
            article, at = at if tag[at] == "article" else article, parent[at]
        if article is not None:
            return article
        whole = at = place
        while at > 0 and tag[at] != "main":
            at = parent[at]
            more = text[at] - text[whole]
            if more and 2 * (linked[at] - linked[whole]) > more:
                break
            if more:
                whole = at
        return whole

    def text_in(self, key: int | None) -> str:
        """Blocks within the container with this key, with an empty line between them."""
        inside = [k == key for k in self.places.key]
        for i in range(1, len(inside)):
            inside[i] = inside[i] or inside[self.places.parent[i]]
        return "\n\n".join(b.text for b in self.blocks if inside[b.place])

    def vote(self) -> str | None:
        """Key of the page's best container."""
        best = self.best_container()
        return None if best is None else f"{self.places.key[best]:016x}"


def extract_text(html: str | None, key: str | None) -> str:
    """Text in the container with this key, or else in the page's own best container."""
    page = Page(html)
    for container in (key, page.vote()):
        if container is not None and (text := page.text_in(int(container, 16))):
            return text
    return ""


@F.pandas_udf(StringType())
def vote(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for pages in batches:
        yield pages.map(lambda html: Page(html).vote())


@F.pandas_udf(StringType())
def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for pages, paths in batches:
        yield pd.Series([extract_text(html, path) for html, path in zip(pages, paths, strict=True)], dtype=object)


def host_containers(pages: DataFrame) -> DataFrame:
    """(host, path): the container that most pages of a host vote for. ``pages`` has columns host and html."""
    votes = pages.select("host", vote("html").alias("path")).groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"))
    return votes.where(F.col("path").isNotNull()).groupBy("host").agg(
        F.max_by("path", F.struct("n", "path")).alias("path"))


def main_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``row`` (the page as it came) and ``text``, its main text; empty for null, empty and textless pages.

    Pages without a host vote together. The text keeps one space for white space within a block.
    """
    shared_dir(pages.sparkSession)
    hosted = pages.select(F.struct("*").alias("row"), url_host(F.col(url_column)).alias("host"))
    containers = host_containers(pages.select(
        url_host(F.col(url_column)).alias("host"), F.col(html_column).alias("html"))).checkpoint(eager=True)
    if containers.limit(MOST_SENT_HOSTS + 1).count() <= MOST_SENT_HOSTS:
        containers = F.broadcast(containers)
    return hosted.join(containers, "host", "left").select(
        "row", extract.asNondeterministic()(F.col("row")[html_column], "path").alias("text"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_source(spark, source_dir, "pages").select("page_id", "url", "html")
    return main_text(pages).select("row.page_id", "row.url", "text", F.length("text").cast("bigint").alias("n_chars"))
