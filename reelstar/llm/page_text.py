"""The main text of web pages by composite text density.

An article has many characters for each tag and few of them in links; menus
and lists have the opposite. Every node of a page gets a density, characters
per tag adjusted for links, and the sum of its children's densities. The
subtree with the largest sum is the article's body. The lowest density on the
way from there up to the page's body is the threshold by which neighbouring
parts belong to it as well.

Parts that can be as dense as an article, such as reader comments or notices,
are known by their element, role, class or id, and left out before.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm.words import slices
from reelstar.sources.tables import read_table

# A comment, another declaration, or a tag with its attributes. What is never closed runs to the end of the page.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/[^A-Za-z])[^>]*+(?:>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?)*+)(?:>|\Z)""",
    re.DOTALL,
)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_UNSEEN = re.compile(r"""(?<![\w-])hidden(?![\w-])|display\s*:\s*none""", re.IGNORECASE)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is text up to their own end tag.
_RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
_ENDS_PARAGRAPH = frozenset("address article aside blockquote center details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Elements that end an open one of the same list, unless a container of theirs was opened since.
_SIBLINGS = {name: (names, within) for names, within in [
    (("li",), ("ul", "ol", "menu")), (("dt", "dd"), ("dl",)), (("td", "th"), ("tr", "table")), (("tr",), ("table",)), (("tbody", "thead", "tfoot"), ("table",)), (("option",), ("select",)),
] for name in names}

_NEVER_TEXT = frozenset("button canvas datalist noscript select svg template".split())
_SURROUNDINGS = frozenset("aside dialog footer form menu nav search".split())
#: Words in a role, class or id that mark surroundings.
_SURROUNDING_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments commentlist complementary "
    "consent contentinfo cookie cookies copyright dialog discussion disqus footer gdpr masthead menu menubar modal nav navbar navigation newsletter "
    "notice notices pager pagination popup promo promotion recommended related replies reply respond search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe subscription toolbar trending widget widgets".split()
)


class Page:
    """A page's elements in page order, each before its descendants, and its text in pieces."""

    def __init__(self, source: str):
        self.tags, self.parents, self.aside, self.pieces = ["#page"], [0], [False], []
        self._stack, self._opened = [0], defaultdict(list)
        place = 0
        while found := _MARKUP.search(source, place):
            self._text(source[place : found.start()])
            place = found.end()
            tag = (found["tag"] or "").lower()
            if tag and found["end"]:
                self._end(tag)
            elif tag in _RAW:
                close = re.compile(f"</{tag}(?![A-Za-z0-9])", re.IGNORECASE).search(source, place)
                place = close.start() if close else len(source)
            elif tag:
                self._start(tag, found["attributes"])
        self._text(source[place:])

    def _text(self, text: str) -> None:
        if text:
            self.pieces.append((self._stack[-1], html.unescape(text)))

    def _gap(self, tag: str) -> None:
        if tag not in _INLINE:
            self.pieces.append((self._stack[-1], " "))

    def _last(self, tags: Sequence[str]) -> int:
        """Depth of the innermost open element with one of these tags; 0 if there is none."""
        return max((self._opened[t][-1] for t in tags if self._opened[t]), default=0)

    def _close(self, depth: int) -> None:
        while len(self._stack) > depth:
            tag = self.tags[self._stack.pop()]
            self._opened[tag].pop()
            if tag not in _INLINE:
                self._opened["#block"].pop()
            self._gap(tag)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _ENDS_PARAGRAPH and (depth := self._last(["p"])):
            self._close(depth)
        if tag in _SIBLINGS:
            names, within = _SIBLINGS[tag]
            if (depth := self._last(names)) > self._last(within):
                self._close(depth)
        self._gap(tag)
        names = {w.lower() for found in _NAMES.findall(attributes) for w in _NAME_WORDS.findall("".join(found))} if attributes else ()
        unseen = tag in _NEVER_TEXT or bool(attributes and _UNSEEN.search(attributes))
        outside = tag == "header" and not self._last(["article", "main"])
        self.tags.append(tag)
        self.parents.append(self._stack[-1])
        self.aside.append("always" if unseen else tag in _SURROUNDINGS or outside or not _SURROUNDING_WORDS.isdisjoint(names))
        if tag not in _VOID:
            self._opened[tag].append(len(self._stack))
            if tag not in _INLINE:
                self._opened["#block"].append(len(self._stack))
            self._stack.append(len(self.tags) - 1)

    def _end(self, tag: str) -> None:
        depth = self._last([tag])
        # The end of a bold text, say, closes no paragraph that was opened since.
        if depth and (tag not in _INLINE or depth > self._last(["#block"])):
            self._close(depth)

    def without_surroundings(self) -> list[bool]:
        """Per element whether it stays: it is in no menu, notice, comments and the like.

        An element marked so stays if it holds the article or, unless it is
        such by its tag, the main heading; then only its name misleads.
        """
        holds = [tag == "main" or tag == "article" and not aside for tag, aside in zip(self.tags, self.aside)]
        heading = [tag == "h1" for tag in self.tags]
        for k in range(len(self.tags) - 1, 0, -1):
            holds[self.parents[k]] |= holds[k]
            heading[self.parents[k]] |= heading[k]
        stays = [True] * len(self.tags)
        for k in range(1, len(self.tags)):
            by_name = self.tags[k] not in _SURROUNDINGS - {"form"} and self.tags[k] != "header"
            innocent = self.aside[k] is not True or self.tags[k] in ("html", "body") or holds[k] or (by_name and heading[k])
            stays[k] = stays[self.parents[k]] and self.aside[k] != "always" and innocent
        return stays


def _density(chars: int, tags: int, link_chars: int, link_tags: int, link_share: float) -> float:
    """Characters per tag, the more the fewer of both are links."""
    if chars == 0:
        return 0.0
    tags, link_chars, link_tags, rest = max(tags, 1), max(link_chars, 1), max(link_tags, 1), max(chars - link_chars, 1)
    base = math.log(chars / rest * link_chars + link_share * chars + math.e)
    return chars / tags * max(0.0, math.log(chars / link_chars * tags / link_tags)) / math.log(base)


def page_text(source: str | None) -> str:
    """The main text of one page; white space inside it becomes single spaces. Empty if there is none."""
    page = Page(source or "")
    stays, parents, n = page.without_surroundings(), page.parents, len(page.tags)
    own, linked = [0] * n, [tag == "a" for tag in page.tags]
    for k in range(1, n):
        linked[k] |= linked[parents[k]]
    for k, text in page.pieces:
        own[k] += len("".join(text.split())) if stays[k] else 0
    chars, tags, link_chars, link_tags = own.copy(), [0] * n, [c if a else 0 for c, a in zip(own, linked)], [0] * n
    for k in range(n - 1, 0, -1):
        if stays[k]:
            up = parents[k]
            chars[up] += chars[k]
            tags[up] += tags[k] + 1
            link_chars[up] += link_chars[k]
            link_tags[up] += link_tags[k] + linked[k]
    if chars[0] == 0:
        return ""
    share = link_chars[0] / chars[0]
    density = [_density(*of, share) for of in zip(chars, tags, link_chars, link_tags)]
    sums = [_density(c, 1, c if a else 0, 1, share) for c, a in zip(own, linked)]
    for k in range(1, n):
        sums[parents[k]] += density[k] if stays[k] else 0.0
    best = max(range(n), key=lambda k: (sums[k] if stays[k] else -1.0, -k))

    path = [best]
    while path[-1]:
        path.append(parents[path[-1]])
    article = next((k for k in path if page.tags[k] == "article"), None)
    chosen = [False] * n
    if article is not None:
        chosen[article] = True
    else:
        threshold, on_path = min(density[k] for k in path), set(path)
        chosen[best] = True
        for k in range(1, n):
            chosen[k] |= parents[k] in on_path and k not in on_path and density[k] >= threshold
    for k in range(1, n):
        chosen[k] |= chosen[parents[k]]
    return " ".join("".join(text if stays[k] else " " for k, text in page.pieces if chosen[k]).split())


def with_page_text(pages: DataFrame, columns: Sequence[str] = ("page_id", "url"), source: str = "html") -> DataFrame:
    """Per page: ``columns``, its main ``text`` and ``n_chars``, the text's code points.

    Character references are decoded, the texts of blocks are joined by one
    space in page order, and nothing of the article is cut. A null or empty
    page, or one without an article, has an empty text. Repeated rows stay;
    other columns are left out.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = pa.array([page_text(page.as_py()) for page in batch.column(0)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], [*columns, "text"])

    kinds = [f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in columns]
    return pages.select(source, *columns).mapInArrow(extract, ", ".join([*kinds, "text string"])).withColumn("n_chars", F.char_length("text").cast("bigint"))


def page_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return with_page_text(read_table(spark, f"{folder}/pages.parquet"))
