"""Main text of web pages by text-to-tag ratio.

The standard library's parser reads a page as a stream of events, which become lines of text, cut where a
block element begins or ends.  Each line's ratio of characters to tags is smoothed over its neighbours, and
lines above the threshold mark the content.  The part of the page that holds them (its articles, if they hold most of
it) is then taken whole, so that the article's short lines stay, less what its markup calls something else: menus,
notices, forms, adverts, comments.  Such a name does not count where the content itself is inside, as in a page
that is one form.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm.staging import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset("""address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary
table tbody td tfoot th thead tr ul""".split())
#: Elements whose text is no part of the page as read.
UNREAD = frozenset("script style noscript template title button select textarea iframe object svg canvas".split())
#: Elements that are something other than the article.
ASIDE = frozenset("nav footer aside dialog menu".split())
ARTICLE = frozenset(("article", "main"))
#: Words in an element's class or id, and roles, that mark something other than the article.
NOT_CONTENT = frozenset("""ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner
cookie cookies consent gdpr notice notices alert popup modal overlay comment comments disqus reply replies respond
sidebar aside menu menus nav navbar navigation breadcrumb breadcrumbs footer masthead toolbar pagination pager share
sharing social related recommended newsletter subscribe subscription signup login search widget""".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Words in a name that say nothing about what the element holds.
NEUTRAL = frozenset("""area articles bar block body box button buttons card column container entry feed form frame group holder
icons inner item items links list module outer panel posts row section slot stories text thread unit wrap wrapper
zone""".split())
#: Open elements that a start tag ends: (start tags, what they end, elements across which they do not reach).
IMPLIED_ENDS = (
    (BLOCK - {"br"}, ("p", "button"), ("td", "th", "table", "caption")),
    ({"button"}, ("button",), ()),
    ({"li"}, ("li",), ("ul", "ol", "menu", "dir")),
    ({"dt", "dd"}, ("dt", "dd"), ("dl",)),
    ({"option", "optgroup"}, ("option",), ("select",)),
    ({"td", "th"}, ("td", "th"), ("tr", "table")),
    ({"tr", "tbody", "thead", "tfoot"}, ("tr", "td", "th"), ("table",)),
    ({"h1", "h2", "h3", "h4", "h5", "h6"}, ("h1", "h2", "h3", "h4", "h5", "h6"), ("td", "th", "section", "article", "div")),
)
#: For each start tag the last two of these.
ENDED_BY = {tag: [(ends, across) for starts, ends, across in IMPLIED_ENDS if tag in starts]
            for starts, _, _ in IMPLIED_ENDS for tag in starts}


class Element(NamedTuple):
    """An element, with the number of the one around it.  ``mark`` is what its markup calls it, if that is not the article, and
    ``plain`` tells whether this is all that the name says: 'sidebar' and 'sidebar-box' are plain, 'has-sidebar' is not."""

    tag: str
    parent: int = -1
    mark: str = ""
    plain: bool = False


class Line(NamedTuple):
    """A line of text, the number of tags before it, and the number of the innermost element around it."""

    text: str
    tags: int
    element: int


def mark_of(tag: str, attributes: list[tuple[str, str | None]], in_article: bool) -> tuple[str, bool]:
    """The mark of an element and whether it is plain; an empty mark if it may be the article."""
    if tag in ASIDE or tag == "header" and not in_article:
        return tag, True
    found = ("form", in_article) if tag == "form" else ("", False)
    for name, value in attributes:
        value = value or ""
        if name in ("class", "id"):
            if tag not in ("html", "body", *ARTICLE) or name == "class" and tag == "article":
                for part in value.split():
                    words = [word.lower() for word in NAME_WORDS.findall(part)]
                    mark = next((word for word in words if word in NOT_CONTENT), None)
                    plain = NOT_CONTENT.union(NEUTRAL).issuperset(words)
                    if mark and (not found[0] or plain):
                        found = mark, plain
        elif name == "role" and value in ROLES:
            return value, True
        elif name == "hidden" or name == "aria-hidden" and value == "true":
            return name, True
        elif name == "style" and "display:none" in value.replace(" ", "").lower():
            return name, True
    return found


class Lines(HTMLParser):
    """Collects the lines and elements of a page.  Each element comes after the one around it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("")]
        self.open = [0]  # numbers of the open elements
        self.places: dict[str, list[int]] = defaultdict(list)  # where in ``open`` each tag stands
        self.tags = 0
        self.unread = 0  # open elements whose text is not read
        self.text: list[str] = []
        self.lines: list[Line] = []

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append(Line(text, self.tags, self.open[-1]))
            self.tags = 0
        self.text = []

    def innermost(self, tags: Iterable[str]) -> int:
        """The place of the innermost open element with one of these tags, or -1."""
        return max([self.places[tag][-1] for tag in tags if self.places[tag]], default=-1)

    def close_from(self, place: int) -> None:
        """Ends the open elements from this place on."""
        if any(self.elements[number].mark for number in self.open[place:]):
            self.end_line()
        for number in self.open[place:]:
            self.places[self.elements[number].tag].pop()
            self.unread -= self.elements[number].tag in UNREAD
        del self.open[place:]

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCK:
            self.end_line()
        for ends, across in ENDED_BY.get(tag, ()):
            while (place := self.innermost(ends)) > 0 and place > self.innermost(across):
                self.close_from(place)
        if tag in VOID:
            return
        mark, plain = mark_of(tag, attributes, self.innermost(ARTICLE) >= 0)
        if mark or tag in UNREAD:
            self.end_line()
        self.elements.append(Element(tag, self.open[-1], mark, plain))
        self.places[tag].append(len(self.open))
        self.open.append(len(self.elements) - 1)
        self.unread += tag in UNREAD

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCK:
            self.end_line()
        place = self.innermost((tag,))
        # A stray end tag does not close the article.
        if place >= 0 and (tag in ("body", "html", *ARTICLE) or place > self.innermost(ARTICLE)):
            self.close_from(place)

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.text.append(data)


def content_lines(characters: np.ndarray, tags: np.ndarray, deviation: float = 1.0) -> np.ndarray:
    """Which lines are content: those whose smoothed text-to-tag ratio reaches the ratios' standard deviation."""
    ratio = characters / np.maximum(tags, 1)
    reach = int(3 * deviation)
    kernel = np.exp(-np.arange(-reach, reach + 1) ** 2 / (2 * deviation**2))
    smooth = np.convolve(np.pad(ratio, reach, mode="edge"), kernel / kernel.sum(), mode="valid")
    return smooth >= smooth.std()


def selected(lines: list[Line]) -> list[Line]:
    """The lines that :func:`content_lines` finds."""
    if not lines:
        return []
    chosen = content_lines(np.array([len(line.text) for line in lines]), np.array([line.tags for line in lines]))
    return [line for line, content in zip(lines, chosen) if content]


def nearest(elements: list[Element], found: Callable[[int, Element], bool]) -> list[int]:
    """For each element the innermost one around it, itself included, that is ``found``, or -1."""
    out: list[int] = []
    for number, element in enumerate(elements):
        out.append(number if found(number, element) else out[element.parent] if number else -1)
    return out


def text_in(lines: list[Line], groups: list[int]) -> dict[int, int]:
    """Characters in each group of elements."""
    sizes: dict[int, int] = defaultdict(int)
    for line in lines:
        sizes[groups[line.element]] += len(line.text)
    return sizes


def without_weak_marks(elements: list[Element], lines: list[Line]) -> list[Element]:
    """``elements``, in which those inside an article lose a mark that is not plain, if most of their text is selected.

    A section called 'related-work' is part of the article, and a row of links called so is not.
    """
    article = nearest(elements, lambda _, e: e.tag in ARTICLE)
    weak = nearest(elements, lambda i, e: bool(e.mark) and not e.plain and article[i] >= 0 and e.tag not in ARTICLE)
    sizes, chosen = text_in(lines, weak), text_in(selected(lines), weak)
    return [e._replace(mark="") if weak[i] == i and 2 * chosen.get(i, 0) >= sizes.get(i, 0) else e for i, e in enumerate(elements)]


def misnamed(elements: list[Element], lines: list[Line], trust: int = 10) -> set[int]:
    """The marked elements that hold the article all the same.

    The content is where most selected text has the same innermost mark, or none.  Text in an <article> or <main>
    counts ``trust`` times, and text under a plain mark as little, since comments can be longer than the article.
    An article in several elements with the same mark, like the widgets of a page builder, stays together.
    """
    marked, article = nearest(elements, lambda _, e: bool(e.mark)), nearest(elements, lambda _, e: e.tag in ARTICLE)
    weights: dict[int, float] = defaultdict(float)
    for line in selected([line for line in lines if marked[line.element] < 0]):
        weights[-1] += len(line.text) * (trust if article[line.element] >= 0 else 1)
    for line in selected(lines):
        if (mark := marked[line.element]) >= 0:
            weight = len(line.text) * (trust if article[line.element] >= mark else 1)
            weights[mark] += weight / (trust if elements[mark].plain else 1)
    best = max(weights, key=weights.__getitem__, default=-1)
    if best < 0:
        return set()
    inside = nearest(elements, lambda i, _: i == best)
    alike = {mark for line in lines if (mark := marked[line.element]) >= 0
             and (mark == best or inside[mark] < 0 and elements[mark][2:] == elements[best][2:])}
    found: set[int] = set()
    for mark in alike:
        while mark >= 0 and mark not in found:
            found.add(mark)
            mark = marked[elements[mark].parent]
    return found


def innermost(elements: list[Element], lines: list[Line]) -> int:
    """The innermost element that holds all of ``lines``."""
    around, number = {}, lines[0].element
    while number >= 0:
        around[number] = len(around)
        number = elements[number].parent
    common = nearest(elements, lambda i, _: i in around)  # where each element's own way out meets the first line's
    return max((common[line.element] for line in lines), key=around.__getitem__)


def articles(elements: list[Element], lines: list[Line], content: list[Line]) -> set[int]:
    """The outermost <article> and <main> elements that are mostly content, if they hold at least half of it.

    With less than that, these tags stand around something else, such as links to other articles.
    """
    outermost: list[int] = []
    for number, element in enumerate(elements):
        above = outermost[element.parent] if number else -1
        outermost.append(above if above >= 0 else number if element.tag in ARTICLE else -1)
    sizes, chosen = text_in(lines, outermost), text_in(content, outermost)
    largest = max(chosen, key=chosen.__getitem__)
    found = {e for e in chosen if e >= 0 and (e == largest or 2 * chosen[e] >= sizes[e])}
    return found if 2 * sum(chosen[e] for e in found) >= sum(chosen.values()) else set()


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, joined by single spaces; empty if there is none."""
    page = Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    elements = without_weak_marks(page.elements, page.lines)
    holders = misnamed(elements, page.lines)
    dropped = nearest(elements, lambda i, e: bool(e.mark) and i not in holders)
    lines = [line for line in page.lines if dropped[line.element] < 0]
    content = selected(lines)
    if not content:
        return ""
    regions = articles(elements, lines, content)
    if not regions:
        title = nearest(elements, lambda _, e: e.tag == "h1")
        titles = [line for line in lines if title[line.element] >= 0]
        region = innermost(elements, content)
        inside = nearest(elements, lambda i, _: i == region)
        regions = {region if any(inside[line.element] >= 0 for line in titles) else innermost(elements, content + titles)}
    inside = nearest(elements, lambda i, _: i in regions)
    return " ".join(line.text for line in lines if inside[line.element] >= 0)


def extracted(html: str) -> Column:
    """The main text of a column of pages."""
    return F.pandas_udf(lambda pages: pd.Series([main_text(page) for page in pages], dtype="object"), "string")(html)


def main_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every row of the ``pages`` table: page_id, url, text, n_chars."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", extracted("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
