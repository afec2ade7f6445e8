"""The main text of web pages, found by scoring the element tree.

Every paragraph earns points for its length and its commas and passes them to its ancestors, in
full to the parent and half as much with every step up. An element's points are discounted by the
share of its text that stands in links. The best element is the article; whatever stands beside it
and isn't made of links is kept with it, as are other articles of the page that aren't mere teasers. Menus, headers, footers, sidebars, notices,
adverts, forms and reader comments are left out before scoring.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
IGNORED = {
    "head", "title", "script", "style", "noscript", "template", "nav", "header", "footer", "aside", "form", "button", "select",
    "textarea", "dialog", "menu", "iframe", "object", "svg", "canvas", "audio", "video", "map",
}
# Words in a class, an id or a role that mark an element as no part of the article.
BOILERPLATE = {
    "ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "login", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo", "related", "replies", "share", "sharing",
    "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
COMMENTS = {"comment", "comments", "disqus", "replies"}
LONG = COMMENTS | {"consent", "cookie", "cookies", "gdpr"}  # can be longer than the article beside them
ARTICLES = {"article", "main"}
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
HOLDERS = ARTICLES | {"", "body", "div", "section", "td"}
NAMED = re.compile(r"[a-z]+")
TEASER_SHARE = 0.2  # of the best score
MOST_LINKED = 0.25  # of the text beside the best element


class Element:
    """One element: its place in the tree, its names with boilerplate words, its blocks' text and its points."""

    __slots__ = ("tag", "parent", "ignored", "names", "marked", "points", "length", "linked")

    def __init__(self, tag: str, parent: Element | None, ignored: bool, names: frozenset[str] = frozenset()) -> None:
        self.tag, self.parent, self.ignored, self.names = tag, parent, ignored, names
        # The nearest of its ancestors that is an article or has such a name; most have none.
        self.marked = parent if parent is None or parent.names or parent.tag in ARTICLES else parent.marked
        self.points, self.length, self.linked = 0.0, 0, 0

    def score(self) -> float:
        return self.points * (1 - self.linked / self.length) if self.length else 0.0


class PageReader(HTMLParser):
    """Collects the blocks of a page, each with the element it stands in, in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.top = self.at = Element("", None, False)
        self.elements: list[Element] = [self.top]  # parents first
        self.open: Counter[str] = Counter()
        self.blocks: list[tuple[Element, str, int]] = []
        self.pieces: list[str] = []
        self.links, self.linked = 0, 0

    def close_block(self) -> None:
        """End the running block: white space becomes one space, empty blocks vanish."""
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text and not self.at.ignored:
                self.blocks.append((self.at, text, min(self.linked, len(text))))
        self.pieces, self.linked = [], 0

    def _close_head(self) -> None:
        """End an open head, which needs no end tag."""
        self.close_block()
        if self.open["head"]:
            self._leave("head")

    def _leave(self, tag: str) -> None:
        """Go up to the parent of the nearest open element with this tag."""
        while True:
            left, self.at = self.at, self.at.parent
            self.open[left.tag] -= 1
            if left.tag == tag:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.at.tag == "head" and tag not in IN_HEAD:
            self._close_head()
        if tag == "a":
            self.links += 1
        if tag in INLINE:
            return
        if tag == "br":
            self.pieces.append(" ")
            return
        self.close_block()
        if tag in EMPTY:
            return
        self._close_implied(tag)
        marks = set() if tag in ("html", "body") else COMMENTS if tag in ARTICLES else BOILERPLATE
        names = {n for name, value in attrs if name in ("class", "id", "role") and value for n in value.lower().split()}
        self.at = Element(tag, self.at, self.at.ignored or tag in IGNORED, frozenset(n for n in names if _words(n) & marks))
        self.elements.append(self.at)
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY and tag not in INLINE:
            self.handle_endtag(tag)

    def _close_implied(self, tag: str) -> None:
        """A new block ends an open paragraph, and a new list or table item the one before it."""
        ends = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
        if self.at.tag == "p" or self.at.tag in ends.get(tag, ()):
            self._leave(self.at.tag)
            if tag == "tr" and self.at.tag == "tr":
                self._leave("tr")

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE or tag in EMPTY:
            return
        if self.open[tag]:
            self.close_block()
            self._leave(tag)
            self.links = 0

    def handle_data(self, data: str) -> None:
        if self.at.tag == "head" and data.strip():
            self._close_head()
        self.pieces.append(data)
        if self.links:
            self.linked += len(data.strip())


def without_boilerplate(blocks: list[tuple[Element, str, int]]) -> list[tuple[Element, str, int]]:
    """The blocks outside the elements whose names mark them as no part of the article.

    Wrappers have such words in their names too ("has-sidebar", "elementor-widget"). So a name
    marks nothing around the leading article, the one with most of the text in articles. Inside
    it, or on the whole page without one, a name marks nothing if most of the text stands under
    it; a name of such words alone ("ad") must also have the main heading, or all text. Comments
    and cookie notices may well be most of a page: without articles, their words mark nothing
    only around a main heading.
    """
    named = {e for element, _, _ in blocks for e in _line(element) if e.names}
    if not named:
        return blocks
    articles: Counter[Element] = Counter()
    in_articles = 0
    wrappers = set()
    for element, text, linked in blocks:
        around = [e for e in _line(element) if e.tag in ARTICLES and not e.names]
        articles.update(dict.fromkeys(around, len(text) - linked))
        in_articles += (len(text) - linked) * bool(around)
        if element.tag == "h1":
            wrappers.update(e for e in _line(element) if all(_words(n) & BOILERPLATE <= LONG for n in e.names))
    leading = min((a for a, size in articles.items() if 2 * size > in_articles), key=articles.__getitem__, default=None)
    wrappers.update(_line(leading))

    sizes: Counter[str] = Counter()
    total, headed, inside = 0, set(), set()
    for element, text, linked in blocks:
        line = list(_line(element))
        if leading is None or leading in line:
            marked = named.intersection(line) - wrappers
            inside |= marked
            names = {n for e in marked for n in e.names}
            if not any(_words(n) & LONG for n in names):
                sizes.update(dict.fromkeys(names, len(text) - linked))
                total += len(text) - linked
                headed |= names if element.tag == "h1" else set()
    common = {n for n, size in sizes.items() if 2 * size > total and (_words(n) - BOILERPLATE or n in headed or size == total)}

    def marks(name: str) -> bool:
        """Whether a name has boilerplate words beyond those of a common name that it begins with."""
        known = {w for n in common if name == n or name.startswith((f"{n}-", f"{n}_")) for w in _words(n)}
        return bool(_words(name) & BOILERPLATE - known)

    dropped = {e for e in named - wrappers if e not in inside or any(marks(n) for n in e.names)}
    return [block for block in blocks if dropped.isdisjoint(_line(block[0]))]


def main_text(html: str | None) -> str:
    """The article's blocks, joined by one space; empty for null, empty and textless pages."""
    if not html:
        return ""
    page = PageReader()
    page.feed(html)
    page.close()
    page.close_block()
    blocks = without_boilerplate(page.blocks)
    for element, text, linked in blocks:
        element.length += len(text)
        element.linked += linked
        # A paragraph earns for its parent, loose text for the element it stands in.
        target = element.parent if element.tag not in HOLDERS and element.parent else element
        target.points += 1 + text.count(",") + min(len(text) / 100, 3)
    for element in reversed(page.elements[1:]):
        element.parent.length += element.length
        element.parent.linked += element.linked
        element.parent.points += element.points / 2
    best = max(page.elements, key=Element.score)
    if not best.points:
        return ""
    # Article elements around the best container, or with most of its text, are the author's own statement of its extent.
    articles = [e for e in page.elements if e.tag in ARTICLES and e.length]
    article = next((e for e in _line(best) if e.tag in ARTICLES), None)
    if article is None and 2 * sum(e.length for e in articles if not any(a.tag in ARTICLES for a in _line(e.marked))) > best.length:
        article = max(articles, key=Element.score)
    best = article or best
    limit = TEASER_SHARE * best.score()
    # What wraps nothing else stands for the container itself.
    while article is None and best.parent is not None and best.parent.length == best.length:
        best = best.parent

    kept = {best}
    for element in page.elements[1:]:
        beside = element.parent is best.parent if article is None else element.tag in ARTICLES and element.score() >= limit
        if element.parent in kept or beside and element.linked <= MOST_LINKED * element.length:
            kept.add(element)
    # Text between the elements beside the best one belongs to their parent.
    loose = best.parent if article is None else None
    return " ".join(text for element, text, linked in blocks if element in kept or element is loose and linked <= MOST_LINKED * len(text))


@lru_cache(10_000)
def _words(name: str) -> frozenset[str]:
    return frozenset(NAMED.findall(name))


def _line(element: Element | None) -> Iterator[Element]:
    """The element and those of its ancestors that are articles or have a name of boilerplate words."""
    while element is not None:
        yield element
        element = element.marked


def extracted(html: Column) -> Column:
    """Main text of a column of pages; empty where there is none."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(h) for h in batch], dtype="object")

    return extract(html)
