"""Main text of web pages, by how much text their lines hold for each tag.

The standard library's parser streams a page's events; every block of text
becomes a line with its ratio of characters to tags. The ratios are smoothed
with a Gaussian, and lines above a threshold form the content clusters. A
page's articles and main part are its content if they hold most of the clustered
text, otherwise the innermost element that holds every cluster is. All lines of
the content count, short ones too, except parts that say they are something else.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that neither start a line nor are tracked, since pages often leave them open.
INLINE = frozenset("b i u s em strong small big font tt sub sup mark code abbr cite q kbd del ins".split())
TRACKED_INLINE = frozenset("a span label time".split())
SILENT = frozenset("script style noscript template title head svg math iframe object".split())
#: Elements that can stand in a head; any other ends it, since its end tag is optional.
HEAD_PARTS = frozenset("base basefont bgsound link meta title style script noscript template".split())
OTHER_PARTS = frozenset("nav header footer aside button select textarea dialog menu".split())
#: Words of class, id and role that mark parts beside the article.
OTHER_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus "
    "footer header masthead menu modal nav navbar navigation newsletter notice notification popup promo promoted related "
    "reply replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
NAME = re.compile(r"[a-z]+")
CLOSES_PARAGRAPH = frozenset("p div article section main ul ol li table tr td h1 h2 h3 h4 h5 h6 blockquote pre figure footer header nav aside form hr".split())
#: Share of the clustered text that articles and main part must hold to be the whole content.
HELD = 0.5
#: Share of a page's text that must lie outside the parts that only a name, or being a form, marks as beside the article.
LEFT = 0.2
#: Characters a tag from which a line is plain text; more do not count, so one long paragraph leaves the others their weight.
DENSE = 100


class _Lines(HTMLParser):
    """Collects lines as (element, text, tags); elements as (parent, tag, counts as other).

    `doubtful` holds the elements that a name or being a form marks as beside the
    article. Their text is collected, since such marks also stand on what encloses it.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements: list[tuple[int, str, bool]] = [(-1, "", False)]
        self.open: list[int] = [0]
        self.names: Counter[str] = Counter()
        self.doubtful: set[int] = set()
        self.lines: list[tuple[int, str, int]] = []
        self.parts: list[str] = []
        self.tags = 0
        self.articles = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((self.open[-1], text, self.tags))
            self.tags = 0
        self.parts.clear()

    def close_to(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        if not self.names[tag]:
            return
        for k in range(len(self.open) - 1, 0, -1):
            name = self.elements[self.open[k]][1]
            if name == tag:
                self.names.subtract(self.elements[e][1] for e in self.open[k:])
                del self.open[k:]
                return
            if name in within:
                return

    def in_head(self) -> bool:
        return self.elements[self.open[-1]][1] == "head"

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "body" or self.in_head() and tag not in HEAD_PARTS:
            self.close_to("head")
        if tag in INLINE:
            return
        if tag not in TRACKED_INLINE and tag != "wbr":
            if tag == "br":
                self.parts.append(" ")
            else:
                self.end_line()
        if tag in CLOSES_PARAGRAPH:
            self.close_to("p", OTHER_PARTS | {"form", "div", "article", "section", "main", "li", "td", "blockquote"})
        if tag == "li":
            self.close_to("li", frozenset(("ul", "ol", "menu")))
        if tag in VOID:
            return
        above = self.elements[self.open[-1]]
        other, beside = above[2] or tag in OTHER_PARTS or tag in SILENT, tag == "form"
        # The first article is never something else; later ones are if a whole name says so, as those of comments do.
        later, self.articles = tag == "article" and self.articles > 0, self.articles + (tag == "article")
        if not other and (later or tag not in ("html", "body", "article", "main")):
            for name, value in attrs:
                if name in ("class", "id", "role") and value and not OTHER_NAMES.isdisjoint(value.lower().split() if later else NAME.findall(value.lower())):
                    beside = True
                elif name == "hidden" or name == "aria-hidden" and value == "true":
                    other = True
        if tag == "main" or tag == "article" and not later:
            # What encloses the article isn't beside it.
            self.doubtful.difference_update(self.open)
        self.elements.append((self.open[-1], tag, other))
        self.open.append(len(self.elements) - 1)
        self.names[tag] += 1
        if beside and not other:
            self.doubtful.add(len(self.elements) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in INLINE:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in INLINE or tag in VOID:
            return
        if tag not in TRACKED_INLINE:
            self.end_line()
        self.close_to(tag)

    def handle_data(self, data: str) -> None:
        if self.in_head() and not data.isspace():
            self.close_to("head")
        if not self.elements[self.open[-1]][2]:
            self.parts.append(data)


def clusters(ratios: np.ndarray, radius: int = 2) -> np.ndarray:
    """Which lines belong to content: their smoothed ratio reaches the spread of all smoothed ratios, or they hold the most."""
    weights = np.exp(-0.5 * np.arange(-radius, radius + 1) ** 2)
    smooth = np.convolve(np.pad(ratios, radius, mode="edge"), weights / weights.sum(), mode="valid")
    return (smooth >= smooth.std()) | (smooth == smooth.max())


def _without_other_parts(page: _Lines) -> list[tuple[int, str, int]]:
    """The lines outside doubtful elements, each with all the tags since the one before it.

    While those elements hold nearly all text of the page, the largest ones are
    taken for what encloses the article, or for its parts.
    """
    doubtful, total = set(page.doubtful), sum(len(text) for _, text, _ in page.lines)
    while True:
        outermost = [0] * len(page.elements)
        for e in range(1, len(outermost)):
            outermost[e] = outermost[page.elements[e][0]] or e * (e in doubtful)
        held: Counter[int] = Counter()
        for element, text, _ in page.lines:
            held[outermost[element]] += len(text)
        if held.pop(0, 0) >= LEFT * total or not held:
            break
        most = max(held.values())
        doubtful.difference_update(e for e, size in held.items() if 2 * size >= most)
    kept, passed = [], 0
    for element, text, tags in page.lines:
        passed += tags
        if not outermost[element]:
            kept.append((element, text, passed))
            passed = 0
    return kept


def main_text(html: str | None) -> str:
    """The article of a page in reading order, its blocks joined by single spaces; empty for null or pages without text."""
    if not html:
        return ""
    page = _Lines()
    page.feed(html)
    page.close()
    page.end_line()
    lines = _without_other_parts(page)
    if not lines:
        return ""
    parents = [p for p, _, _ in page.elements]
    chosen = clusters(np.array([min(DENSE, len(text) / max(1, tags)) for _, text, tags in lines]))
    own = np.zeros(len(parents))
    for (element, text, _), content in zip(lines, chosen):
        own[element] += len(text) * content
    for e in range(len(parents) - 1, 0, -1):
        own[parents[e]] += own[e]
    inside = np.zeros(len(parents), bool)
    for e in range(1, len(parents)):
        inside[e] = inside[parents[e]] or page.elements[e][1] in ("article", "main")
    if sum(len(text) for (element, text, _), content in zip(lines, chosen) if content and inside[element]) < HELD * own[0]:
        # Elements come in page order, so the last one that holds all is the innermost.
        region = max(e for e in range(len(parents)) if own[e] == own[0])
        inside[:] = False
        inside[region] = True
        for e in range(region + 1, len(parents)):
            inside[e] = inside[parents[e]]
    return " ".join(text for element, text, _ in lines if inside[element])


def extract(html):
    """Column of the main texts of whole pages."""

    @F.pandas_udf("string")
    def of(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return of(html)
