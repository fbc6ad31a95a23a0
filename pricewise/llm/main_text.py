"""Extract the main text of web pages from the density of text between tags."""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that stay inside a line of text; any other tag ends the line.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
DROPPED = frozenset(
    "nav footer aside form script style noscript template head title button select textarea iframe svg "
    "object canvas dialog menu".split()
)
# Those of them whose text no reader sees as such.
UNSEEN = DROPPED - frozenset("nav footer aside form menu dialog".split())
# Classes, ids and roles that mark an element as one of these. Only whole names count: "has-sidebar" is a page's wrapper.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies "
    "disqus footer menu nav navbar navigation newsletter notice pagination popup promo related share "
    "sidebar social sponsored subscribe widget".split()
)


COMMENTS = frozenset("comment comments disqus".split())

_CELLS = frozenset("tr tbody thead tfoot".split())
_ITEMS = _CELLS | {"li", "dt", "dd", "td", "th"}
_BLOCKS = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hgroup hr main menu nav ol p pre search section table ul".split()
)
_LISTS, _TABLES = frozenset(("ul", "ol", "menu")), frozenset(("table",))
# Elements that need no end tag: the start tags that end them, and the elements around them, whose end does too.
OPEN_ENDED = {
    "p": (_BLOCKS | _ITEMS, _BLOCKS - {"p", "hr"} | _ITEMS | {"body", "html"}),
    "li": (frozenset(("li",)), _LISTS),
    "dt": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "dd": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "tr": (_CELLS, _TABLES),
    "td": (_CELLS | {"td", "th"}, _TABLES),
    "th": (_CELLS | {"td", "th"}, _TABLES),
    "head": (_BLOCKS | _ITEMS | INLINE, frozenset(("template", "noscript", "html"))),
}


class _Lines(HTMLParser):
    """Turns parser events into lines: (text, tags, characters in links, article number).

    ``wrappers`` are positions of elements to keep although they look like clutter; None
    keeps all that may be wrappers.
    """

    def __init__(self, wrappers: frozenset[tuple[int, int]] | None = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int]] = []
        self._parts: list[str] = []
        self._tags = self._linked = 0
        self._articles = self._article = 0
        self._open_articles: list[int] = []
        self._dropped: tuple[str, int] | None = None  # the element being left out and its depth
        self._nested = 0  # elements open in it that may hold others of its kind
        self._unseen = 0  # elements open in it whose text no reader sees
        self._in_link = False
        self._wrappers = wrappers
        self._place: tuple[int, int] | None = None  # where it starts, if it may be a wrapper
        self.seen = 0  # characters outside links, dropped ones included
        self.held: dict[tuple[int, int], int] = {}  # those of each dropped element that may be a wrapper

    def _drop(self, tag: str, wrapper: bool) -> None:
        self._dropped = (tag, 1)
        self._nested, self._unseen = 0, int(tag in UNSEEN)
        self._place = self.getpos() if wrapper else None
        self._in_link = False

    def end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.lines.append((text, self._tags, self._linked, self._article))
            self._tags = self._linked = 0
        self._parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("article", "main") or tag == "body":
            self._dropped = None  # an element left open before the content ends here
        if self._dropped:
            root = self._dropped[0]
            starts, around = OPEN_ENDED.get(root, ((), ()))
            if self._nested or tag not in starts:
                self._nested += tag in around
                self._unseen += tag in UNSEEN
                self._in_link |= tag == "a"
                if tag == root:
                    self._dropped = (tag, self._dropped[1] + 1)
                return
            self._dropped, self._in_link = None, False
        self._tags += 1
        if tag not in INLINE:
            self.end_line()
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower().split()
        named = not DROPPED_NAMES.isdisjoint(names)
        wrapper = tag == "form" or (tag not in DROPPED and COMMENTS.isdisjoint(names))
        kept = wrapper and (self._wrappers is None or self.getpos() in self._wrappers)
        if tag in ("article", "main"):
            self._articles += 1
            self._open_articles.append(self._article)
            self._article = self._articles
        elif tag not in VOID and tag not in ("html", "body") and not kept and (
            tag in DROPPED or named or (tag == "header" and not self._article)
        ):
            self._drop(tag, wrapper)
        elif tag == "a":
            self._in_link = True

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self._dropped and tag not in INLINE:
            self.end_line()

    def handle_endtag(self, tag: str) -> None:
        if self._dropped:
            root, depth = self._dropped
            around = OPEN_ENDED[root][1] if root in OPEN_ENDED else ()
            self._in_link &= tag != "a"
            self._unseen -= tag in UNSEEN and self._unseen > 0
            if tag in around and not self._nested:
                self._dropped = None  # the element around it ends, which is handled below
            else:
                self._nested -= tag in around
                if tag == root:
                    ends = not self._nested if around else depth == 1
                    self._dropped = None if ends else (tag, depth - 1)
                return
        self._tags += 1
        if tag == "a":
            self._in_link = False
        if tag not in INLINE:
            self.end_line()
        if tag in ("article", "main") and self._open_articles:
            self._article = self._open_articles.pop()

    def handle_data(self, data: str) -> None:
        size = 0 if self._in_link or (self._dropped and self._unseen) else len(data.strip())
        self.seen += size
        if not self._dropped:
            self._parts.append(data)
            if self._in_link:
                self._linked += len(data)
        elif self._place:
            self.held[self._place] = self.held.get(self._place, 0) + size


def _smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian average over neighbouring lines; weights are renormalised at the ends."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    total = np.convolve(values, kernel)[reach:reach + len(values)]
    return total / np.convolve(np.ones(len(values)), kernel)[reach:reach + len(values)]


def _lines(html: str) -> list[tuple[str, int, int, int]]:
    """Lines of a page without clutter; an element with most of the page's text is none.

    Each pass finds the outermost such element. Where many are nested, the last pass keeps
    every element that may be one, so that no text is lost.
    """
    wrappers: frozenset[tuple[int, int]] | None = frozenset()
    for left in reversed(range(8)):
        parser = _Lines(wrappers)
        parser.feed(html)
        parser.close()
        parser.end_line()
        found = {place for place, size in parser.held.items() if 2 * size > parser.seen}
        if not found:
            break
        wrappers = wrappers | found if left > 1 else None
    return parser.lines


def main_text(html: str | None, sigma: float = 1.0, threshold: float = 0.5) -> str:
    """Main text of one page; an empty string for NULL, empty or textless pages.

    Each line's ratio of text to tags is smoothed over its neighbours, and lines above
    ``threshold`` times the mean form the content cluster. The article element holding
    most of the cluster's text is returned whole, so short paragraphs stay. On pages
    without one, the lines from the cluster's first to its last are, but for link lists,
    with the lines before and after as far as they hold no links.
    """
    lines = _lines(html or "")
    if not lines:
        return ""
    own = np.array([len(text) - min(linked, len(text)) for text, _, linked, _ in lines], dtype=float)
    ratio = _smoothed(own / np.array([max(tags, 1) for _, tags, _, _ in lines]), sigma)
    content = ratio >= threshold * ratio.mean()
    mass: dict[int, float] = {}
    for (_, _, _, article), size, chosen in zip(lines, own, content):
        mass[article] = mass.get(article, 0.0) + size * chosen
    best = max(mass, key=lambda article: (mass[article], article))
    if best:
        return " ".join(text for text, _, _, article in lines if article == best)
    inside = np.flatnonzero(content)
    first, last = inside[0], inside[-1]
    while first > 0 and not lines[first - 1][2]:
        first -= 1
    while last < len(lines) - 1 and not lines[last + 1][2]:
        last += 1
    return " ".join(text for text, _, linked, _ in lines[first:last + 1] if 2 * linked <= len(text))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` (see ``main_text``) and ``n_chars``, its code points, to every page.

    Pages are parsed whole, one at a time, without a shuffle. Columns of these names are
    replaced; others pass through.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(html) for html in batch], dtype=object)

    return pages.withColumn("text", extract("html")).withColumn("n_chars", F.length("text").cast("long"))
