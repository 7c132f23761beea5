"""Main text of web pages by the density of text among their tags.

The standard library's parser turns a page into lines, one per block of text,
and counts each line's tags. The text-to-tag ratios, smoothed with a Gaussian,
fall into two clusters at a threshold: content and the rest. The regions between
structural limits (navigation, header, footer, asides, adverts, forms, comments)
are kept if their smoothed ratio reaches the threshold anywhere. Within an article
or the page's main element such parts don't divide the region, and all of it stays,
short paragraphs too. Elsewhere a region begins and ends with a container that
holds dense text, which cuts off unmarked menus and link lists.

A part that looks like an advert, sidebar or form by its name is opened after all if
the page's dense text lies nowhere else, as with a form around a whole page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from rxtide.session import ship_package

# Elements that interrupt a line of text.
BLOCKS = frozenset("""address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section
    select summary table tbody td tfoot th thead title tr ul""".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as part of a page's text.
HIDDEN = frozenset("head iframe noscript object script style svg template title".split())
# Elements that hold something other than the main text.
APART = frozenset("aside button dialog footer form menu nav search select textarea".split())
# Words in class, id or role that mark such parts on any other element.
MARKS = re.compile(r"(?:^|[\s_-])(?:ad|ads|advert|advertisement|banner|breadcrumbs?|comments?|complementary|contentinfo|"
                   r"cookies?|consent|disqus|footer|form|masthead|menu|nav|navbar|navigation|newsletter|notice|pagination|"
                   r"popup|promo|related|replies|respond|search|share|sharing|sidebar|social|sponsor(?:ed)?|subscribe|"
                   r"widget)(?:$|[\s_-])", re.IGNORECASE)
# Words that say what the rest of a page has or lacks, not what the element holds.
STATES = re.compile(r"(?:^|(?<=\s))(?:has|no|not|with|without)[_-]\S+", re.IGNORECASE)
WHOLE = frozenset(("html", "body", "main", "article"))
# Elements that may stand in a page's head; any other one begins the body.
HEAD = frozenset("base head link meta noscript script style template title".split())
CONTAINERS = frozenset("body div section table td".split())


class Line(NamedTuple):
    """A block of text, the tags since the last one, and where it stands.

    ``apart`` numbers the structural parts around it, outermost first; ``container``
    is its innermost container element.
    """

    text: str
    tags: int
    region: int
    apart: tuple[int, ...]
    container: int
    in_article: bool


class LineParser(HTMLParser):
    """Collects a page's lines.

    Regions are numbered; a region ends where a structural part begins or ends,
    unless an article or main element holds that part. An end tag closes the elements
    that were left open inside its own; end tags without a start are ignored. The
    head ends with its end tag or where the body's first element or text begins.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[tuple[str, bool]] = []
        self.parts: list[str] = []
        self.apart: list[int] = []
        self.containers = [0]
        self.tags = self.region = self.hidden = self.articles = self.count = 0

    def _flush(self) -> None:
        if not self.parts:
            return
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(Line(text, self.tags, self.region, tuple(self.apart), self.containers[-1], self.articles > 0))
            self.tags = 0
        self.parts.clear()

    def updatepos(self, i: int, j: int) -> int:
        """Positions by line number aren't needed; counting them costs time."""
        return j

    def _end_head(self) -> None:
        if self.hidden and self.open[-1][0] == "head":
            self._close("head")

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in HEAD:
            self._end_head()
        if tag in BLOCKS:
            self._flush()
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        self.hidden += tag in HIDDEN
        apart = tag in APART or (tag == "header" and not self.articles)
        if attrs and not apart and tag not in WHOLE:
            apart = any(k in ("class", "id", "role") and v and MARKS.search(v) and MARKS.search(STATES.sub("", v))
                        for k, v in attrs)
        self.count += 1
        if apart:
            self._flush()
            self.region += not self.articles
            self.apart.append(self.count)
        if tag in CONTAINERS:
            self.containers.append(self.count)
        self.articles += tag in ("article", "main")
        self.open.append((tag, apart))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attrs)
        else:
            super().handle_startendtag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self._flush()
        self._close(tag)

    def _close(self, tag: str) -> None:
        if not self.open or self.open[-1][0] != tag and all(t != tag for t, _ in self.open):
            return
        while True:
            closed, apart = self.open.pop()
            if apart or closed in CONTAINERS or closed in WHOLE:
                self._flush()
            self.hidden -= closed in HIDDEN
            self.articles -= closed in ("article", "main")
            if closed in CONTAINERS:
                self.containers.pop()
            if apart:
                self.region += not self.articles
                self.apart.pop()
            if closed == tag:
                return

    def handle_data(self, data: str) -> None:
        if self.hidden and not data.isspace():
            self._end_head()
        if not self.hidden:
            self.parts.append(data)

    def finish(self) -> list[Line]:
        self.close()
        self._flush()
        return self.lines


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian smoothing; beyond the ends the kernel is cut and reweighted."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    n = len(values)
    weights = np.convolve(np.ones(n), kernel)[reach : reach + n]
    return np.convolve(values, kernel)[reach : reach + n] / weights


def free_lines(lines: list[Line], dense: np.ndarray) -> np.ndarray:
    """Which lines stand in no structural part, or only in parts that hold the page's main text.

    If no line outside such parts is dense or in an article, the outermost part with
    the most dense text is opened, and so on inwards. A part with a single dense
    block, such as a notice, stays closed.
    """
    opened: set[int] = set()
    while True:
        outer = [next((p for p in line.apart if p not in opened), 0) for line in lines]
        free = np.array([p == 0 for p in outer], dtype=bool)
        if any(f and (d or line.in_article) for f, d, line in zip(free, dense, lines)):
            return free
        sizes: dict[int, list[int]] = {}
        for part, d, line in zip(outer, dense, lines):
            if d:
                sizes.setdefault(part, []).append(len(line.text))
        sizes = {part: found for part, found in sizes.items() if len(found) > 1}
        if not sizes:
            return free
        opened.add(max(sizes, key=lambda part: sum(sizes[part])))


def main_text(html: str | None, sigma: float = 1.0, threshold: float = 0.5) -> str:
    """The main text of one page, blocks joined by newlines.

    ``threshold`` is the share of the page's standard deviation of smoothed
    ratios from which a line counts as content.
    """
    parser = LineParser()
    parser.feed(html or "")
    lines = parser.finish()
    if not lines:
        return ""
    own = np.array([len(line.text) / max(1, line.tags) for line in lines])
    ratio = smooth(own, sigma)
    limit = threshold * ratio.std()
    dense = ratio >= limit
    free = free_lines(lines, dense)
    if not free.any():
        return ""
    if not (dense & free).any():
        dense[np.where(free, ratio, -1).argmax()] = True
    regions: dict[int, list[int]] = {}
    for i in np.flatnonzero(free).tolist():
        regions.setdefault(lines[i].region, []).append(i)
    kept: list[int] = []
    for places in regions.values():
        if dense[places].any():
            # Smoothing lets a menu beside the article pass; its own lines don't.
            full = {lines[i].container for i in places if own[i] >= limit} | {lines[max(places, key=ratio.__getitem__)].container}
            solid = [k for k, i in enumerate(places) if lines[i].in_article or lines[i].container in full]
            kept += places[solid[0] : solid[-1] + 1]
    return "\n".join(lines[i].text for i in sorted(kept))


def extract_main_text(pages: DataFrame, sigma: float = 1.0, threshold: float = 0.5) -> DataFrame:
    """``pages`` with ``text``, the main text of the column ``html``, in place of ``html``.

    The text is empty for a null or empty page and for one without main text.
    Repeated rows stay; an existing column ``text`` is replaced.
    """
    kept = pages.drop("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "html")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(h, sigma, threshold) for h in batch.pop("html")]
            yield batch.assign(text=texts)

    ship_package(pages.sparkSession)
    return kept.mapInPandas(extract, f"{schema}, text string")
