"""Main text of web pages, by the ratio of text to tags.

The standard library's parser streams through a page once. Each block of text becomes a line with its
ratio of characters to tags. Gaussian smoothing lets short lines between long ones share their
neighbours' ratio, and a threshold between the two clusters of ratios selects the content. The innermost
page element with most of the selected text and a headline is the article, widened as long as that gains
mainly selected lines. All lines of the article belong to it, short ones included. Menus, headers, footers,
sidebars, notices, adverts, forms and reader comments never count. A class name that only hints at one of
them, such as "search-tips", doesn't remove the element with most of the page's text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose text is no content.
_SKIPPED = frozenset("script style noscript template head title nav footer aside form button select textarea iframe svg canvas object dialog menu".split())
_SILENT = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; every other tag ends the line.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_CONTAINERS = frozenset("article main section div body td blockquote".split())
#: Words of class, id and role attributes that mark boilerplate.
_NOISE = frozenset(
    "ad ads advert adverts advertisement sponsored promo promotion banner cookie cookies consent gdpr notice alert popup modal "
    "newsletter subscribe signup login menu nav navbar navigation breadcrumb breadcrumbs sidebar aside widget related recommended share sharing social "
    "header masthead footer copyright comment comments disqus replies respond complementary contentinfo search".split())
_COMMENTS = frozenset("comment comments disqus replies respond".split())
#: Words that say where or how large an element is. Next to a word for boilerplate they leave no doubt.
_PLAIN = frozenset("site page main top bottom global primary secondary inner outer wrap wrapper container area section block box bar list item items "
                   "links form content text message overlay slot unit group row col".split())
#: Words for an article. The header of one is no boilerplate.
_ARTICLE = frozenset("article entry post story".split())
#: Parts of class names that tell what an element has, not what it is.
_HAS = re.compile(r"(?<![^\s_-])(?:has|with|without|no)[_-]\S*", re.I)

#: How sure it is that an element is boilerplate. Of the last two kinds, what holds most of the page's text is kept;
#: comments must hold a headline too.
_CLEAN, _SURE, _DOUBTFUL, _PERHAPS_COMMENTS = range(4)

#: Spread of the smoothing, in lines.
SPREAD = 1.5
#: Short lines, such as a lead or an author's name, that may stand beside the element with the article's text.
STRAY = 2


def _boilerplate(marks: str, in_article: bool) -> int:
    """What the class, id and role of an element say about it."""
    out = _CLEAN
    for name in _HAS.sub("", marks).lower().split():
        words = set(re.split("[_-]+", name)) - {""}
        noise = words & _NOISE
        if noise == {"header"} and (in_article or words & _ARTICLE):
            continue
        if noise and words <= _NOISE | _PLAIN:
            return _SURE
        if noise:
            out = max(out, _PERHAPS_COMMENTS if noise & _COMMENTS else _DOUBTFUL)
    return out


class _Line(NamedTuple):
    text: str
    tags: int
    box: int
    headline: bool


class _Element(NamedTuple):
    tag: str
    box: int
    skipped: bool
    in_article: bool
    headline: bool


class _Lines(HTMLParser):
    """Lines of text with their number of tags, the box they stand in, and whether they are a headline.

    Boxes are numbered in page order, so a box comes after the one around it (`parents`)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.parents = [-1]
        self.tags = [""]
        self._doubts = [_CLEAN]
        self._open = [_Element("", 0, False, False, False)]
        self._count: Counter[str] = Counter()
        self._text: list[str] = []
        self._tags = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append(_Line(text, self._tags, self._open[-1].box, self._open[-1].headline))
            self._tags = 0
        self._text = []

    def _pop(self) -> None:
        self._count[self._open.pop().tag] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag == "br":
            self._text.append(" ")
        if tag not in _INLINE:
            self._end_line()
        if tag in _SILENT:
            return
        if tag in ("p", "li") and self._open[-1].tag == tag:
            self._pop()
        around = self._open[-1]
        marks = "" if tag in ("body", "html", "article", "main") else " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        doubt = _boilerplate(marks, around.in_article) if marks else _CLEAN
        if tag == "header" and not around.in_article and not _ARTICLE & set(re.split(r"[\s_-]+", marks.lower())):
            doubt = _SURE
        skipped, box = around.skipped or tag in _SKIPPED or doubt == _SURE, around.box
        if not skipped and (tag in _CONTAINERS or doubt):
            self.parents.append(box)
            self.tags.append(tag)
            self._doubts.append(doubt)
            box = len(self.parents) - 1
        self._open.append(_Element(tag, box, skipped, around.in_article or tag in ("article", "main"), around.headline or tag == "h1"))
        self._count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag not in _INLINE:
            self._end_line()
        if not self._count[tag]:
            return
        if tag in _INLINE:
            # an end tag within a line closes nothing beyond it
            k = len(self._open) - 1
            while self._open[k].tag != tag and self._open[k].tag in _INLINE:
                k -= 1
            if self._open[k].tag != tag:
                return
        while self._open[-1].tag != tag:
            self._pop()
        self._pop()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].skipped:
            self._text.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()
        if any(self._doubts):
            self._drop_boilerplate()

    def sums(self, values: Iterable[int]) -> list[int]:
        """For each box, the sum of `values`, one a line, over the lines in it."""
        out = [0] * len(self.parents)
        for line, value in zip(self.lines, values):
            out[line.box] += value
        for box in range(len(out) - 1, 0, -1):
            out[self.parents[box]] += out[box]
        return out

    def _drop_boilerplate(self) -> None:
        """Drop boxes that may be boilerplate, but for those with most of the text."""
        held, headlines = self.sums(len(x.text) for x in self.lines), self.sums(x.headline for x in self.lines)
        dropped = [False] * len(self.parents)
        for box in range(1, len(dropped)):
            kept = 2 * held[box] > held[0] and (self._doubts[box] != _PERHAPS_COMMENTS or headlines[box])
            dropped[box] = dropped[self.parents[box]] or (self._doubts[box] != _CLEAN and not kept)
        lines, tags, self.lines = self.lines, 0, []
        for line in lines:
            tags += line.tags
            if not dropped[line.box]:
                self.lines.append(line._replace(tags=tags))
                tags = 0

    def article(self, content: list[bool]) -> list[str]:
        """The lines of the article, given which lines of the page look like content."""
        lines, good = self.sums(1 for _ in self.lines), self.sums(content)
        held = self.sums(len(x.text) * c for x, c in zip(self.lines, content))
        # the boxes with most of the content lie within each other, the innermost one was opened last
        chosen = max(box for box, n in enumerate(held) if 2 * n > held[0])
        headlines = [k for k, x in enumerate(self.lines) if x.headline]
        if headlines and not self.sums(x.headline for x in self.lines)[chosen]:
            # the article's own headline is the last one above it
            first = next(k for k, c in enumerate(content) if c)
            box, around = self.lines[max((k for k in headlines if k < first), default=headlines[0])].box, set()
            while box >= 0:
                around.add(box)
                box = self.parents[box]
            while chosen not in around:
                chosen = self.parents[chosen]
        box = chosen
        while box > 0:
            if self.tags[box] == "article":
                chosen = box
            box = self.parents[box]
        while chosen > 0 and self.tags[chosen] not in ("article", "main"):
            around = self.parents[chosen]
            gained = good[around] - good[chosen]
            if lines[around] - lines[chosen] - gained > gained + STRAY:
                break
            chosen = around
        inside = [chosen == 0]
        for box in range(1, len(self.parents)):
            inside.append(box == chosen or inside[self.parents[box]])
        return [x.text for x in self.lines if inside[x.box]]


def _threshold(ratios: np.ndarray) -> float:
    """Border between the low and the high cluster of the ratios (two means)."""
    border = float(ratios.mean())
    for _ in range(20):
        low, high = ratios[ratios < border], ratios[ratios >= border]
        if not len(low) or not len(high):
            break
        new = (low.mean() + high.mean()) / 2
        if abs(new - border) < 1e-6:
            break
        border = new
    # lines with equal ratios differ by rounding only
    return border - 1e-6


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by blank lines; empty for a page without text."""
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    lines = parser.lines
    if not lines:
        return ""
    ratios = np.array([len(x.text) / max(x.tags, 1) for x in lines])
    reach = int(3 * SPREAD)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SPREAD) ** 2)
    smooth = np.convolve(np.pad(ratios, reach, mode="edge"), kernel / kernel.sum(), mode="valid")
    return "\n\n".join(parser.article((smooth >= _threshold(smooth)).tolist()))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every row of `pages` (page_id, url, html); a null page has none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array([main_text(x) for x in part.column(2).to_pylist()], pa.string())],
                                                 names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
