"""The main text of web pages by the distribution of text over lines.

Markup turns into lines, one for each block element with text. Text lengths
summed over a sliding window of lines surge where an article begins and dive
where it ends, and the text between the first surge and the last dive is kept.

What a page says about its parts weighs in. Menus, forms, adverts, comments
and the like have no length, unless nothing else on the page surges: some
pages hold everything in a form, or in an element named after a menu beside
it. And where next to nothing between surge and dive lies outside one element,
the article ends with that element.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerframe.llm.corpus import read_table

# Lines in a window, and the text length in a window from which it may be an article's.
WINDOW = 3
SURGE = 80

# Text before or after an element, in characters, that may be left out when the article is narrowed to the element,
# and the share of the text that may be left out for one that says it is an article.
BESIDE = 150
BESIDE_MARKED = 0.5

# Elements that begin and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown, or is no prose.
UNSEEN = frozenset("button canvas head iframe noscript object script select style svg template textarea title".split())
IN_HEAD = frozenset("base head html link meta noscript script style template title".split())
# Elements whose end tag may be missing, with those that end them by beginning.
TABLE_PARTS = frozenset("tbody td tfoot th thead tr".split())
ENDED_BY = {
    "p": BLOCKS | TABLE_PARTS,
    "li": frozenset(("li",)),
    **dict.fromkeys(("dd", "dt"), frozenset(("dd", "dt"))),
    **dict.fromkeys(("td", "th"), TABLE_PARTS),
    **dict.fromkeys(("tbody", "tfoot", "thead"), frozenset(("tbody", "tfoot", "thead"))),
    "tr": TABLE_PARTS - {"td", "th"},
}
ENDS = {tag: [ended for ended, by in ENDED_BY.items() if tag in by] for tag in BLOCKS | TABLE_PARTS}
# Elements beyond which a list item or a part of a table is not ended.
SCOPES = frozenset("dl ol table ul".split())
# Elements that are no part of an article around them.
OUTSIDE = frozenset("aside dialog footer form menu nav".split())
# Class names, or their beginnings before a hyphen or underscore, and ids and roles of such parts.
OUTSIDE_NAMES = (
    "ad ads advert advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies consent disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice notification pagination popup promo promoted related search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget"
)
NAME = rf"(?<!\S)(?:{'|'.join(OUTSIDE_NAMES.split())})"
OUTSIDE_CLASS, OUTSIDE_ID = re.compile(rf"{NAME}(?![^\s_-])", re.IGNORECASE), re.compile(rf"{NAME}(?!\S)", re.IGNORECASE)
# What readers write, menus and footers are never the article, however long they are.
NEVER = frozenset("dialog footer menu nav".split())
COMMENTS = re.compile(r"(?<!\S)(?:comments?|disqus)(?![^\s_-])", re.IGNORECASE)
MAIN = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))


class Element:
    """An element with the lines ``begin`` to ``end`` of its page.

    It is ``outside`` if these seem to be no article's, and ``never`` one if
    that holds even for a page without other text.
    """

    __slots__ = ("tag", "begin", "end", "outside", "never")

    def __init__(self, tag: str, attrs: dict[str, str | None], in_main: bool) -> None:
        names, own_id = attrs.get("class") or "", attrs.get("id") or ""
        hidden = "hidden" in attrs or "display:none" in (attrs.get("style") or "").replace(" ", "")
        named = OUTSIDE_CLASS.search(names) or OUTSIDE_ID.search(own_id) or OUTSIDE_ID.search(attrs.get("role") or "")
        self.tag, self.begin, self.end = tag, 0, 0
        self.never = tag in NEVER or bool(COMMENTS.search(names) or COMMENTS.search(own_id))
        self.outside = tag in OUTSIDE or hidden or (tag == "header" and not in_main)
        self.outside |= bool(named) and tag not in HEADINGS | {"html", "body", "header", "main"}


class Page(HTMLParser):
    """The lines of a page as ``(text, length)``, and its elements.

    A line of links has no length, and next to none where it is a paragraph or a heading.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self.elements: list[Element] = []
        self.open: list[Element] = []
        self.count = Counter[str]()
        self.unseen = self.linked = 0
        self.parts: list[str] = []
        self.feed(html)
        self.close()
        self.end_elements(0)
        self.end_line()

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            links = 2 * self.linked >= len(text)
            prose = not self.count["li"] and (self.count["p"] or any(map(self.count.get, HEADINGS)))
            self.lines.append((text, int(bool(prose)) if links else len(text)))
        self.parts, self.linked = [], 0

    def end_elements(self, left: int) -> None:
        """End the innermost elements until ``left`` are open."""
        while len(self.open) > left:
            if self.open[-1].tag in BLOCKS or self.open[-1].outside:
                self.end_line()
            element = self.open.pop()
            element.end = len(self.lines)
            self.count[element.tag] -= 1
            self.unseen -= element.tag in UNSEEN

    def end_before(self, tag: str) -> None:
        """End elements without an end tag that end where another begins."""
        if self.count["head"] and tag not in IN_HEAD:
            self.end_elements(next(k for k, e in enumerate(self.open) if e.tag == "head"))
        if not any(self.count[ended] for ended in ENDS.get(tag, ())):
            return
        for k in range(len(self.open) - 1, -1, -1):
            if tag in ENDED_BY.get(self.open[k].tag, ()):
                self.end_elements(k)
            elif self.open[k].tag in SCOPES or (self.open[k].tag in BLOCKS and self.open[k].tag not in ("address", "div", "p")):
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS | TABLE_PARTS or self.count["head"]:
            self.end_before(tag)
        if tag in BLOCKS:
            self.end_line()
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        if tag not in VOID:
            element = Element(tag, dict(attrs), any(map(self.count.get, MAIN)))
            if element.outside:
                self.end_line()
            element.begin = len(self.lines)
            self.elements.append(element)
            self.open.append(element)
            self.count[tag] += 1
            self.unseen += tag in UNSEEN

    def handle_endtag(self, tag: str) -> None:
        if self.count[tag] > 0:
            self.end_elements(next(k for k in range(len(self.open) - 1, -1, -1) if self.open[k].tag == tag))

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1].tag == "head" and data.strip():
            self.end_elements(len(self.open) - 1)
        if not self.unseen:
            self.parts.append(data)
            self.linked += len(data) if self.count["a"] else 0


def main_text(html: str) -> str:
    """The article of a page: its blocks in order, with an empty line between two; empty if there is none."""
    page = Page(html)
    lengths = [length for _, length in page.lines]
    outside = [e for e in page.elements if e.outside and e.end > e.begin]
    kept = _without(lengths, outside)
    if max(_windows(kept), default=0) < SURGE:
        # What seems to lie outside may be all there is.
        most = sum(lengths) / 2
        kept = _without(lengths, [e for e in outside if e.never or sum(lengths[e.begin : e.end]) <= most])
    begin, end = surge_and_dive([length or 0 for length in kept])
    begin, end = _narrowed(kept, page.elements, begin, end)
    return "\n\n".join(text for (text, _), length in zip(page.lines[begin:end], kept[begin:end]) if length is not None)


def _without(lengths: list[int], elements: list[Element]) -> list[int | None]:
    """The lengths with None for the lines of the elements."""
    kept: list[int | None] = list(lengths)
    done = 0
    for e in sorted(elements, key=lambda e: e.begin):
        for k in range(max(e.begin, done), e.end):
            kept[k] = None
        done = max(done, e.end)
    return kept


def _windows(lengths: list[int | None]) -> list[int]:
    """Text length in the window that begins at each line."""
    sums = [0, *accumulate(length or 0 for length in lengths)]
    return [sums[min(i + WINDOW, len(lengths))] - sums[i] for i in range(len(lengths))]


def surge_and_dive(lengths: list[int]) -> tuple[int, int]:
    """Borders of the lines from the first run of text with a full window to the end of the last.

    A window is full from ``SURGE`` characters, or from half the fullest
    window where a page has less text. A run ends where a window is empty.
    """
    sums = _windows(lengths)
    full = min(SURGE, max(sums, default=0) / 2)
    begin = end = start = 0
    found = False
    for i in range(len(lengths) + 1):
        if i < len(lengths) and sums[i]:
            continue
        if any(s >= full for s in sums[start:i]):
            begin, end, found = (begin if found else start), i, True
        start = i + 1
    while begin < end and not lengths[begin]:
        begin += 1
    return begin, end


def _narrowed(lengths: list[int | None], elements: list[Element], begin: int, end: int) -> tuple[int, int]:
    """The borders drawn in to the smallest element that next to nothing between them lies outside of."""
    sums = [0, *accumulate(length or 0 for length in lengths)]
    total = sums[end] - sums[begin]
    own = (begin, end)
    for e in elements:
        low, high = max(e.begin, begin), min(e.end, end)
        if e.tag in HEADINGS or high <= low or high - low > own[1] - own[0]:
            continue
        before, after = sums[low] - sums[begin], sums[end] - sums[high]
        marked = e.tag in MAIN and before + after <= BESIDE_MARKED * total
        if marked or (max(before, after) <= BESIDE and before + after < total / 2 and high - low > 1):
            own = (low, high)
    return own


def extract_articles(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """The main text of every row: ``(id_col, *keep, text, n_chars)``.

    ``n_chars`` counts code points. A NULL or empty page, and one without an
    article, gives an empty text. Repeated rows are kept, further columns are
    ignored, and an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "") for html in batch.column(0).to_pylist()]
            columns = [*batch.columns[1:], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = pages.select(F.col(html_col).cast("string").alias("html"), F.col(id_col), *keep)
    names = [id_col, *keep, "text", "n_chars"]
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:]]
    return rows.mapInArrow(run, ", ".join([*kept, "text string", "n_chars long"]))


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    return extract_articles(read_table(spark, base_dir, "pages"))
