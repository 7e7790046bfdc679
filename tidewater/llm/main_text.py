"""Main text of web pages: the article without menus, adverts, notices, forms and reader comments.

The standard library's HTML parser streams over a page, and its events fill lines: pages are often
minified, so a line here is a rendered block, not a line of the source. Each line has a ratio of text
to tags. The ratios are smoothed along the page, so that a short paragraph between long ones rises with
them, and a threshold parts them into two clusters. The lines of the upper cluster show which element
of the page holds its article; what it holds is the main text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import utf8
from tidewater.session import ship_package
from tidewater.sources.lake import load

#: Elements that start a block of their own, by the HTML standard's suggested rendering.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that never have content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of an article.
SKIPPED = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe map math menu nav noembed noframes noscript object script search select "
    "style svg template textarea title video".split()
)
#: Words in an element's class, id or role that mark it as no part of the article.
MARKS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer disqus footer gdpr login masthead menu menubar modal nav navbar navigation newsletter notice "
    "notices notification pager pagination popup promo promoted promotion related replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription toolbar widget".split()
)
#: Elements that may hold a whole article; a quotation or list inside one never stands for it.
HOLDERS = frozenset("html body main article section div center form table tbody tr td".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TAG = re.compile(r"<[A-Za-z/!?]")


class Element(NamedTuple):
    """An open element of a page: its tag, its number, and whether it is set apart from the article."""

    tag: str
    number: int
    apart: bool


class Line(NamedTuple):
    """One rendered block of text, its tags, its characters outside links, and the elements it stands in."""

    text: str
    tags: int
    plain: int
    path: tuple[Element, ...]


PAGE = Element("", 0, False)
#: Elements nested deeper than this count as part of the deepest one kept, so that the time per line has a bound.
DEEPEST = 200


class Lines(HTMLParser):
    """The lines of a page, gathered from parser events."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open, self.elements, self.deeper, self.links = [PAGE], 1, 0, 0
        self.text: list[str] = []
        self.tags = self.plain = 0

    def read(self, page: str) -> list[Line]:
        """The lines of ``page``. A comment that never ends is text; a tag cut off at the end of the page is dropped."""
        ended = page.rfind("-->") + 1
        page = page[:ended] + page[ended:].replace("<!--", "")
        last = page.rfind(">") + 1
        cut = _TAG.search(page, last)
        self.feed(page[: cut.start()] if cut else page)
        self.close()
        self.end_line()
        return self.lines

    def end_line(self) -> None:
        """Close the current line; one without text is left out."""
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append(Line(text, max(self.tags, 1), self.plain, tuple(self.open)))
        self.text, self.tags, self.plain = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        last = self.open[-1].tag
        if tag in ("article", "main") and (unclosed := [i for i, e in enumerate(self.open) if e.tag in ("nav", "header", "footer")]):
            self.shut(unclosed[0])  # None of the three can hold an article, so an end tag is missing.
        elif tag in BLOCKS and (last in ("head", "p") or (last == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"))):
            self.shut(len(self.open) - 1)
        if tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.text.append(" ")
        self.tags += 1
        self.links += tag == "a"
        if tag not in BLOCKS and (tag not in SKIPPED or tag in VOID):
            return
        if len(self.open) > DEEPEST:
            self.deeper += 1
        else:
            self.open.append(Element(tag, self.elements, self.is_apart(tag, dict(attrs))))
            self.elements += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        self.links = max(0, self.links - (tag == "a"))
        if self.deeper and (tag in BLOCKS or tag in SKIPPED):
            self.deeper -= 1
            self.end_line()
            return
        place = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag), None)
        if place is not None:
            self.shut(place)

    def handle_data(self, data: str) -> None:
        self.text.append(data)
        self.plain += 0 if self.links else len(data)

    def shut(self, place: int) -> None:
        """Close the open elements from ``place`` on."""
        self.end_line()
        del self.open[place:]

    def is_apart(self, tag: str, attrs: dict) -> bool:
        """Whether an element is set apart from the article, by its tag or by the names its author gave it."""
        if tag in SKIPPED or "hidden" in attrs:
            return True
        if tag in ("html", "body"):
            return False
        within = any(e.tag in ("article", "main") for e in self.open)
        names = " ".join(attrs.get(a) or "" for a in ("class", "id", "role")).split()
        if tag in ("article", "main"):
            return any(n.lower() in MARKS for n in names)
        words = {w.lower() for n in names if not n.startswith(("no-", "has-", "with-")) for w in _WORD.findall(n)}
        return bool(words & MARKS) or (not within and (tag == "header" or "header" in words))


def smooth(values: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """``values`` averaged with their neighbours under a Gaussian; beyond the ends the weights of the others count more."""
    reach = int(np.ceil(3 * sigma))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    sums = np.convolve(values, weights)[reach : reach + len(values)]
    return sums / np.convolve(np.ones(len(values)), weights)[reach : reach + len(values)]


def threshold(values: np.ndarray, least: float = 0.7) -> float:
    """The value from which on entries form the upper of two clusters, cut for the least squares around their means.

    If the means are less than ``least`` apart, a factor of two for logarithms, all entries form one cluster.
    """
    ranked = np.sort(values)
    n = np.arange(1, len(ranked))
    if not len(n):
        return float(ranked[0])
    sums = np.cumsum(ranked)
    apart = (sums[-1] - sums[:-1]) / (len(ranked) - n) - sums[:-1] / n
    cut = int(np.argmax(apart**2 * n * (len(ranked) - n)))
    return float(ranked[cut + 1] if apart[cut] >= least else ranked[0])


def article_lines(lines: list[Line], share: float = 0.8) -> list[str]:
    """The texts of the lines that form the article.

    The search starts at the whole page and moves on into the element that holds more than ``share`` of
    the text in the upper cluster, as long as there is one; for an article or main element half is enough,
    and an article ends the search. A form around that much of the page only wraps it. A title just before the found element belongs to it.
    """
    total = sum(x.plain for x in lines)
    forms = Counter()
    for x in lines:
        forms.update({e: x.plain for e in x.path if e.tag == "form"})
    lines = [x for x in lines if not any(e.apart and forms[e] <= share * total for e in x.path)]
    if not lines:
        return []
    ratio = smooth(np.log1p([x.plain / x.tags for x in lines]))
    weights = np.where(ratio >= threshold(ratio), [x.plain for x in lines], 0).tolist()
    held = Counter()
    for x, weight in zip(lines, weights):
        held.update(dict.fromkeys(x.path, weight))
    chosen, depth = PAGE, 1
    while chosen.tag != "article" and (below := {x.path[depth] for x in lines if len(x.path) > depth and x.path[depth - 1] == chosen}):
        element = max(below, key=lambda e: (held[e], -e.number))
        if element.tag not in HOLDERS or held[element] <= (0.5 if element.tag in ("article", "main") else share) * held[PAGE]:
            break
        chosen, depth = element, depth + 1
    inside = [chosen in x.path for x in lines]
    start = inside.index(True)
    titles = [any(e.tag == "h1" for e in x.path) for x in lines]
    if any(titles[:start]) and not any(t and i for t, i in zip(titles, inside)):
        inside[max(i for i in range(start) if titles[i])] = True
    return [x.text for x, i in zip(lines, inside) if i]


def main_text(html: str) -> Column:
    """The main text of the pages in column ``html``: its blocks in page order, one a line, each with single spaces.

    Character references are decoded; white space is what Unicode calls so. A null or empty page, and one
    without an article, gives the empty string. Nothing is cut from long pages.
    """

    @F.arrow_udf("string")
    def run(pages: pa.Array) -> pa.Array:
        return pa.array(["\n".join(article_lines(Lines().read(page.decode()))) for page in utf8(pages)], pa.string())

    return run(html)


def main_text_report(spark: SparkSession, root: str) -> DataFrame:
    """Per page: the text of its article and how many characters it has."""
    ship_package(spark)
    pages = load(spark, root, "pages").select("page_id", "url", main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
