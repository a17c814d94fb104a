"""The main text of web pages, by two passes of rules over their blocks.

The first pass judges each block by itself: by what its markup says it is, by
the share of its letters that are links, by its length and by how many of
its words are function words, which running text is full of and labels are
not.  Short blocks and those that the rules can't tell stay open.  The
second pass gives an open block the label of the nearest decided one.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.llm.batches import slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to in a is that it for on was with as are be this by at or from not his her they we you an "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an er sie aus "
    "le la les de des et un une du que est en pour qui dans par sur pas au plus ce il elle se ne son sa "
    "el los las del y o que en un una por con no su para es al lo como más pero sus se ha".split())

#: Elements whose content is never text of the page.
UNSEEN = frozenset("head script style noscript template svg math iframe object select textarea button option datalist "
                   "audio video canvas".split())
#: Elements that frame a page.
FRAMING = frozenset("nav footer aside form dialog menu".split())
#: Words in ``class``, ``id`` and ``role`` of elements that frame a page.
FRAMING_WORDS = frozenset("ad ads advert adverts advertisement sponsored promo nav navigation menu breadcrumb breadcrumbs "
                          "sidebar footer header banner cookie cookies consent notice notices popup modal newsletter "
                          "subscribe share social related comment comments respond disqus login search widget "
                          "complementary contentinfo toolbar pagination".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr img input link meta".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when the next of these starts.
ONE_AT_A_TIME = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                 "td": {"td", "th"}, "th": {"td", "th"}}

SHORT = 70          # characters; a block below this is too short to judge by its words
LINKED = 0.5        # share of characters in links from which a block is a list of links
RUNNING = 0.25      # share of function words from which a block is running text
WORD = re.compile(r"[^\W\d_]+")


class Blocks(HTMLParser):
    """Blocks of a page in order: ``[parts of the text, characters in links, framing, article]``.

    ``article`` numbers the innermost article (or main part) around a block; 0 is none.
    """

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.found: list[list] = [[[], 0, False, 0]]
        self.open: list[tuple[str, str]] = []  # tag, and what it means for the text inside
        self.inside = {"unseen": 0, "framing": 0, "link": 0}
        self.articles, self.seen = [0], 0
        self.feed(page)
        self.close()

    def parse_marked_section(self, i, report=1):
        # Sections such as <![if …]> are no text; without an end, the rest of the page is kept.
        end = self.rawdata.find(">", i)
        return i + 3 if end < 0 else end + 1

    def meaning(self, tag: str, attrs: list) -> str:
        if tag in UNSEEN:
            return "unseen"
        if tag == "a":
            return "link"
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        if tag in FRAMING or not FRAMING_WORDS.isdisjoint(re.split(r"[\s_-]+", names)):
            return "" if tag in ("html", "body") else "framing"
        if tag == "header" and not self.articles[-1]:
            return "framing"
        return "article" if tag in ("article", "main") else ""

    def block(self) -> None:
        now = [[], 0, self.inside["framing"] > 0, self.articles[-1]]
        if self.found[-1][0]:
            self.found.append(now)
        else:
            self.found[-1] = now

    def handle_starttag(self, tag, attrs):
        if tag in ONE_AT_A_TIME and self.open and self.open[-1][0] in ONE_AT_A_TIME[tag]:
            self.leave(len(self.open) - 1)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in EMPTY:
            means = self.meaning(tag, attrs)
            self.open.append((tag, means))
            if means == "article":
                self.seen += 1
                self.articles.append(self.seen)
            elif means:
                self.inside[means] += 1
        if tag not in INLINE and tag != "br":
            self.block()

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def leave(self, depth: int) -> None:
        while len(self.open) > depth:
            _, means = self.open.pop()
            if means == "article":
                self.articles.pop()
            elif means:
                self.inside[means] -= 1

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.leave(i)
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break  # a stray end of an inline element leaves the blocks around it open
        if tag not in INLINE:
            self.block()

    def handle_data(self, data):
        if not self.inside["unseen"]:
            self.found[-1][0].append(data)
            if self.inside["link"]:
                self.found[-1][1] += len(data.strip())


def first_label(text: str, linked: int, framing: bool, article: int) -> bool | None:
    """Whether a block is main text, judged by itself; None if that can't be told."""
    if framing:
        return False
    if linked > LINKED * len(text):
        return False
    if len(text) < SHORT:
        return None
    words = WORD.findall(text.lower())
    if sum(w in STOP_WORDS for w in words) >= RUNNING * len(words):
        return True
    # Labels, lists and code: within an article they may still belong to it.
    return None if article else False


def nearest_labels(labels: list[bool | None], usable: list[bool]) -> list[tuple[int, bool] | None]:
    """For each block the distance and label of the last decided usable block before it."""
    out, last = [], None
    for i, (label, use) in enumerate(zip(labels, usable)):
        out.append(None if last is None else (i - last[0], last[1]))
        if use and label is not None:
            last = (i, label)
    return out


def settle(labels: list[bool | None], usable: list[bool], alone: bool) -> list[bool]:
    """Open labels taken from the nearest decided block, kept if two equally near ones disagree.

    ``alone`` is the label where no block is decided.
    """
    before = nearest_labels(labels, usable)
    after = nearest_labels(labels[::-1], usable[::-1])[::-1]
    out = []
    for label, b, a in zip(labels, before, after):
        if label is None:
            near = [x for x in (b, a) if x is not None]
            least = min((d for d, _ in near), default=0)
            label = any(good for d, good in near if d == least) if near else alone
        out.append(label)
    return out


def main_text(page: str | None) -> str:
    """The main text of one page; empty if it has none."""
    blocks = [(" ".join("".join(parts).split()), linked, framing, article)
              for parts, linked, framing, article in Blocks(page or "").found]
    blocks = [b for b in blocks if b[0]]
    labels = [first_label(*b) for b in blocks]
    # An article's open blocks follow its other blocks, not the page around it.
    by_article: dict[int, list[int]] = {}
    for i, b in enumerate(blocks):
        by_article.setdefault(b[3], []).append(i)
    kept = list(labels)
    for article, at in by_article.items():
        if article:
            settled = settle([labels[i] for i in at], [not blocks[i][2] for i in at], True)
            for i, label in zip(at, settled):
                kept[i] = label
    # Outside articles all blocks count; a page without any decided block is kept.
    around = settle(labels, [True] * len(blocks), not any(by_article.keys()))
    return " ".join(b[0] for b, k, a in zip(blocks, kept, around) if (k if b[3] else a))


def extract_main_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), html: str = "html") -> DataFrame:
    """The ``keep`` columns of every page and its main text as ``text``.

    Character references are decoded and runs of white space within a block
    become one space; blocks are joined by one space.  A null or empty page,
    and one without main text, gives empty text.  Repeated rows stay, an
    empty table gives no rows, and other columns are left out.
    """
    fields = [T.StructField(f"k{i}", pages.schema[c].dataType) for i, c in enumerate(keep)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, len(keep)):
            texts = [main_text(p) for p in part.column(len(keep)).to_pylist()]
            columns = [*part.columns[:-1], pa.array(texts, part.column(len(keep)).type)]
            yield pa.RecordBatch.from_arrays(columns, names=[*(f.name for f in fields), "text"])

    named = pages.select(*[F.col(c).alias(f.name) for c, f in zip(keep, fields)], F.col(html).alias("html"))
    out = named.mapInArrow(run, T.StructType([*fields, T.StructField("text", T.StringType())]))
    return out.toDF(*keep, "text")
