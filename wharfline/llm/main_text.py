"""Extract the main text of web pages: the article, without menus, adverts, comments and markup.

A page is a sequence of words and tags.  Words score positive and tags negative, so text-rich stretches
win over lists of links, and one linear scan finds the contiguous region with the highest sum.  The weights
come from labelled pages, that is, pages that mark their main content with an element such as ``<article>``.
Counted over a bounded sample of them are

* words per tag inside and outside the main content; their geometric mean is what a tag costs;
* the words under each class, id and role, inside and outside.  A name found mostly on one side makes all
  words below it score for or against the region, on pages without such marks too.  Some names are known beforehand.

The region grows to the borders of marked content that it begins or ends in, or else by neighbouring blocks
of the same element, and loses the blocks within it that belong to boilerplate.  Blocks are joined by line ends, in page order, and nothing else is dropped.

Null and empty pages have an empty text.  Repeated pages are extracted each.  Without labelled pages only the
known names and a usual tag cost apply.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wharfline.llm.common import table, text_chunks
from wharfline.sources.warehouse import saved

# Labelled pages that weights are learned from, at most about.
SAMPLE_PAGES = 5_000

# A name must occur on this share of the sampled pages, and be this much likelier on one side, to count.
MIN_NAME_SHARE = 0.01
MIN_ODDS = 20

# Words that a tag costs without labelled pages.
TAG_COST = 3.0

# A word under a name that tells for or against the region, against a plain word's 1.
NAMED_WORD = 8.0

# Writing without spaces has a word per this many characters.
WORD_CHARS = 12

# Names that mark the main content, and names of what is never part of it.
MAIN_NAMES = set("article main articlebody article-body article-content entry-content post-body post-content story-body".split())
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs button byline comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus disclaimer footer form gdpr header menu modal nav navbar "
    "navigation newsletter notice notices pagination popup promo promoted promotion recommended related replies reply "
    "respond search select share sharing sidebar signup skip social sponsor sponsored subscribe teaser toolbar widget".split()
)

# Elements whose content is no text of the page.
HIDDEN = set("audio canvas datalist iframe math noembed noframes noscript object script style svg template textarea title video".split())

VOID = set("area base br col embed hr img input link meta param source track wbr".split())

# Elements inside a line of text; all others begin and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)

# Blocks of text, which are seen as parts of the element around them.
TEXT_BLOCKS = set("blockquote caption center dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre table tbody td tfoot th thead tr ul".split())

# What an opening tag closes, if it is open in the same list, table or container.
CLOSES = {name: {"p"} for name in TEXT_BLOCKS | set("address article aside details div fieldset footer form header hr main nav section".split())}
CLOSES |= {"li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "td": {"p", "td", "th"}, "th": {"p", "td", "th"}, "tr": {"p", "td", "th", "tr"}}
CLOSES |= {"option": {"option"}, "caption": set(), "table": {"p"}, "tbody": {"p", "td", "th", "tr", "thead", "tbody"}, "tfoot": {"p", "td", "th", "tr", "tbody"}}

NAME_PARTS = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")

# A comment, an opening tag with its attributes, a closing tag, or another declaration; the page's end closes all.
MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|([A-Za-z][^\s/>]*+)((?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+)(?:>|\Z)"""
    r"""|/([A-Za-z][^\s/>]*+)[^>]*+(?:>|\Z)"""
    r"""|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/>"']++)\s*+(?:=\s*+("[^"]*+"|'[^']*+'|[^\s>]*+))?""")
NAMING = {"class", "id", "role", "itemprop"}

# Elements that hold no other elements, with what ends them.
RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE) for name in ("iframe", "noembed", "noframes", "script", "style", "textarea", "title")}

# "has-sidebar" tells of an element's surroundings, not of itself.
ABOUT_OTHERS = re.compile(r"\b(?:has|no|with|without)[-_][\w-]+")

COUNTS = "name string, pages bigint, inside bigint, outside bigint"


class Weights(NamedTuple):
    """What a tag costs, and names whose words score for (1) or against (-1) the main content."""

    tag_cost: float
    names: dict[str, int]


KNOWN = dict.fromkeys(BOILERPLATE_NAMES, -1) | dict.fromkeys(MAIN_NAMES, 1)
DEFAULT = Weights(TAG_COST, KNOWN)


class Element(NamedTuple):
    tag: str
    names: tuple[str, ...]
    side: int
    hidden: bool
    # Number of the nearest element that isn't a mere block of text; all of an element marked as main content is one, and negative.
    container: int
    in_link: bool
    outer: Element | None


class Block:
    """A run of text between block borders, with the number of tags since the last one."""

    __slots__ = ("element", "tags", "parts", "link_chars")

    def __init__(self, element: Element, tags: int):
        self.element, self.tags, self.parts, self.link_chars = element, tags, [], 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def names_of(tag: str, attributes: dict[str, str]) -> tuple[str, ...]:
    """The element's own name and the words of its class, id, role and property."""
    marks = ABOUT_OTHERS.sub("", " ".join(value.strip("\"'") for key, value in attributes.items() if key in NAMING))
    return (tag, *dict.fromkeys(marks.lower().split() + [part.lower() for part in NAME_PARTS.findall(marks)]))


class PageParser:
    """Lists a page's blocks of text, each with the element it stands in."""

    def __init__(self, names: dict[str, int]):
        self.known = names
        self.open = [Element("", (), 0, False, 0, False, None)]
        self.held: Counter = Counter()
        self.blocks: list[Block] = []
        self.tags = self.containers = 0
        self.fresh = True

    def read(self, html: str) -> list[Block]:
        at = 0
        while found := MARKUP.search(html, at):
            if found.start() > at:
                self.add_text(html[at : found.start()])
            at = found.end()
            if found[1]:
                tag = found[1].lower()
                self.start(tag, found[2])
                if tag in RAW:
                    end = RAW[tag].search(html, at)
                    at = end.start() if end else len(html)
            elif found[3]:
                self.end(found[3].lower())
        self.add_text(html[at:])
        return self.blocks

    def side(self, tag: str, names: tuple[str, ...]) -> int:
        """1 or -1 if the element's names tell for or against main content, else what holds for its parent."""
        outer = self.open[-1].side
        if len(names) == 1 and tag not in self.known:
            return outer
        told = {self.known.get(name, 0) for name in names}
        if tag in ("html", "body") or (tag == "header" and outer > 0):
            return outer
        return -1 if -1 in told else 1 if 1 in told and outer >= 0 else outer

    def start(self, tag: str, text: str) -> None:
        self.tags += 1
        if tag in CLOSES:
            self.close_open(CLOSES[tag])
        if tag not in INLINE:
            self.fresh = True
        if tag in VOID:
            if tag == "br" and not self.fresh:
                self.blocks[-1].parts.append(" ")
            return
        outer = self.open[-1]
        attributes = {key.lower(): value for key, value in ATTRIBUTE.findall(text)} if "=" in text or "hidden" in text else {}
        names = names_of(tag, attributes) if attributes else (tag,)
        side, container = self.side(tag, names), outer.container
        if container >= 0 and (side > 0 or not (tag in INLINE or tag in TEXT_BLOCKS)):
            self.containers += 1
            container = -self.containers if side > 0 else self.containers
        hidden = outer.hidden or tag in HIDDEN or "hidden" in attributes
        self.open.append(Element(tag, names, side, hidden, container, outer.in_link or tag == "a", outer))
        self.held[tag] += 1

    def end(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.fresh = True
        if self.held[tag]:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag == tag:
                    return self.cut(i)
                if tag in INLINE and self.open[i].tag not in INLINE:
                    return None
        return None

    def cut(self, i: int) -> None:
        for element in self.open[i:]:
            self.held[element.tag] -= 1
        del self.open[i:]

    def close_open(self, tags: set[str]) -> None:
        """Close elements that the page left open, up to the nearest list, table or container."""
        i = len(self.open) - 1
        while i and any(self.held[tag] for tag in tags):
            tag = self.open[i].tag
            if tag in tags:
                self.cut(i)
            elif tag not in INLINE:
                return
            i -= 1

    def add_text(self, text: str) -> None:
        element = self.open[-1]
        if element.hidden or (self.fresh and not text.strip()):
            return
        if self.fresh:
            self.blocks.append(Block(element, self.tags))
            self.tags, self.fresh = 0, False
        self.blocks[-1].parts.append(unescape(text) if "&" in text else text)
        if element.in_link:
            self.blocks[-1].link_chars += len(text)


def word_count(text: str) -> int:
    return max(text.count(" ") + 1, len(text) // WORD_CHARS)


def best_region(scores: list[float]) -> tuple[int, int]:
    """First and last place (exclusive) of the contiguous stretch with the highest sum; (0, 0) if no sum is positive."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


def main_text(html: str, weights: Weights = DEFAULT) -> str:
    """The blocks of a page's main content, a line each."""
    blocks = PageParser(weights.names).read(html)
    texts = [block.text for block in blocks]
    scores = []
    for block, text in zip(blocks, texts):
        word = NAMED_WORD * block.element.side or 1.0
        scores += [-weights.tag_cost * block.tags, word * word_count(text)]
    start, end = best_region(scores)
    if start == end:
        return ""
    first, last = start // 2, (end - 1) // 2

    def belongs(i: int, edge: int) -> bool:
        element, wanted = blocks[i].element, blocks[edge].element
        if element.container != wanted.container:
            return False
        return element.container < 0 or (element.side == wanted.side and 2 * blocks[i].link_chars < len(texts[i]))

    while first > 0 and belongs(first - 1, first):
        first -= 1
    while last < len(blocks) - 1 and belongs(last + 1, last):
        last += 1
    return "\n".join(text for block, text in zip(blocks[first : last + 1], texts[first : last + 1]) if text and block.element.side >= 0)


def count_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words inside and outside the main content of labelled pages: under each name, in all (""), and the tags there ("<")."""
    pages, inside, outside = Counter(), Counter(), Counter()
    for _, texts in (chunk for batch in batches for chunk in text_chunks([batch], "html")):
        for html in texts:
            blocks = PageParser(KNOWN).read((html or b"").decode())
            if all(block.element.side <= 0 for block in blocks):
                continue
            seen = {"", "<"}
            for block in blocks:
                side, words = (inside if block.element.side > 0 else outside), word_count(block.text)
                names, element = set(), block.element
                while element.outer:
                    names.update(element.names[1:])
                    element = element.outer
                side.update(dict.fromkeys(names, words) | {"": words, "<": block.tags})
                seen |= names
            pages.update(seen)
    names = list(pages)
    counts = [pa.array([counter[name] for name in names], pa.int64()) for counter in (pages, inside, outside)]
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *counts], ["name", "pages", "inside", "outside"])


def learn_weights(pages: DataFrame, html_col: str = "html", sample_pages: int = SAMPLE_PAGES) -> Weights:
    """Weights from about ``sample_pages`` pages; only names found on enough of them come to the driver."""
    share = min(1.0, sample_pages / max(1, pages.count()))
    sampled = F.pmod(F.xxhash64(*[c for c in pages.columns if c != html_col]), F.lit(1_000_000)) < int(share * 1_000_000)
    counts = pages.where(sampled).select(F.col(f"`{html_col}`").alias("html")).mapInArrow(count_names, COUNTS)
    total = counts.groupBy("name").agg(*[F.sum(c).alias(c) for c in ("pages", "inside", "outside")])
    total = saved(total, "page-names")
    of_all = {row.name: row for row in total.where("name in ('', '<')").collect()}
    if not of_all:
        return DEFAULT
    words, tags = of_all[""], of_all["<"]
    cost = math.sqrt((words.inside + 1) * (words.outside + 1) / ((tags.inside + 1) * (tags.outside + 1)))
    names = dict(KNOWN)
    for row in total.where((F.col("pages") >= MIN_NAME_SHARE * words.pages) & ~F.col("name").isin("", "<")).collect():
        odds = (row.inside + 1) / (words.inside + 2) / ((row.outside + 1) / (words.outside + 2))
        if odds >= MIN_ODDS or odds <= 1 / MIN_ODDS:
            names.setdefault(row.name, 1 if odds > 1 else -1)
    return Weights(cost, names)


def extract_main_text(pages: DataFrame, html_col: str, weights: Weights, text_col: str = "text") -> DataFrame:
    """``pages`` with the main text in ``text_col`` in place of ``html_col``; the two may have the same name."""
    kept = pages.drop(html_col)
    place = pages.columns.index(html_col)
    schema = StructType([*kept.schema.fields, StructField(text_col, StringType())])

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, html_col):
            found = pa.array([main_text((html or b"").decode(), weights) for html in texts], pa.string())
            columns = [column for i, column in enumerate(rows.columns) if i != place]
            yield pa.RecordBatch.from_arrays([*columns, found], schema.names)

    return pages.mapInArrow(extracted, schema)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, source_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, "html", learn_weights(pages)).withColumn("n_chars", F.length("text").cast("long"))
