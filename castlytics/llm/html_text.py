"""Main text of web pages, by structure and by comparison with the nearest page.

A page is read into text blocks.  Elements that never hold main text (scripts,
menus, footers, forms, adverts and the like) are left out by their tag, role
or class.  What a site repeats on its pages without marking it is found by
differencing: each page is compared with the page of the same host whose path is
next to its own, their blocks are aligned by longest common subsequence, and
blocks on that alignment are deleted.  Where a page itself marks articles, those with
blocks of their own after this are taken whole, since articles may quote each other;
marked elements that are all repeated, such as cards that lead to other articles, are not.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from html.parser import HTMLParser
from itertools import chain
from os.path import commonprefix

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castlytics.llm.storage import stored

# Elements without main text, those that hold an article, and those that end a block.
OTHER_TAGS = frozenset("head title script style noscript template nav header footer aside form button "
                       "select textarea iframe object svg canvas dialog menu".split())
ARTICLE_TAGS = frozenset(["article", "main"])
BLOCK_TAGS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt "
                       "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li "
                       "main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
OTHER_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
OTHER_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|nav|navbar|navigation|menu|breadcrumbs?|sidebar|"
    r"footer|cookies?|consent|notice|popup|modal|newsletter|subscribe|social|share|sharing|related|"
    r"comments?|disqus|replies|login|signup|search)(?:$|[\s_-])", re.I)
# Names that tell what an element has or allows, such as has-sidebar, not what it is.
TRAITS = re.compile(r"(?<!\S)(?:(?:has|with|without|no|is|show|hide)[_-]\S*|\S*[_-](?:enabled|disabled|open|closed|active))(?!\S)",
                    re.I)

BETWEEN_BLOCKS = "\n\n"
OUTPUT_ROWS = 500
# Orders pages, so that neighbours have the nearest paths; equal only for equal pages.
PLACE = ("host", "path", "id", "page")

# Start tags that close an open element of the same kind.
_CLOSES = {"p": BLOCK_TAGS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
           "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


class _Blocks(HTMLParser):
    """Collects (text, number of its article or 0) for each block that is not left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int]] = []
        self.open: list[tuple[str, bool, int]] = []
        self.articles = 0
        self.text: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.open[-1][2] if self.open else 0))
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID_TAGS:
            return
        while self.open and tag in _CLOSES.get(self.open[-1][0], ()):
            self.open.pop()
        _, other, article = self.open[-1] if self.open else ("", False, 0)
        names = dict(attrs)
        other = (other or tag in OTHER_TAGS and not (tag == "header" and article) or "hidden" in names
                 or (names.get("role") or "").lower() in OTHER_ROLES
                 or tag not in ("html", "body", "main")
                 and any(OTHER_NAMES.search(TRAITS.sub("", names.get(k) or "")) for k in ("class", "id")))
        if not article and tag in ARTICLE_TAGS:
            self.articles += 1
            article = self.articles
        self.open.append((tag, other, article))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if any(name == tag for name, _, _ in self.open):
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append(data)


def page_blocks(html: str | None) -> list[tuple[str, int]]:
    """(text, number of the marked article it is in, or 0) of a page's blocks, in page order."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def common_blocks(a: Sequence[Hashable], b: Sequence[Hashable]) -> set[int]:
    """The places in ``a`` that lie on a longest common subsequence with ``b``."""
    low = 0
    while low < min(len(a), len(b)) and a[low] == b[low]:
        low += 1
    high = 0
    while high < min(len(a), len(b)) - low and a[-1 - high] == b[-1 - high]:
        high += 1
    common = set(range(low)) | set(range(len(a) - high, len(a)))
    places = defaultdict(list)
    for j in range(len(b) - high - 1, low - 1, -1):
        places[b[j]].append(j)
    # The longest rising run of matched places in b, taken in the order of a.
    ends: list[int] = []
    links: list[tuple] = []
    for i in range(low, len(a) - high):
        for j in places.get(a[i], ()):
            k = bisect_left(ends, j)
            link = (i, links[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                links.append(link)
            else:
                ends[k], links[k] = j, link
    link = links[-1] if links else None
    while link:
        common.add(link[0])
        link = link[1]
    return common


def main_blocks(blocks: Sequence[Hashable], articles: Sequence[int],
                nearest: Sequence[Hashable] | None) -> list[bool]:
    """Which blocks are main text: those that the nearest page does not share, or whole articles with such blocks.

    If the nearest page shares everything it is a copy, not a page made from the same
    template, and nothing is deleted.
    """
    shared = common_blocks(blocks, nearest) if nearest else set()
    if len(shared) == len(blocks):
        shared = set()
    own = {article for i, article in enumerate(articles) if article and i not in shared} or set(articles) - {0}
    return [article in own if own else i not in shared for i, article in enumerate(articles)]


def main_text(blocks: list[tuple[str, int]], nearest: list[str] | None) -> str:
    """The main text of a page's blocks, given the texts of the nearest page's blocks."""
    texts, articles = [t for t, _ in blocks], [a for _, a in blocks]
    return BETWEEN_BLOCKS.join(t for t, kept in zip(texts, main_blocks(texts, articles, nearest)) if kept)


def page_parts(pages: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """The texts of a page's blocks, and which are main text if no page is near."""
    for batch in pages:
        rows = []
        for html in batch:
            blocks = page_blocks(html)
            rows.append(([t for t, _ in blocks], main_blocks(blocks, [a for _, a in blocks], None)))
        yield pd.DataFrame(rows, columns=["texts", "alone"])


def page_outlines(pages: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """A hash of each of a page's blocks, and the articles they are in: all that a comparison needs."""
    for batch in pages:
        rows = []
        for html in batch:
            blocks = page_blocks(html)
            rows.append(([xxhash.xxh64_intdigest(t.encode("utf-8", "surrogatepass")) >> 1 for t, _ in blocks],
                         [a for _, a in blocks]))
        yield pd.DataFrame(rows, columns=["blocks", "articles"])


def _nearest(before: tuple | None, page: tuple, after: tuple | None) -> list[int] | None:
    """The blocks of the neighbour on the same host that shares more of the page's path."""
    near = [(len(commonprefix([page.path, other.path])), list(other.blocks))
            for other in (before, after) if other and (other.part, other.host) == (page.part, page.host)]
    return max(near, key=lambda x: x[0])[1] if near else None


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(page, kept) of pages in order whose neighbours change what is main text; guests are left out."""
    before = page = None
    rows = []
    for after in chain(chain.from_iterable(b.itertuples(index=False) for b in batches), [None]):
        if page and not page.guest:
            blocks, articles = list(page.blocks), list(page.articles)
            kept = main_blocks(blocks, articles, _nearest(before, page, after))
            if kept != main_blocks(blocks, articles, None):
                rows.append((page.page, kept))
        before, page = page, after
        if len(rows) == OUTPUT_ROWS:
            yield pd.DataFrame(rows, columns=["page", "kept"])
            rows = []
    yield pd.DataFrame(rows, columns=["page", "kept"])


def _with_guests(pages: DataFrame) -> DataFrame:
    """``pages`` cut into ranges (``part``) of neighbours, each with the next page on either side as guest."""
    ranges = stored(pages.repartitionByRange(*PLACE).withColumn("part", F.spark_partition_id()), "page-ranges")
    place = F.struct(*PLACE)
    # One row for each range, so ordering them all in one task is cheap.
    order = Window.orderBy("part")
    ends = (ranges.groupBy("part").agg(F.min(place).alias("first"), F.max(place).alias("last"))
            .select("part", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after")))
    invited = (ends.select("part", F.explode(F.array("before", "after")).alias("place"))
               .where("place is not null"))
    guests = (ranges.drop("part").withColumn("place", place).join(F.broadcast(invited), "place")
              .drop("place").withColumn("guest", F.lit(True)))
    return ranges.withColumn("guest", F.lit(False)).unionByName(guests)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """(id, url, text, n_chars) for every page: its main text, with an empty line between blocks.

    Character references are decoded and white space inside a block becomes
    one space.  Pages are compared with each other in the order of
    host and path.  They are spread by ranges of that order, so a host may have
    any size, and the result does not depend on where ranges end.  Only hashes of blocks
    are sorted and compared; the texts are read again for the result.  Null and empty pages, and pages
    without main text, give an empty text; pages without a URL count as one host.
    """
    outline = F.pandas_udf(page_outlines, "blocks array<long>, articles array<int>")
    parts = F.pandas_udf(page_parts, "texts array<string>, alone array<boolean>")
    rest = F.substring_index(F.regexp_replace(F.col(url_col), r"^.*?://", ""), "#", 1)
    page = F.xxhash64(id_col, url_col, html_col).alias("page")
    outlines = stored(pages.select(
        F.col(id_col).alias("id"), page,
        F.coalesce(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract(rest, r"/[^?]*", 0), F.lit("")).alias("path"),
        outline(F.col(html_col)).alias("outline")).select("id", "page", "host", "path", "outline.*"), "page-outlines")
    compared = stored(_with_guests(outlines).repartition("part").sortWithinPartitions("part", *PLACE)
                      .select("part", "guest", "page", "host", "path", "blocks", "articles")
                      .mapInPandas(_compared, "page long, kept array<boolean>").dropDuplicates(["page"]),
                      "compared-pages")
    texts = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), page,
                          parts(F.col(html_col)).alias("parts"))
             .join(compared, "page", "left").withColumn("kept", F.coalesce("kept", "parts.alone")))
    return texts.select("id", "url", F.array_join(
        F.filter("parts.texts", lambda text, i: F.get("kept", i)), BETWEEN_BLOCKS).alias("text")).select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text",
        F.length("text").cast("long").alias("n_chars"))
