"""Main text of web pages: site templates and other page furniture are removed, all other text stays.

A site repeats its menus, banners and footers from page to page.  The subtrees
of all blocks of a page are hashed; Spark counts on how many different pages of
a host each hash occurs, and subtrees that recur on many of them are deleted.
Short paragraphs recur in articles too, so an element marked as article or main
keeps its own.  Where recurring blocks hold most of a page's or an article's
text, the text itself recurs, as on pages with several addresses, and stays.
Furniture that differs from page to page is recognised by its element or by
its class, id or role.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm.common import PAGES, stored
from edulake.sources.tables import read_table

# A subtree is part of the site's template if it is on so many different pages of the host, however many the host has.
TEMPLATE_PAGES = 5

# Elements whose content is never text of the page.
UNSEEN = {"head", "script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "audio", "video"}
# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
# Elements for menus, side matter and forms.
FURNITURE = {"nav", "footer", "aside", "form", "button", "select", "textarea", "input", "dialog", "menu"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr"}
# Words that name page furniture in a class, id or role, alone or with words for its place and form.
FURNITURE_WORDS = {
    "ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "replies", "share",
    "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
PLACE_WORDS = {
    "area", "bar", "block", "bottom", "box", "container", "content", "form", "global", "inner", "item", "left", "links", "list",
    "main", "outer", "page", "panel", "primary", "right", "secondary", "section", "site", "slot", "text", "top", "wrap",
    "wrapper"}
# Blocks of running text, which may recur within articles.
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "hgroup", "header", "blockquote", "pre", "figure", "figcaption", "ul",
              "ol", "li", "dl", "dt", "dd", "table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th"}
# An element that starts while one of these is open ends it.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "body", "main", "td", "th"}

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|"""
                  r"""<[!?/][^>]*>|<[a-zA-Z/!][^>]*\Z""", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")


def names_furniture(name: str) -> bool:
    """Whether a class, id or role names furniture as a whole: "site-footer" does, "no-sidebar" does not."""
    words = set(_WORD.findall(name))
    return bool(words & FURNITURE_WORDS) and words <= FURNITURE_WORDS | PLACE_WORDS


@dataclass
class Element:
    """One element of a page; ``start`` and ``stop`` bound its source."""

    tag: str
    parent: int
    start: int
    main: bool = False
    furniture: bool = False
    inside: bool = False  # within an element marked as article or main
    stop: int | None = None


@dataclass
class Page:
    """Elements in page order, and texts with the element they stand in; a break between blocks is a space."""

    source: str
    elements: list[Element] = field(default_factory=lambda: [Element("", -1, 0)])
    texts: list[tuple[int, str]] = field(default_factory=list)


class OpenElements:
    """The elements that are open while a page is read, with counts by tag, so that a search never fails after a long walk."""

    def __init__(self, page: Page):
        self.page, self.numbers = page, [0]
        self.tags: Counter = Counter()
        self.scopes: list[Counter] = [Counter()]  # tags since the last open element that bounds a search

    def add(self, element: Element) -> None:
        self.page.elements.append(element)
        self.numbers.append(len(self.page.elements) - 1)
        self.tags[element.tag] += 1
        if element.tag in SCOPES:
            self.scopes.append(Counter())
        self.scopes[-1][element.tag] += 1

    def close(self, tags: set[str], stop: int) -> None:
        """End the innermost open element with one of these tags, and all elements in it."""
        while True:
            element = self.page.elements[self.numbers.pop()]
            element.stop = stop
            self.tags[element.tag] -= 1
            self.scopes[-1][element.tag] -= 1
            if element.tag in SCOPES:
                self.scopes.pop()
            if element.tag in tags:
                return


def parse(source: str) -> Page:
    """Read a page as browsers do where end tags are missing; unfinished markup at its end is dropped."""
    page, at = Page(source), 0
    opened = OpenElements(page)
    while found := _TAG.search(source, at):
        if found.start() > at:
            page.texts.append((opened.numbers[-1], entities.unescape(source[at:found.start()])))
        at = found.end()
        end, tag, rest = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            page.texts.append((opened.numbers[-1], " "))
        if end:
            if opened.tags[tag]:
                opened.close({tag}, at)
            continue
        ended = ENDS.get(tag, set() if tag in INLINE else {"p"})
        if any(opened.scopes[-1][t] for t in ended):
            opened.close(ended, found.start())
        if tag in EMPTY:
            continue
        names = [name for value in _NAMES.findall(rest) for name in value.strip("\"'").lower().split()]
        above = page.elements[opened.numbers[-1]]
        inside = above.inside or above.main
        furniture = (tag in UNSEEN or tag in FURNITURE or tag == "header" and not inside
                     or tag not in ("html", "body", "main") and any(map(names_furniture, names)))
        main = not furniture and (tag in ("article", "main") or tag == "div" and "main" in names)
        opened.add(Element(tag, opened.numbers[-1], found.start(), main, furniture, inside))
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
            at = close.end() if close else len(source)
            opened.close({tag}, at)
    if at < len(source):
        page.texts.append((opened.numbers[-1], entities.unescape(source[at:])))
    for k in opened.numbers:
        page.elements[k].stop = len(source)
    return page


def subtree_hashes(page: Page) -> dict[int, int]:
    """Element number to the hash of its subtree, for blocks that are deleted if they recur.

    Marked articles, the elements that hold them and the paragraphs in them
    are left out.  A subtree's hash is made of its own source and the hashes
    below it, so that a page takes time in proportion to its length.
    """
    elements = page.elements
    holds, hidden = {0}, [False] * len(elements)
    for k, e in enumerate(elements[1:], 1):
        hidden[k] = e.furniture or hidden[e.parent]
        up = k
        while e.main and not hidden[k] and up not in holds:
            holds.add(up)
            up = elements[up].parent
    rest, parts, found = [e.stop for e in elements], [None] * len(elements), {}
    for k in range(len(elements) - 1, 0, -1):
        e, own = elements[k], parts[k] or xxhash.xxh64()
        own.update(page.source[e.start:rest[k]].encode("utf-8", "surrogatepass"))
        above = parts[e.parent] = parts[e.parent] or xxhash.xxh64()
        above.update(page.source[e.stop:rest[e.parent]].encode("utf-8", "surrogatepass") + own.digest())
        rest[e.parent], parts[k] = e.start, None
        if (k not in holds and e.tag not in INLINE and e.tag not in ("html", "body", "head")
                and (hidden[k] or not (e.inside and e.tag in PARAGRAPHS))):
            found[k] = own.intdigest() - (1 << 63)
    return found


def recurring_blocks(page: Page, templates: set[int]) -> set[int]:
    """The elements to delete as templates: all that recur, but never most of the text of an article or a page."""
    found = {k for k, node in subtree_hashes(page).items() if node in templates} if templates else set()
    if not found:
        return found
    sizes = [0] * len(page.elements)
    for k, text in page.texts:
        sizes[k] += len(text.strip())
    # Text of each article, or of the page outside of articles, and how much of it recurs; furniture does not count.
    marks, hidden, covered = ([0] * len(sizes) for _ in range(3))
    whole, lost = Counter({0: sizes[0]}), Counter()
    for k, e in enumerate(page.elements[1:], 1):
        marks[k] = k if e.main else marks[e.parent]
        hidden[k] = e.furniture or hidden[e.parent]
        covered[k] = k in found or covered[e.parent]
        if not hidden[k]:
            whole[marks[k]] += sizes[k]
            lost[marks[k]] += sizes[k] * covered[k]
    marked = any(whole[k] for k in whole if k)
    return {k for k in found if hidden[k] or marked and not marks[k] or 2 * lost[marks[k]] <= whole[marks[k]]}


def main_text(source: str | None, templates: set[int]) -> str:
    """The text of a page without templates and furniture."""
    page = parse(source or "")
    blocks, gone = recurring_blocks(page, templates), set()
    for k, e in enumerate(page.elements):
        if e.furniture or e.parent in gone or k in blocks:
            gone.add(k)
    return " ".join("".join(t for k, t in page.texts if k not in gone).split())


def extract_main_text(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of (page_id, url, html).

    A null or empty html gives an empty text.  Pages with a null url form a
    host of their own.  Repeated rows each give a row and count as one page of
    their host; an empty table gives an empty table.
    """
    url = F.col("url").cast("string")
    rows = pages.select("page_id", url.alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = rows.withColumn("host", host).withColumn("page_key", F.xxhash64("host", "html"))

    def hashes(batches: Iterator) -> Iterator:
        for batch in batches:
            found = [(host, key, node) for host, key, source in zip(*(c.to_pylist() for c in batch.columns))
                     for node in set(subtree_hashes(parse(source)).values())]
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.record_batch([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                  ["host", "page_key", "node"])

    nodes = stored(rows.select("host", "page_key", "html").mapInArrow(hashes, "host string, page_key long, node long")
                   .distinct(), "page-subtrees")
    templates = stored(nodes.groupBy("host", "node").agg(F.count("*").alias("pages"))
                       .where(F.col("pages") >= template_pages).select("host", "node"), "site-templates")
    hits = stored(nodes.join(templates, ["host", "node"]).groupBy("page_key").agg(F.collect_list("node").alias("templates")),
                  "page-templates")

    def packed(batches: Iterator) -> Iterator:
        packer = zstandard.ZstdCompressor(1)
        for batch in batches:
            html = [packer.compress(source.encode("utf-8", "surrogatepass")) for source in batch["html"].to_pylist()]
            yield pa.record_batch([batch["page_id"], batch["url"], batch["page_key"], pa.array(html, pa.binary())],
                                  ["page_id", "url", "page_key", "packed"])

    def extract(batches: Iterator) -> Iterator:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            text = [main_text(unpacker.decompress(source).decode("utf-8", "surrogatepass"), set(templates or ()))
                    for source, templates in zip(batch["packed"].to_pylist(), batch["templates"].to_pylist())]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(text, pa.string()),
                                   pa.array(map(len, text), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = rows.schema["page_id"].dataType.simpleString()
    # The join may move every page to its templates, so pages travel compressed.
    pages = rows.select("page_id", "url", "page_key", "html").mapInArrow(
        packed, f"page_id {kind}, url string, page_key long, packed binary")
    return pages.join(hits, "page_key", "left").select("page_id", "url", "packed", "templates").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """The main text of all pages: page_id, url, text, n_chars."""
    return extract_main_text(read_table(spark, input_dir, PAGES))
